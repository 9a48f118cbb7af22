-- The third page of 100 report rows.
-- uses: entity_report
SELECT row_number() OVER (ORDER BY doc_id, entity, "begin") - 1 AS row_no, *
FROM entity_report QUALIFY row_no BETWEEN 200 AND 299
