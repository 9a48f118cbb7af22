-- The report in pages of 100 rows, by entity, code, note and offset.
-- uses: entity_report
SELECT row_no // 100 AS page_no,
       list(struct_pack(doc_id, chunks, "begin", "end", entity, code, relations)
            ORDER BY row_no) AS "rows",
       n_total, (n_total + 99) // 100 AS n_pages
FROM (SELECT *, row_number() OVER (ORDER BY entity, code, doc_id, "begin") - 1 AS row_no,
             count(*) OVER () AS n_total
      FROM entity_report)
GROUP BY page_no, n_total
