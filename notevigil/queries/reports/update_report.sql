-- The report with the revision and the load that each row comes from.
-- uses: entity_report, current_notes
SELECT doc_id, revision,
       (received_at >= '2024-07-01')::INT + (received_at >= '2024-10-01')::INT AS load_no,
       chunks, "begin", "end", entity, code, relations
FROM entity_report JOIN current_notes USING (doc_id)
