-- The answer to every review request.
-- uses: rated_requests, entity_report, mark_entities
-- replaces: current_notes with requested_notes
WITH answers AS (
    SELECT doc_id AS request_id,
           coalesce(list(struct_pack(chunks, "begin", "end", entity, code, relations)
                         ORDER BY entity, "begin") FILTER (chunks IS NOT NULL), []) AS report,
           count(*) FILTER (entity = 'ADE') AS n_ade, count(*) FILTER (entity <> 'ADE') AS n_drug,
           marked
    FROM mark_entities LEFT JOIN entity_report USING (doc_id)
    GROUP BY doc_id, marked
)
SELECT * FROM rated_requests LEFT JOIN answers USING (request_id)
