-- The last earlier drug for each event whose sentence names none.
-- uses: merge_chunks
WITH drugs AS (FROM merge_chunks WHERE entity <> 'ADE')
SELECT e.doc_id, e."begin" AS ade_begin, e.chunk AS ade, d."begin" AS drug_begin, d.chunk AS drug,
       e.sent_id - d.sent_id AS sentence_gap
FROM (FROM merge_chunks ANTI JOIN drugs USING (doc_id, sent_id)) e
ASOF LEFT JOIN drugs d ON d.doc_id = e.doc_id AND d."begin" < e."begin"
