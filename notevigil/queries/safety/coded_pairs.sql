-- Every classified pair whose two mentions have codes, with its note's attributes.
-- uses: classify_relations, coded_mentions
SELECT r.*, d.code AS drug_code, e.code AS event_code, e."begin" AS event_begin,
       d.patient_id, d.written_at
FROM classify_relations r
JOIN coded_mentions d ON d.doc_id = r.doc_id AND d."begin" = if(entity1 = 'ADE', begin2, begin1)
JOIN coded_mentions e ON e.doc_id = r.doc_id AND e."begin" = if(entity1 = 'ADE', begin1, begin2)
WHERE d.code IS NOT NULL AND e.code IS NOT NULL
