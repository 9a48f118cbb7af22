-- The report in the compatibility layout.
-- uses: positional_codes, classify_relations
SELECT c.doc_id,
       (row_number() OVER (PARTITION BY c.doc_id ORDER BY entity <> 'ADE', "begin") - 1)::INT
           AS row_no,
       chunk AS chunks, "begin", "end", entity,
       shown_code || if(entity = 'ADE', '     [icd10cm_code]', '    [rxnorm_code]') AS code,
       coalesce(string_agg(if(entity = 'ADE', ' ', ',') || if(chunk1 = chunk, chunk2, chunk1), ''
                           ORDER BY begin1, begin2), '') AS relations
FROM positional_codes c
LEFT JOIN classify_relations r ON r.doc_id = c.doc_id AND chunk IN (chunk1, chunk2)
WHERE shown_code IS NOT NULL
GROUP BY c.doc_id, chunk, "begin", "end", entity, shown_code
