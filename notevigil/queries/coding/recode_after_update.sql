-- Every mention's code before and after the terms added from 2024 on.
-- uses: coded_mentions, term_distances, clean_terms
WITH earlier AS (
    SELECT entity, text, min(struct_pack(squared, code)).code AS old_code
    FROM term_distances JOIN clean_terms USING (code_system, code, term) WHERE is_old GROUP BY ALL
)
SELECT doc_id, "begin", chunk, m.entity, old_code, code, old_code IS DISTINCT FROM code AS changed
FROM coded_mentions m LEFT JOIN earlier e ON e.entity = m.entity AND text = lower(chunk)
