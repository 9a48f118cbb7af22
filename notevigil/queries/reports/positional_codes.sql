-- Every chunk from before the merge, with the code at its list position after the merge.
-- uses: apply_label_profiles, coded_mentions
SELECT doc_id, entity, "begin", "end", chunk, shown_code
FROM (SELECT *, row_number() OVER (PARTITION BY doc_id, entity ORDER BY "begin") AS place
      FROM apply_label_profiles WHERE model IN ('ade', 'dosing_large'))
LEFT JOIN (SELECT doc_id, entity, code AS shown_code,
                  row_number() OVER (PARTITION BY doc_id, entity ORDER BY "begin") AS place
           FROM coded_mentions WHERE code IS NOT NULL) USING (doc_id, entity, place)
