-- The chunks of the three chunk layers, numbered per note.
-- uses: apply_label_profiles, merge_chunks
SELECT doc_id, layer,
       (row_number() OVER (PARTITION BY doc_id, layer ORDER BY "begin") - 1)::INT AS position,
       chunk AS chunks, "begin", "end", entity
FROM (SELECT *, if(model = 'ade', 'ade_ner_chunk', 'clinical_ner_chunk') AS layer
      FROM apply_label_profiles WHERE model IN ('ade', 'dosing_large')
      UNION ALL BY NAME
      SELECT *, 'final_ner_chunk' AS layer FROM merge_chunks)
