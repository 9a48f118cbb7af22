-- Every mention with its vector and code system.
-- uses: merge_chunks, trigram_vectors
SELECT doc_id, "begin", "end", chunk, entity,
       if(entity = 'ADE', 'icd10cm', 'rxnorm') AS code_system, vector
FROM merge_chunks JOIN trigram_vectors ON text = lower(chunk)
