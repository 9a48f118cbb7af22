-- One row per annotation of all eighteen layers.
-- uses: assemble_documents, split_sentences, tokenize, embed_tokens, attach_heads, term_tags
-- uses: apply_label_profiles, embed_chunks, coded_mentions, classify_relations
-- replaces: current_notes with greedy_notes
SELECT doc_id, 'document' AS layer, "begin", "end", text AS result,
       NULL::VARCHAR AS entity, NULL::DOUBLE[] AS vector
FROM assemble_documents
UNION ALL BY NAME
SELECT doc_id, 'sentence' AS layer, "begin", "end", text AS result FROM split_sentences
UNION ALL BY NAME
SELECT doc_id, "begin", "end",
       unnest(['token', 'embeddings', 'pos_tags', 'dependencies', 'ade_ner', 'clinical_ner']) AS layer,
       unnest([t.token, t.token, pos, head_id::VARCHAR,
               coalesce(a.tag, 'O'), coalesce(d.tag, 'O')]) AS result,
       unnest([NULL, vector::DOUBLE[]]) AS vector
FROM tokenize t
JOIN embed_tokens USING (doc_id, sent_id, tok_id)
JOIN attach_heads USING (doc_id, sent_id, tok_id)
LEFT JOIN (FROM term_tags WHERE model = 'ade') a USING (doc_id, sent_id, tok_id)
LEFT JOIN (FROM term_tags WHERE model = 'drugs_greedy') d USING (doc_id, sent_id, tok_id)
UNION ALL BY NAME
SELECT doc_id, if(model = 'ade', 'ade_ner_chunk', 'clinical_ner_chunk') AS layer, "begin", "end",
       chunk AS result, entity
FROM apply_label_profiles WHERE model IN ('ade', 'drugs_greedy')
UNION ALL BY NAME
SELECT doc_id, "begin", "end", chunk AS result, entity,
       unnest(['final_ner_chunk', 'final_chunk_doc', 'sbert_embeddings',
               lower(entity) || '_embeddings']) AS layer,
       unnest([NULL, NULL, vector, vector]) AS vector
FROM embed_chunks
UNION ALL BY NAME
SELECT doc_id, if(entity = 'ADE', 'icd10cm_code', 'rxnorm_code') AS layer, "begin", "end",
       code AS result
FROM coded_mentions WHERE code IS NOT NULL
UNION ALL BY NAME
SELECT doc_id, 'relations' AS layer, begin1 AS "begin", end2 AS "end", relation AS result
FROM classify_relations
