-- One row per note with all its layers.
-- uses: assemble_documents, split_sentences, tokenize, flatten_mentions
-- uses: classify_relations, coded_mentions, current_notes
WITH spans AS (
    SELECT doc_id, layer, list(struct_pack("begin", "end", result) ORDER BY "begin") AS listed
    FROM (SELECT doc_id, 'document' AS layer, "begin", "end", text AS result FROM assemble_documents
          UNION ALL SELECT doc_id, 'sentence', "begin", "end", text FROM split_sentences
          UNION ALL SELECT doc_id, 'token', "begin", "end", token FROM tokenize
          UNION ALL SELECT doc_id, entity, "begin", "end", code FROM coded_mentions)
    WHERE result IS NOT NULL GROUP BY ALL
), chunks AS (
    SELECT doc_id, layer,
           list(struct_pack("begin", "end", result := chunks, entity) ORDER BY "begin") AS listed
    FROM flatten_mentions GROUP BY ALL
), pairs AS (
    SELECT doc_id, list(struct_pack(begin1, begin2, chunk1, chunk2, result := relation)
                        ORDER BY begin1, begin2) AS listed
    FROM classify_relations GROUP BY ALL
)
SELECT doc_id,
       coalesce(any_value(span) FILTER (layer = 'document'), []) AS document,
       coalesce(any_value(span) FILTER (layer = 'sentence'), []) AS sentence,
       coalesce(any_value(span) FILTER (layer = 'token'), []) AS token,
       coalesce(any_value(chunk) FILTER (layer = 'ade_ner_chunk'), []) AS ade_ner_chunk,
       coalesce(any_value(chunk) FILTER (layer = 'clinical_ner_chunk'), []) AS clinical_ner_chunk,
       coalesce(any_value(chunk) FILTER (layer = 'final_ner_chunk'), []) AS final_ner_chunk,
       coalesce(any_value(pair), []) AS relations,
       coalesce(any_value(span) FILTER (layer = 'ADE'), []) AS icd10cm_code,
       coalesce(any_value(span) FILTER (layer = 'Drug_BrandName'), []) AS rxnorm_code
FROM (SELECT doc_id FROM current_notes
      UNION ALL BY NAME SELECT doc_id, layer, listed AS span FROM spans
      UNION ALL BY NAME SELECT doc_id, layer, listed AS chunk FROM chunks
      UNION ALL BY NAME SELECT doc_id, listed AS pair FROM pairs)
GROUP BY doc_id
