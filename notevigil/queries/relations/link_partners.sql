-- Every mention with each of its related partners.
-- uses: merge_chunks, classify_relations
SELECT doc_id, "begin", chunk, entity, partner_begin, partner
FROM merge_chunks
LEFT JOIN (SELECT doc_id, unnest([begin1, begin2]) AS "begin",
                  unnest([begin2, begin1]) AS partner_begin, unnest([chunk2, chunk1]) AS partner
           FROM classify_relations WHERE relation = 'is_related') USING (doc_id, "begin")
