-- Every mention with its code by word vectors, and its drug-first pairs within six edges.
-- uses: coded_mentions, classify_relations
-- replaces: current_notes with enriched_notes
-- replaces: trigram_vectors with mean_word_vectors
WITH sides AS (
    SELECT doc_id, unnest([begin1, begin2]) AS "begin", unnest([begin2, begin1]) AS partner_begin,
           unnest([chunk2, chunk1]) AS partner, if(score > 0, 'linked', 'unlinked') AS relation
    FROM classify_relations WHERE entity2 = 'ADE' AND distance <= 6
), listed AS (
    SELECT doc_id, "begin",
           list(struct_pack(partner_begin, partner, relation) ORDER BY partner_begin) AS pairs
    FROM sides GROUP BY ALL
)
SELECT doc_id, chunk AS chunks, "begin", "end", entity, coalesce(code, '') AS code,
       coalesce(pairs, []) AS pairs
FROM coded_mentions LEFT JOIN listed USING (doc_id, "begin")
