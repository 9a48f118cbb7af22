-- The labelled pairs that each limit on syntactic distance keeps.
-- uses: usable_pairs, span_distances
WITH measured AS (
    SELECT related, distance FROM usable_pairs
    JOIN (SELECT *, doc_id AS sentence_id FROM span_distances WHERE sent_id = -1)
        USING (sentence_id, from1, to1, from2, to2, drug_first)
)
SELECT cap::INT AS max_distance,
       count(*) FILTER (related = 1 AND distance <= cap) AS n_related,
       count(*) FILTER (related = 0 AND distance <= cap) AS n_unrelated,
       n_related / nullif(count(*) FILTER (related = 1), 0) AS recall
FROM range(1, 21) AS caps(cap) LEFT JOIN measured ON true
GROUP BY cap
