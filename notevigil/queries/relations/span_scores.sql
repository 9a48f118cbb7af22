-- The classifier's score for the pairs of span_distances that are at most ten edges apart.
-- uses: span_distances, token_tags
WITH pairs AS (
    SELECT *,
           row_number() OVER (ORDER BY doc_id, sent_id, from1, to1, from2, to2, drug_first) AS pair
    FROM span_distances WHERE distance <= 10
), around AS (
    SELECT * FROM (SELECT *, unnest(range(from1 - 3, to2 + 1)) AS tok_id FROM pairs)
    JOIN token_tags USING (doc_id, sent_id, tok_id)
), features AS (
    SELECT pair, unnest(['bias', if(drug_first, 'order=drug_first', 'order=ade_first')]) AS feature,
           1::DOUBLE AS value
    FROM pairs
    UNION ALL
    SELECT pair, 'distance', distance FROM pairs
    UNION ALL
    SELECT pair, 'before=' || word, 1 FROM around WHERE tok_id < from1
    UNION ALL
    SELECT pair, unnest(['between=' || word, 'between_pos=' || pos]), 1
    FROM around WHERE tok_id > to1 AND tok_id < from2
    UNION ALL
    SELECT pair, if(tok_id <= to1, 'vec1=', 'vec2=') || (generate_subscripts(vector, 1) - 1),
           unnest(vector)::DOUBLE / if(tok_id <= to1, to1 - from1 + 1, to2 - from2 + 1)
    FROM around JOIN word_vectors v ON v.token = word
    WHERE tok_id BETWEEN from1 AND to1 OR tok_id >= from2
)
SELECT * EXCLUDE (pair) FROM pairs
JOIN (SELECT pair, round(sum(value * coalesce(weight, 0)), 9) AS score
      FROM features LEFT JOIN relation_weights USING (feature) GROUP BY pair) USING (pair)
