-- The best tag of each tagger for every token of token_features.
-- uses: token_features
WITH contexts AS (
    SELECT row_number() OVER () AS context, *
    FROM (SELECT DISTINCT word, features FROM token_features)
), by_vector AS (
    SELECT token AS word, model, tag, sum(vector[substr(feature, 5)::INT + 1] * weight) AS weight
    FROM word_vectors, (SELECT * FROM tagger_weights WHERE feature LIKE 'vec=%')
    GROUP BY ALL
), terms AS (
    SELECT context, model, tag, weight
    FROM (SELECT context, unnest(features) AS feature FROM contexts)
    JOIN tagger_weights USING (feature)
    UNION ALL
    SELECT context, model, tag, weight FROM contexts JOIN by_vector USING (word)
    UNION ALL
    SELECT context, model, tag, 0 FROM contexts, (SELECT DISTINCT model, tag FROM tagger_weights)
), best AS (
    SELECT context,
           first(tag ORDER BY score DESC, tag) FILTER (model = 'pos') AS pos,
           first(tag ORDER BY score DESC, tag) FILTER (model = 'ade') AS ade_tag,
           first(tag ORDER BY score DESC, tag) FILTER (model = 'drug') AS drug_tag
    FROM (SELECT context, model, tag, round(sum(weight), 9) + 0 AS score FROM terms GROUP BY ALL)
    GROUP BY context
)
SELECT doc_id, sent_id, tok_id, token, word, pos, ade_tag, drug_tag
FROM token_features JOIN contexts USING (word, features) JOIN best USING (context)
