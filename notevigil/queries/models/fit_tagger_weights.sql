-- Naive Bayes weights of the three taggers.
-- uses: labelled_tokens, token_features
WITH examples AS (
    SELECT unnest(['pos', 'ade', 'drug']) AS model,
           unnest([pos, ade_tag, drug_tag]) AS tag, features
    FROM labelled_tokens t
    JOIN token_features f ON f.doc_id = sentence_id AND f.sent_id = -1 AND f.tok_id = t.tok_id
    WHERE fold = 'train'
), counts AS (
    SELECT model, tag, feature, count(*) AS seen
    FROM (SELECT model, tag, unnest(features) AS feature FROM examples WHERE tag IS NOT NULL)
    GROUP BY ALL
), features AS (
    SELECT *, count(*) OVER (PARTITION BY model, split_part(feature, '=', 1)) AS of_kind
    FROM (SELECT DISTINCT model, feature FROM counts)
), tags AS (
    SELECT model, tag, seen AS of_tag, sum(seen) OVER (PARTITION BY model) AS of_model
    FROM counts WHERE feature = 'bias'
)
SELECT model, feature, tag, coalesce(seen, 0) AS n,
       ln(if(feature = 'bias', of_tag / of_model, (n + 1) / (of_tag + of_kind))) AS weight
FROM features JOIN tags USING (model) LEFT JOIN counts USING (model, feature, tag)
