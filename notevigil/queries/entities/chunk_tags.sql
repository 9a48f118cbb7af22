-- The spans that the hand-made tags describe.
-- uses: labelled_tokens
WITH tags AS (
    SELECT *, unnest(['ade_tag', 'drug_tag']) AS layer, unnest([ade_tag, drug_tag]) AS tag
    FROM labelled_tokens
), marked AS (
    SELECT *, coalesce(tag LIKE 'I-%'
                       AND lag(tag) OVER (PARTITION BY sentence_id, layer ORDER BY tok_id)
                           IN (tag, 'B' || tag[2:]), false) AS continues
    FROM tags
), numbered AS (
    SELECT *,
           sum((NOT continues)::INT) OVER (PARTITION BY sentence_id, layer ORDER BY tok_id) AS run
    FROM marked
)
SELECT sentence_id, layer, min(tok_id) AS tok_begin, max(tok_id) AS tok_end,
       min(char_begin) AS "begin", max(char_end) AS "end",
       min(text)[min(char_begin) + 1:max(char_end) + 1] AS chunk, min(tag)[3:] AS label
FROM numbered WHERE tag[:2] IN ('B-', 'I-')
GROUP BY sentence_id, layer, run
