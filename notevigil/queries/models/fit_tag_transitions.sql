-- How likely each event and drug tag is after each other one, or at the start of a sentence.
-- uses: labelled_tokens
WITH tagged AS (
    SELECT sentence_id, tok_id, unnest(['ade', 'drug']) AS model, unnest([ade_tag, drug_tag]) AS tag
    FROM labelled_tokens WHERE fold = 'train'
), counts AS (
    SELECT model, earlier, tag, count(*) AS seen
    FROM (SELECT *, lag(tag, 1, '<s>') OVER (PARTITION BY model, sentence_id ORDER BY tok_id) AS earlier
          FROM tagged)
    GROUP BY ALL
), tags AS (
    SELECT DISTINCT model, tag FROM tagged WHERE tag IS NOT NULL
), states AS (
    SELECT model, tag AS earlier FROM tags UNION SELECT model, '<s>' FROM tags
)
SELECT model, 'after=' || earlier AS feature, tag, coalesce(seen, 0) AS n,
       ln((n + 1) / sum(coalesce(seen, 0) + 1) OVER (PARTITION BY model, earlier)) AS weight
FROM states JOIN tags USING (model) LEFT JOIN counts USING (model, earlier, tag)
