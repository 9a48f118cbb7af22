-- Whether each labelled sentence is a tree, and how deep.
-- uses: labelled_tokens
WITH RECURSIVE descents AS (
    SELECT sentence_id, tok_id AS node, 0 AS depth FROM labelled_tokens WHERE head_id = -1
    UNION ALL
    SELECT t.sentence_id, tok_id, depth + 1
    FROM descents d JOIN labelled_tokens t ON t.sentence_id = d.sentence_id AND head_id = node
), heads AS (
    SELECT sentence_id, count(tok_id)::INT AS n_tokens, count(*) FILTER (head_id = -1) AS roots,
           count(head_id) = count(*) AND min(head_id) >= -1 AND max(head_id) < count(*) AS in_range
    FROM (SELECT DISTINCT sentence_id FROM labelled_sentences)
    LEFT JOIN labelled_tokens USING (sentence_id) GROUP BY ALL
)
SELECT sentence_id, n_tokens,
       CASE WHEN n_tokens = 0 THEN 'empty' WHEN NOT in_range THEN 'bad_head'
            WHEN roots <> 1 THEN 'bad_root' WHEN reached < n_tokens THEN 'cycle'
            ELSE 'ok' END AS status,
       if(status = 'ok', deepest, NULL) AS depth
FROM heads
LEFT JOIN (SELECT sentence_id, count(*) AS reached, max(depth) AS deepest
           FROM descents GROUP BY ALL)
    USING (sentence_id)
