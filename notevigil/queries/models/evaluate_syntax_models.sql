-- The tagger and the parser against the labelled trees.
-- uses: tree_tokens, token_heads
SELECT g.pos AS gold_pos, p.pos AS predicted_pos, count(*) AS n_tokens,
       count(*) FILTER (g.head_id = p.head_id) AS n_head_right
FROM tree_tokens g
JOIN token_heads p ON doc_id = sentence_id AND sent_id = -1 AND p.tok_id = g.tok_id
WHERE g.pos IS NOT NULL GROUP BY ALL
