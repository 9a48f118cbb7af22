-- The arcs of the training trees, counted by kind.
-- uses: tree_tokens
SELECT d.pos AS dep_pos, h.pos AS head_pos, h.tok_id - d.tok_id AS head_offset,
       count(*) AS n, ln(1 + count(*)) AS weight
FROM tree_tokens d JOIN tree_tokens h ON h.sentence_id = d.sentence_id AND h.tok_id = d.head_id
WHERE d.fold = 'train' AND d.pos IS NOT NULL AND h.pos IS NOT NULL
GROUP BY ALL
