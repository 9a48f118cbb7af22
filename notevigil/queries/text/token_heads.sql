-- The parsed head of every token of token_tags.
-- uses: token_tags
WITH ranked AS (
    SELECT doc_id, sent_id, tok_id, pos,
           row_number() OVER by_rank AS place, first_value(tok_id) OVER by_rank AS root
    FROM token_tags LEFT JOIN pos_ranks USING (pos)
    WINDOW by_rank AS (PARTITION BY doc_id, sent_id ORDER BY pos_rank NULLS LAST, tok_id)
), chosen AS (
    SELECT d.doc_id, d.sent_id, d.tok_id,
           first(h.tok_id ORDER BY coalesce(weight, 0) DESC, abs(step), step) AS head_id
    FROM (SELECT *, unnest(range(-8, 9)) AS step FROM ranked) d
    JOIN ranked h ON h.doc_id = d.doc_id AND h.sent_id = d.sent_id AND h.tok_id = d.tok_id + step
    LEFT JOIN arc_weights ON dep_pos = d.pos AND head_pos = h.pos AND head_offset = step
    WHERE h.place < d.place
    GROUP BY ALL
)
SELECT doc_id, sent_id, tok_id, pos, if(place = 1, -1, coalesce(head_id, root)) AS head_id
FROM ranked LEFT JOIN chosen USING (doc_id, sent_id, tok_id)
