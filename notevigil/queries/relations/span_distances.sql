-- The tree distance of every candidate pair and, under sent_id -1, of every usable labelled pair.
-- uses: merge_chunks, usable_pairs, token_heads
WITH RECURSIVE pairs AS (
    SELECT doc_id, sent_id, a.tok_begin AS from1, a.tok_end AS to1, b.tok_begin AS from2,
           b.tok_end AS to2, b.entity = 'ADE' AS drug_first
    FROM merge_chunks a JOIN merge_chunks b USING (doc_id, sent_id)
    WHERE a."begin" < b."begin" AND a.entity <> b.entity
    UNION
    SELECT sentence_id, -1, from1, to1, from2, to2, drug_first FROM usable_pairs
), spans AS (
    SELECT DISTINCT doc_id, sent_id, unnest([from1, from2]) AS low, unnest([to1, to2]) AS high
    FROM pairs
), climbs AS (
    SELECT doc_id, sent_id, low, high, min(tok_id) AS tok_id, 0 AS steps
    FROM spans JOIN token_heads USING (doc_id, sent_id)
    WHERE tok_id BETWEEN low AND high AND head_id NOT BETWEEN low AND high
    GROUP BY ALL
    UNION ALL
    SELECT doc_id, sent_id, low, high, head_id, steps + 1
    FROM climbs JOIN token_heads USING (doc_id, sent_id, tok_id) WHERE head_id >= 0
)
SELECT p.*, min(a.steps + b.steps) AS distance
FROM pairs p
JOIN climbs a ON a.doc_id = p.doc_id AND a.sent_id = p.sent_id AND a.low = from1 AND a.high = to1
JOIN climbs b ON b.doc_id = p.doc_id AND b.sent_id = p.sent_id AND b.low = from2 AND b.high = to2
    AND b.tok_id = a.tok_id
GROUP BY ALL
