-- The relation classifier against the labelled pairs, threshold by threshold.
-- uses: usable_pairs, span_scores
WITH scored AS (
    SELECT related, score FROM usable_pairs
    LEFT JOIN (SELECT *, doc_id AS sentence_id FROM span_scores WHERE sent_id = -1)
        USING (sentence_id, from1, to1, from2, to2, drug_first)
), verdicts AS (
    SELECT cut::INT AS threshold, related = 1 AS truth, coalesce(score > cut, false) AS said
    FROM range(-4, 5) AS cuts(cut) LEFT JOIN scored ON true
)
SELECT threshold,
       count(*) FILTER (said AND truth) AS tp, count(*) FILTER (said AND NOT truth) AS fp,
       count(*) FILTER (NOT said AND truth) AS fn, count(*) FILTER (NOT said AND NOT truth) AS tn,
       tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall
FROM verdicts GROUP BY threshold
