-- How far every two drug models agree.
-- uses: apply_label_profiles
WITH models AS (
    SELECT model, count(doc_id) AS n
    FROM (SELECT DISTINCT model FROM label_profiles WHERE model <> 'ade')
    LEFT JOIN apply_label_profiles USING (model)
    GROUP BY model
), meetings AS (
    SELECT a.model AS model_a, b.model AS model_b, count(*) AS overlapping,
           count(*) FILTER (a."begin" = b."begin" AND a."end" = b."end") AS same
    FROM apply_label_profiles a JOIN apply_label_profiles b USING (doc_id, sent_id)
    WHERE a."begin" <= b."end" AND b."begin" <= a."end"
    GROUP BY ALL
)
SELECT a.model AS model_a, b.model AS model_b, a.n AS n_a, b.n AS n_b,
       coalesce(same, 0) AS n_same, coalesce(overlapping - same, 0) AS n_partial,
       n_same / nullif(n_a + n_b - n_same, 0) AS agreement
FROM models a JOIN models b ON a.model < b.model
LEFT JOIN meetings m ON m.model_a = a.model AND m.model_b = b.model
