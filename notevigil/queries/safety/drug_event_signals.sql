-- The reporting odds ratio of each code pair.
-- uses: drug_event_counts
SELECT *, if(b * c * d > 0, a * d / (b * c), NULL) AS ror,
       ror * exp(-1.96 * sqrt(1 / a + 1 / nullif(b, 0) + 1 / nullif(c, 0) + 1 / nullif(d, 0)))
           AS ror_low,
       coalesce(a >= 3 AND ror_low > 1, false) AS signal
FROM (SELECT drug_code, event_code, n_notes AS a,
             (sum(n_notes) OVER (PARTITION BY drug_code) - a)::BIGINT AS b,
             (sum(n_notes) OVER (PARTITION BY event_code) - a)::BIGINT AS c,
             (sum(n_notes) OVER () - a - b - c)::BIGINT AS d
      FROM drug_event_counts)
