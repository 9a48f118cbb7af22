-- Each drug's five most similar drugs by their sets of events.
-- uses: drug_event_counts
WITH profiles AS (
    SELECT drug_code, event_code, count(*) OVER (PARTITION BY drug_code) AS size
    FROM drug_event_counts
), compared AS (
    SELECT a.drug_code, b.drug_code AS other_code, count(*) AS n_shared,
           count(*) / (min(a.size) + min(b.size) - count(*)) AS similarity
    FROM profiles a JOIN profiles b USING (event_code) WHERE a.drug_code <> b.drug_code
    GROUP BY ALL
)
SELECT drug_code,
       (row_number() OVER (PARTITION BY drug_code ORDER BY similarity DESC, other_code))::INT
           AS rank,
       other_code, n_shared, similarity
FROM compared QUALIFY rank <= 5
