-- The days from a patient's first note of a drug to the first that relates an event to it.
-- uses: related_pairs, coded_mentions
WITH delays AS (
    SELECT drug_code, event_code, (onset - start)::INT AS days
    FROM (SELECT patient_id, drug_code, event_code, min(written_at)::DATE AS onset
          FROM related_pairs WHERE written_at IS NOT NULL GROUP BY ALL)
    JOIN (SELECT patient_id, code AS drug_code, min(written_at)::DATE AS start
          FROM coded_mentions WHERE entity <> 'ADE' GROUP BY ALL) USING (patient_id, drug_code)
)
SELECT drug_code, event_code, count(*) AS n_patients, count(*) FILTER (days = 0) AS n_same_day,
       median(days)::DOUBLE AS median_days, max(days) AS max_days
FROM delays GROUP BY ALL
