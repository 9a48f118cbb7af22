-- The pairs, notes and patients of each code pair.
-- uses: related_pairs
SELECT drug_code, event_code, count(*) AS n_pairs, count(DISTINCT doc_id) AS n_notes,
       count(DISTINCT patient_id) AS n_patients,
       min(written_at)::DATE AS first_day, max(written_at)::DATE AS last_day
FROM related_pairs GROUP BY ALL
