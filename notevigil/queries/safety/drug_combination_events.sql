-- The events that are blamed on two drugs at once.
-- uses: related_pairs
SELECT a.drug_code AS drug_code_a, b.drug_code AS drug_code_b, a.event_code,
       count(DISTINCT (doc_id, event_begin)) AS n_mentions, count(DISTINCT doc_id) AS n_notes,
       count(DISTINCT a.patient_id) AS n_patients
FROM related_pairs a JOIN related_pairs b USING (doc_id, event_begin)
WHERE a.drug_code < b.drug_code
GROUP BY ALL
