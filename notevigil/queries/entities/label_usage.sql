-- What each model finds under each label, and what its profile makes of it.
-- uses: term_matches
SELECT model, source_label, label AS entity, count(*) AS n, count(DISTINCT doc_id) AS n_notes
FROM term_matches LEFT JOIN label_profiles USING (model, source_label)
WHERE sent_id >= 0 GROUP BY ALL
