-- Every drug span with the models that vote for it.
-- uses: apply_label_profiles
SELECT doc_id, "begin", "end", chunk, list(model ORDER BY model) AS models, count(*)::INT AS votes,
       count(*) > (SELECT count(DISTINCT model) / 2 FROM label_profiles WHERE model <> 'ade')
           AS accepted
FROM apply_label_profiles WHERE model <> 'ade'
GROUP BY doc_id, "begin", "end", chunk
