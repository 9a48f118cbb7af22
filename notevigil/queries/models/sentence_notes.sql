-- Every labelled sentence that has tokens, as a note of its own for each drug model.
SELECT row_number() OVER (ORDER BY sentence_id, drug_model) AS doc_id, *
FROM (SELECT DISTINCT sentence_id, text FROM labelled_sentences WHERE len(tokens) > 0),
     (SELECT DISTINCT model AS drug_model FROM label_profiles WHERE model <> 'ade')
