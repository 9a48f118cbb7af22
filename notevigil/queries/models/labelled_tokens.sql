-- Every token of the labelled corpus, once.
SELECT sentence_id, fold, text, (generate_subscripts(tokens, 1) - 1)::INT AS tok_id,
       unnest(tokens, recursive := true)
FROM (SELECT DISTINCT * FROM labelled_sentences)
