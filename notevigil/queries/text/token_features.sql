-- The tokens of the notes and, under sent_id -1, of the labelled corpus, with their features.
-- uses: tokenize, labelled_tokens
SELECT *, lower(token) AS word,
       ['bias',
        'word=' || lower(token),
        'suffix=' || right(lower(token), 3),
        'prev=' || coalesce(lag(lower(token)) OVER sentence, '<s>'),
        'next=' || coalesce(lead(lower(token)) OVER sentence, '</s>'),
        'shape=' || CASE WHEN regexp_matches(token, '^[0-9]') THEN 'digit'
                         WHEN regexp_matches(token, '^\p{Lu}') THEN 'upper'
                         WHEN regexp_matches(token, '^[\p{L}\p{N}]') THEN 'lower'
                         ELSE 'punct' END] AS features
FROM (SELECT doc_id, sent_id, tok_id, token FROM tokenize
      UNION ALL
      SELECT sentence_id, -1, tok_id, token FROM labelled_tokens)
WINDOW sentence AS (PARTITION BY doc_id, sent_id ORDER BY tok_id)
