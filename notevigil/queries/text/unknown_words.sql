-- The words with a letter that have no vector.
-- uses: embed_tokens
SELECT lower(token) AS word, count(*) AS n, count(DISTINCT doc_id) AS n_notes,
       min(doc_id) AS first_doc_id
FROM embed_tokens WHERE is_oov AND regexp_matches(token, '\p{L}')
GROUP BY ALL
