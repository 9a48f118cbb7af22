-- Every token with its word vector, or zeros.
-- uses: tokenize
SELECT doc_id, sent_id, tok_id, t.token,
       coalesce(vector, list_resize([]::FLOAT[], 32, 0::FLOAT)) AS vector, vector IS NULL AS is_oov
FROM tokenize t LEFT JOIN word_vectors v ON v.token = lower(t.token)
