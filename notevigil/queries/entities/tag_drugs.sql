-- The tokens that each drug term list matches.
-- uses: tokenize, term_tags
SELECT model, doc_id, sent_id, tok_id, token, tag
FROM tokenize JOIN term_tags USING (doc_id, sent_id, tok_id)
WHERE model <> 'ade'
