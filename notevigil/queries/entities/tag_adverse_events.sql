-- Every token with its tag from the adverse-event term list.
-- uses: tokenize, term_tags
SELECT doc_id, sent_id, tok_id, token, coalesce(tag, 'O') AS tag
FROM tokenize LEFT JOIN (FROM term_tags WHERE model = 'ade') USING (doc_id, sent_id, tok_id)
