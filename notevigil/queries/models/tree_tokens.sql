-- The tokens of the labelled sentences that are trees.
-- uses: labelled_tokens, validate_treebank
SELECT * FROM labelled_tokens
SEMI JOIN (FROM validate_treebank WHERE status = 'ok') USING (sentence_id)
