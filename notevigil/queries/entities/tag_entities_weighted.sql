-- Every token with its tags from the statistical taggers.
-- uses: token_tags
SELECT doc_id, sent_id, tok_id, token, ade_tag, drug_tag FROM token_tags WHERE sent_id >= 0
