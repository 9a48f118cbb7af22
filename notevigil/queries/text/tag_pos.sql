-- Every token with its part of speech.
-- uses: token_tags
SELECT doc_id, sent_id, tok_id, token, pos FROM token_tags WHERE sent_id >= 0
