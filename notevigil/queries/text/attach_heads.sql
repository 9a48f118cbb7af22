-- Every token with its head.
-- uses: token_heads
SELECT * FROM token_heads WHERE sent_id >= 0
