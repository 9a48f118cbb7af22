-- Where the compatibility layout goes wrong.
-- uses: positional_codes, coded_mentions
SELECT doc_id, entity, "begin", c.chunk, shown_code, code AS right_code,
       CASE WHEN code IS NULL THEN 'extra' WHEN shown_code IS NULL THEN 'lost'
            ELSE 'wrong_code' END AS problem
FROM positional_codes c LEFT JOIN coded_mentions USING (doc_id, entity, "begin", "end")
WHERE shown_code IS DISTINCT FROM code
