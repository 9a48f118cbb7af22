-- Every mention with its code and its related partners.
-- uses: coded_mentions, mention_partners
SELECT doc_id, m.chunk AS chunks, "begin", "end", m.entity, coalesce(code, '') AS code,
       partners AS relations
FROM coded_mentions m JOIN mention_partners USING (doc_id, "begin")
