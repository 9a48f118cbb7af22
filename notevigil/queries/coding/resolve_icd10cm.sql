-- Every event mention with the nearest diagnosis code.
-- uses: coded_mentions
SELECT doc_id, "begin", "end", chunk, code, term, distance FROM coded_mentions WHERE entity = 'ADE'
