-- Every drug mention with the nearest drug code.
-- uses: coded_mentions
SELECT doc_id, "begin", "end", chunk, code, term, distance FROM coded_mentions WHERE entity <> 'ADE'
