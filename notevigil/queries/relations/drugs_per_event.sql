-- Every event mention with its related drugs.
-- uses: mention_partners
SELECT doc_id, "begin", chunk AS ade, partners AS drugs FROM mention_partners WHERE entity = 'ADE'
