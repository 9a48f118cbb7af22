-- Every drug mention with its related events.
-- uses: mention_partners
SELECT doc_id, "begin", chunk AS drug, partners AS events
FROM mention_partners WHERE entity <> 'ADE'
