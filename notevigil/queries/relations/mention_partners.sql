-- Every mention with the list of its related partners.
-- uses: link_partners
SELECT doc_id, "begin", chunk, entity,
       coalesce(list(partner ORDER BY partner_begin) FILTER (partner IS NOT NULL), []) AS partners
FROM link_partners GROUP BY ALL
