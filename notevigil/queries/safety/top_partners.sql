-- Each code's five most frequent partners.
-- uses: drug_event_counts
SELECT entity, code,
       (row_number() OVER (PARTITION BY entity, code ORDER BY n_notes DESC, partner_code))::INT
           AS rank,
       partner_code, n_notes, n_notes / sum(n_notes) OVER (PARTITION BY entity, code) AS share
FROM (SELECT unnest(['Drug_BrandName', 'ADE']) AS entity, unnest([drug_code, event_code]) AS code,
             unnest([event_code, drug_code]) AS partner_code, n_notes
      FROM drug_event_counts)
QUALIFY rank <= 5
