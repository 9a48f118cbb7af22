-- The current notes, to be analysed with the drug model broad_enriched.
SELECT *, 'broad_enriched' AS drug_model FROM notes
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY revision DESC) = 1
