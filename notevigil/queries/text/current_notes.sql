-- The highest revision of each note, once, with the drug model that it is analysed with.
SELECT *, 'dosing_large' AS drug_model FROM notes
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY revision DESC) = 1
