-- Every revision as a note of its own, with its real id as note_id.
SELECT row_number() OVER (ORDER BY doc_id, revision) AS doc_id, doc_id AS note_id,
       * EXCLUDE (doc_id), 'dosing_large' AS drug_model
FROM (SELECT DISTINCT * FROM notes)
