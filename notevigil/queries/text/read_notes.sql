-- Each note's current revision, whether it has text to analyse, and how often it was delivered.
-- uses: current_notes
SELECT doc_id, revision, patient_id, site, note_type, text,
       CASE WHEN text IS NULL THEN 'no_text'
            WHEN trim(text, E' \t\r\n') = '' THEN 'blank'
            ELSE 'ok' END AS status,
       n_rows, n_revisions
FROM current_notes
JOIN (SELECT doc_id, count(*) AS n_rows, count(DISTINCT revision) AS n_revisions
      FROM notes GROUP BY doc_id) USING (doc_id)
