-- Every mention with its nearest code and its note's attributes.
-- uses: merge_chunks, code_candidates, current_notes
SELECT m.*, code, term, distance, patient_id, site, note_type, written_at, received_at
FROM merge_chunks m JOIN current_notes USING (doc_id)
LEFT JOIN code_candidates c ON c.entity = m.entity AND c.text = lower(chunk) AND rank = 1
