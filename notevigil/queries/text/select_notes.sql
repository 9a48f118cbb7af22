-- The current notes of each review cohort.
-- uses: current_notes
SELECT DISTINCT cohort, doc_id, revision, text
FROM review_requests JOIN current_notes USING (doc_id)
WHERE cohort IS NOT NULL
