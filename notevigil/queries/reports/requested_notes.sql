-- Every request that can be answered as a note of its own, under the request's id.
-- uses: rated_requests
SELECT request_id AS doc_id, n.* EXCLUDE (doc_id), model AS drug_model
FROM rated_requests r JOIN notes n ON n.doc_id = r.doc_id WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY revision DESC) = 1
