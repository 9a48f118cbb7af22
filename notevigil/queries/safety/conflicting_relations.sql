-- The patients and code pairs that are both affirmed and denied.
-- uses: coded_pairs
SELECT patient_id, drug_code, event_code,
       count(*) FILTER (relation = 'is_related') AS n_related,
       count(*) FILTER (relation = 'not_related') AS n_not_related,
       last(relation ORDER BY written_at NULLS FIRST, doc_id, begin1, begin2) AS last_relation,
       last(doc_id ORDER BY written_at NULLS FIRST, doc_id) AS last_doc_id
FROM coded_pairs WHERE patient_id IS NOT NULL
GROUP BY ALL HAVING n_related > 0 AND n_not_related > 0
