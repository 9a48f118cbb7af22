-- The related pairs at every level of both code hierarchies.
-- uses: related_pairs
WITH RECURSIVE memberships AS (
    SELECT code_system, code, code AS broader FROM terminology
    UNION
    SELECT m.code_system, m.code, parent_code
    FROM memberships m JOIN terminology t ON t.code_system = m.code_system AND t.code = broader
    WHERE parent_code IS NOT NULL
)
SELECT d.broader AS drug_group, e.broader AS event_group, count(DISTINCT doc_id) AS n_notes,
       count(*) AS n_pairs
FROM related_pairs
JOIN memberships d ON d.code_system = 'rxnorm' AND d.code = drug_code
JOIN memberships e ON e.code_system = 'icd10cm' AND e.code = event_code
GROUP BY ALL
