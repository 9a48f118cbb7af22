-- Each code pair quarter by quarter.
-- uses: related_pairs, coded_mentions
WITH counts AS (
    SELECT drug_code, event_code, date_trunc('quarter', written_at)::DATE AS quarter,
           count(DISTINCT doc_id) AS n_notes
    FROM related_pairs GROUP BY ALL
), drugs AS (
    SELECT code AS drug_code, date_trunc('quarter', written_at)::DATE AS quarter,
           count(DISTINCT doc_id) AS n_drug_notes
    FROM coded_mentions WHERE entity <> 'ADE' GROUP BY ALL
)
SELECT c.*, n_drug_notes, c.n_notes / n_drug_notes AS rate,
       coalesce(max(e.n_notes) FILTER (e.quarter + INTERVAL 3 MONTH = c.quarter), 0) AS previous_n,
       sum(e.n_notes)::BIGINT AS total_n
FROM counts c JOIN drugs USING (drug_code, quarter)
JOIN counts e
    ON e.drug_code = c.drug_code AND e.event_code = c.event_code AND e.quarter <= c.quarter
GROUP BY ALL
