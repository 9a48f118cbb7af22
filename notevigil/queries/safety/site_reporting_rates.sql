-- Each site's flagged notes against what its note types suggest.
-- uses: current_notes, classify_relations
WITH flags AS (
    SELECT site, note_type,
           (doc_id IN (SELECT doc_id FROM classify_relations WHERE relation = 'is_related'))::INT
               AS flag
    FROM current_notes
)
SELECT site, count(*) AS n_notes, sum(flag)::BIGINT AS n_flagged, avg(flag) AS rate,
       sum(usual) AS expected, sum(flag) / nullif(sum(usual), 0) AS ratio
FROM (SELECT *, avg(flag) OVER (PARTITION BY note_type) AS usual FROM flags)
GROUP BY site
