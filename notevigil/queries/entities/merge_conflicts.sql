-- Which wordings displace which in the merge.
-- uses: apply_label_profiles, merge_chunks
WITH losses AS (
    SELECT c.doc_id, c."begin", c.entity AS dropped_entity, lower(c.chunk) AS dropped_text,
           first(lower(m.chunk) ORDER BY m."begin" - m."end", m.entity = 'ADE', m."begin")
               AS winner_text
    FROM (FROM apply_label_profiles ANTI JOIN merge_chunks USING (doc_id, "begin", entity)) c
    JOIN merge_chunks m ON m.doc_id = c.doc_id AND m."begin" <= c."end" AND c."begin" <= m."end"
    WHERE c.model IN ('ade', 'dosing_large')
    GROUP BY ALL
)
SELECT dropped_entity, dropped_text, winner_text, count(*) AS n, count(DISTINCT doc_id) AS n_notes
FROM losses GROUP BY ALL
