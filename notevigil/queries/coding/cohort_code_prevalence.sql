-- How common each code is in each cohort and in all notes.
-- uses: select_notes, coded_mentions, current_notes
SELECT cohort, entity, code, count(DISTINCT doc_id) AS n_notes, cohort_notes,
       n_notes / cohort_notes AS share, overall_share
FROM select_notes JOIN coded_mentions USING (doc_id)
JOIN (SELECT cohort, count(*) AS cohort_notes FROM select_notes GROUP BY cohort) USING (cohort)
JOIN (SELECT entity, code,
             count(DISTINCT doc_id) / (SELECT count(*) FROM current_notes) AS overall_share
      FROM coded_mentions GROUP BY entity, code) USING (entity, code)
GROUP BY cohort, entity, code, cohort_notes, overall_share
