-- How often each drug wording shares a sentence with each event wording.
-- uses: candidate_pairs
SELECT regexp_replace(lower(if(entity1 = 'ADE', chunk2, chunk1)), '[ \t\r\n]+', ' ', 'g') AS drug,
       regexp_replace(lower(if(entity1 = 'ADE', chunk1, chunk2)), '[ \t\r\n]+', ' ', 'g') AS ade,
       count(*) AS n_pairs, count(DISTINCT (doc_id, sent_id)) AS n_sentences,
       count(DISTINCT doc_id) AS n_notes
FROM candidate_pairs GROUP BY ALL
