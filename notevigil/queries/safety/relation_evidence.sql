-- The three strongest sentences of each code pair.
-- uses: related_pairs, split_sentences
SELECT drug_code, event_code,
       (row_number() OVER (PARTITION BY drug_code, event_code
                           ORDER BY score DESC, doc_id, sent_id))::INT AS rank,
       doc_id, sent_id, score, text AS sentence
FROM (SELECT drug_code, event_code, doc_id, sent_id, max(score) AS score FROM related_pairs
      GROUP BY ALL)
JOIN split_sentences USING (doc_id, sent_id)
QUALIFY rank <= 3
