-- The five nearest codes of every wording.
-- uses: term_distances
SELECT entity, text,
       (row_number() OVER (PARTITION BY entity, text ORDER BY best.squared, code))::INT AS rank,
       code, best.term AS term, sqrt(best.squared) AS distance, n_mentions
FROM (SELECT entity, text, n_mentions, code, min(struct_pack(squared, term)) AS best
      FROM term_distances GROUP BY ALL)
QUALIFY rank <= 5
