-- The rows, and the different rows, of every model.
SELECT kind, name, 'en' AS lang, count(*) AS n_rows, count(DISTINCT content) AS n_distinct
FROM (SELECT 'lexicon' AS kind, model AS name, t::VARCHAR AS content FROM lexicon t
      UNION ALL SELECT 'label_profiles', model, t::VARCHAR FROM label_profiles t
      UNION ALL SELECT 'tagger_weights', model, t::VARCHAR FROM tagger_weights t
      UNION ALL SELECT 'terminology', code_system, t::VARCHAR FROM terminology t
      UNION ALL SELECT 'word_vectors', 'default', t::VARCHAR FROM word_vectors t
      UNION ALL SELECT 'pos_ranks', 'default', t::VARCHAR FROM pos_ranks t
      UNION ALL SELECT 'arc_weights', 'default', t::VARCHAR FROM arc_weights t
      UNION ALL SELECT 'relation_weights', 'default', t::VARCHAR FROM relation_weights t)
GROUP BY ALL
