-- The coded pairs that are related.
-- uses: coded_pairs
SELECT * FROM coded_pairs WHERE relation = 'is_related'
