-- The pairs at most ten edges apart.
-- uses: classify_relations
SELECT * EXCLUDE (score, relation) FROM classify_relations
