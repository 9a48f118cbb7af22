-- The codes whose terms lie close together.
-- uses: index_terminology
SELECT * EXCLUDE (squared), sqrt(squared) AS distance
FROM (SELECT code_system, a.code AS code_a, b.code AS code_b, a.term AS term_a, b.term AS term_b,
             round(list_distance(a.vector, b.vector) ** 2, 9) AS squared
      FROM index_terminology a JOIN index_terminology b USING (code_system) WHERE a.code < b.code)
WHERE squared <= 0.25
QUALIFY row_number() OVER (PARTITION BY code_system, code_a, code_b
                           ORDER BY squared, term_a, term_b) = 1
