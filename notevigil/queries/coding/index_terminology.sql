-- The searchable index of both code systems.
-- uses: clean_terms, trigram_vectors
SELECT code_system, code, term, vector FROM clean_terms JOIN trigram_vectors ON text = term
