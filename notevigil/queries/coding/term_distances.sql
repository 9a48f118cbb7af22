-- The squared distance of every wording to every term of its code system.
-- uses: wordings, trigram_vectors, index_terminology
SELECT entity, code_system, text, n_mentions, code, term,
       round(list_distance(w.vector, t.vector) ** 2, 9) AS squared
FROM wordings JOIN trigram_vectors w USING (text) JOIN index_terminology t USING (code_system)
