-- Each term list's chunks against the hand-made ones.
-- uses: term_matches, chunk_tags
WITH models AS (
    SELECT DISTINCT model FROM label_profiles
), found AS (
    SELECT model, doc_id, tok_begin, tok_end
    FROM term_matches JOIN label_profiles USING (model, source_label) WHERE sent_id = -1
), gold AS (
    SELECT model, sentence_id, tok_begin, tok_end FROM models JOIN chunk_tags ON if(
        model = 'ade', layer = 'ade_tag' AND label = 'ADE',
        layer = 'drug_tag' AND label IN ('Drug_BrandName', 'Drug_Ingredient'))
)
SELECT *, n_hit / nullif(n_found, 0) AS "precision", n_hit / nullif(n_gold, 0) AS recall,
       2 * n_hit / nullif(n_found + n_gold, 0) AS f1
FROM (SELECT model,
             (SELECT count(*) FROM found WHERE model = m.model) AS n_found,
             (SELECT count(*) FROM gold WHERE model = m.model) AS n_gold,
             (SELECT count(*) FROM (FROM found INTERSECT FROM gold) WHERE model = m.model) AS n_hit
      FROM models m)
