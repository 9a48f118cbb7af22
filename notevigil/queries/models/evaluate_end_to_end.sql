-- Each drug model's related pairs against the labelled ones.
-- uses: current_notes, merge_chunks, classify_relations, usable_pairs
-- replaces: current_notes with sentence_notes
WITH gold AS (
    SELECT DISTINCT doc_id, true AS is_gold,
           [tokens[drug_from + 1].char_begin, tokens[drug_to + 1].char_end] AS drug,
           [tokens[ade_from + 1].char_begin, tokens[ade_to + 1].char_end] AS ade
    FROM usable_pairs JOIN labelled_sentences USING (sentence_id)
    JOIN current_notes USING (sentence_id) WHERE related = 1
), found AS (
    SELECT doc_id, relation = 'is_related' AS is_found,
           if(entity1 = 'ADE', [begin2, end2], [begin1, end1]) AS drug,
           if(entity1 = 'ADE', [begin1, end1], [begin2, end2]) AS ade
    FROM classify_relations
), spans AS (
    SELECT doc_id, list(["begin", "end"]) FILTER (entity <> 'ADE') AS drugs,
           list(["begin", "end"]) FILTER (entity = 'ADE') AS events
    FROM merge_chunks GROUP BY doc_id
), compared AS (
    SELECT drug_model AS model, is_gold, is_found,
           list_contains(drugs, drug) IS TRUE AS has_drug,
           list_contains(events, ade) IS TRUE AS has_event
    FROM gold FULL JOIN found USING (doc_id, drug, ade)
    JOIN current_notes USING (doc_id) LEFT JOIN spans USING (doc_id)
)
SELECT *, n_hit / nullif(n_found, 0) AS "precision", n_hit / nullif(n_gold, 0) AS recall,
       2 * n_hit / nullif(n_found + n_gold, 0) AS f1
FROM (SELECT model, count(*) FILTER (is_found) AS n_found, count(is_gold) AS n_gold,
             count(is_gold) FILTER (is_found) AS n_hit,
             count(is_gold) FILTER (NOT has_drug) AS n_no_drug,
             count(is_gold) FILTER (has_drug AND NOT has_event) AS n_no_event,
             count(is_gold) FILTER (has_drug AND has_event AND is_found IS NULL) AS n_unpaired,
             count(is_gold) FILTER (NOT is_found) AS n_rejected
      FROM (SELECT DISTINCT model FROM label_profiles WHERE model <> 'ade')
      LEFT JOIN compared USING (model) GROUP BY model)
