-- Every model's chunks that its profile keeps, relabelled.
-- uses: current_notes, term_matches
SELECT model, doc_id, sent_id, "begin", "end", tok_begin, tok_end,
       text["begin" + 1:"end" + 1] AS chunk, label AS entity, source_label
FROM term_matches JOIN label_profiles USING (model, source_label) JOIN current_notes USING (doc_id)
WHERE sent_id >= 0
