-- The mentions: drug and event chunks without overlaps.
-- uses: apply_label_profiles, current_notes
SELECT doc_id, sent_id, unnest(list_reduce(contenders, lambda kept, next: if(
           len(list_filter(kept, lambda k: k.begin <= next[1].end AND next[1].begin <= k.end)) > 0,
           kept, kept || next)), recursive := true)
FROM (SELECT doc_id, sent_id,
             list([struct_pack("begin", "end", tok_begin, tok_end, chunk, entity, source_label)]
                  ORDER BY "begin" - "end", model = 'ade', "begin") AS contenders
      FROM apply_label_profiles JOIN current_notes USING (doc_id)
      WHERE model IN ('ade', drug_model) GROUP BY ALL)
