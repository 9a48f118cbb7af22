-- The tag of every token inside a winning match.
-- uses: term_matches
SELECT model, doc_id, sent_id, tok_id::INT AS tok_id,
       if(tok_id = tok_begin, 'B-', 'I-') || source_label AS tag
FROM (SELECT *, unnest(range(tok_begin, tok_end + 1)) AS tok_id FROM term_matches)
