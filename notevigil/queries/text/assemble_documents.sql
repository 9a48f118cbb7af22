-- Every note that has text, as one span.
-- uses: current_notes
SELECT doc_id, 0 AS "begin", (length(text) - 1)::INT AS "end", text
FROM current_notes WHERE text <> ''
