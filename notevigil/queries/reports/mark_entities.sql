-- Every note's text with its mentions marked inline.
-- uses: current_notes, merge_chunks
WITH marks AS (
    SELECT *, lag("end", 1, -1) OVER (PARTITION BY doc_id ORDER BY "begin") AS previous_end
    FROM merge_chunks
)
SELECT doc_id,
       coalesce(string_agg(text[previous_end + 2:"begin"]
                           || '[' || chunk || '](' || entity || ')', ''
                           ORDER BY "begin"), '') || text[coalesce(max("end"), -1) + 2:] AS marked,
       count(chunk) AS n_marks
FROM current_notes LEFT JOIN marks USING (doc_id)
GROUP BY doc_id, text
