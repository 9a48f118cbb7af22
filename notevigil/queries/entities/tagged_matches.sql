-- The chunks that the statistical taggers mark, in the form of term_matches.
-- uses: tag_entities_weighted, tokenize
WITH tags AS (
    SELECT *, unnest(['ade', 'dosing_large']) AS model, unnest([ade_tag, drug_tag]) AS tag
    FROM tag_entities_weighted JOIN tokenize USING (doc_id, sent_id, tok_id)
), marked AS (
    SELECT *,
           tag LIKE 'I-%' AND lag(tag, 1, 'O') OVER sentence IN (tag, 'B' || tag[2:]) AS continues
    FROM tags WINDOW sentence AS (PARTITION BY model, doc_id, sent_id ORDER BY tok_id)
), numbered AS (
    SELECT *, sum((NOT continues)::INT) OVER (PARTITION BY model, doc_id ORDER BY "begin") AS run
    FROM marked
)
SELECT model, doc_id, sent_id, min("begin") AS "begin", max("end") AS "end",
       min(tok_id) AS tok_begin, max(tok_id) AS tok_end, min(tag)[3:] AS source_label
FROM numbered WHERE tag[:2] IN ('B-', 'I-')
GROUP BY model, doc_id, sent_id, run
