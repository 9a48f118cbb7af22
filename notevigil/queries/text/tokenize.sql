-- Every token with its offsets.
-- uses: split_sentences
WITH cut AS (
    SELECT doc_id, sent_id, "begin", unnest(parts) AS token, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, regexp_extract_all(
              text, '(?s)[\p{L}\p{N}]+(?:[-''][\p{L}\p{N}]+|\.[0-9][\p{L}\p{N}]*)*|.') AS parts
          FROM split_sentences)
), located AS (
    SELECT doc_id, sent_id, place, token,
           "begin" + sum(length(token)) OVER (PARTITION BY doc_id, sent_id ORDER BY place) AS stop
    FROM cut
)
SELECT doc_id, sent_id,
       (row_number() OVER (PARTITION BY doc_id, sent_id ORDER BY place) - 1)::INT AS tok_id,
       (stop - length(token))::INT AS "begin", (stop - 1)::INT AS "end", token
FROM located WHERE token NOT IN (' ', E'\t', E'\r', E'\n')
