-- Every sentence with its offsets.
-- uses: current_notes
WITH cut AS (
    SELECT doc_id, unnest(parts) AS part, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^.!?]*(?:\.[0-9][^.!?]*)*[.!?]*') AS parts
          FROM current_notes)
), located AS (
    SELECT doc_id, place, trim(part, E' \t\r\n') AS text,
           sum(length(part)) OVER (PARTITION BY doc_id ORDER BY place)
               - length(ltrim(part, E' \t\r\n')) AS start
    FROM cut
)
SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY place) - 1)::INT AS sent_id,
       start::INT AS "begin", (start + length(text) - 1)::INT AS "end", text
FROM located WHERE text <> ''
