-- Words outside mentions that lie within two edits of a drug name.
-- uses: tokenize, merge_chunks
WITH names AS (
    SELECT DISTINCT lower(trim(term, E' \t\r\n')) AS term FROM lexicon
    WHERE model = 'dosing_large' AND label = 'DRUG' AND regexp_full_match(
        trim(term, E' \t\r\n'), '[\p{L}\p{N}]+(?:[-''][\p{L}\p{N}]+|\.[0-9][\p{L}\p{N}]*)*|.')
), words AS (
    SELECT lower(token) AS word, count(*) AS n, count(DISTINCT t.doc_id) AS n_notes
    FROM tokenize t ANTI JOIN merge_chunks m
        ON m.doc_id = t.doc_id AND m.sent_id = t.sent_id AND tok_id BETWEEN tok_begin AND tok_end
    WHERE length(token) >= 6 AND lower(token) NOT IN (FROM names)
    GROUP BY ALL
), compared AS (
    -- levenshtein counts bytes, so each character is first mapped to a single byte.
    SELECT *, array_to_string(list_distinct(string_split(word || term, '')), '') AS alphabet,
           array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS bytes
    FROM words JOIN names ON abs(length(word) - length(term)) <= 2
    WHERE levenshtein(word, term) <= 2 + strlen(word || term) - length(word || term)
)
SELECT word, term,
       levenshtein(translate(word, alphabet, bytes),
                   translate(term, alphabet, bytes))::INT AS edits,
       n, n_notes
FROM compared WHERE edits <= 2
QUALIFY row_number() OVER (PARTITION BY word ORDER BY edits, term) = 1
