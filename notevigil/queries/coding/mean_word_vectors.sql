-- Every term and wording as the mean of its tokens' word vectors.
-- uses: clean_terms, wordings
WITH words AS (
    SELECT text, unnest(regexp_extract_all(text,
        '[\p{L}\p{N}]+(?:[-\x27][\p{L}\p{N}]+|\.[0-9][\p{L}\p{N}]*)*|[^ \t\r\n]')) AS token
    FROM (SELECT term AS text FROM clean_terms UNION SELECT text FROM wordings)
)
SELECT text, list(mean ORDER BY i) AS vector
FROM (SELECT text, i, avg(coalesce(vector[i], 0)::DOUBLE) AS mean
      FROM words LEFT JOIN word_vectors USING (token), range(1, 33) AS components(i) GROUP BY ALL)
GROUP BY text
