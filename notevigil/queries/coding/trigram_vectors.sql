-- The vector of every term and wording.
-- uses: clean_terms, wordings
WITH hashed AS (
    SELECT text, list_transform(
        range(1, length(text) + 1),
        lambda i: ('0x' || md5(substr('#' || text || '#', i, 3))[:8])::BIGINT % 64) AS buckets
    FROM (SELECT term AS text FROM clean_terms UNION SELECT text FROM wordings)
), counted AS (
    SELECT text, list(len(list_filter(buckets, lambda b: b = bucket))::DOUBLE
                      ORDER BY bucket) AS counts
    FROM hashed, range(64) AS all_buckets(bucket) GROUP BY text
)
SELECT text, list_transform(counts, lambda n: n / norm) AS vector
FROM (SELECT *, sqrt(list_dot_product(counts, counts)) AS norm FROM counted)
