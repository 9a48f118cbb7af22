-- Each usable vector's nearest other coded vector.
WITH usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), nearest AS (
    SELECT a.vec_id, min(struct_pack(
        squared := round(list_distance(a.vector, b.vector) ** 2, 9), code := b.label, id := b.vec_id
    )) AS best
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id AND b.label IS NOT NULL
    GROUP BY ALL
)
SELECT vec_id, best.id AS nearest_id, best.code AS code, sqrt(best.squared) AS distance,
       best.code = label AS agrees
FROM usable LEFT JOIN nearest USING (vec_id)
