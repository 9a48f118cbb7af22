-- Every wording with its family of similar wordings.
-- uses: wordings, trigram_vectors
WITH RECURSIVE points AS (
    FROM wordings JOIN trigram_vectors USING (text)
), links AS MATERIALIZED (
    SELECT entity, a.text AS member, b.text AS neighbour
    FROM points a JOIN points b USING (entity)
    WHERE round(list_distance(a.vector, b.vector) ** 2, 9) <= 0.36
), families AS (
    SELECT entity, text, text AS member FROM wordings
    UNION
    SELECT entity, text, neighbour FROM families JOIN links USING (entity, member)
)
SELECT f.entity, f.text, own.n_mentions,
       first(member ORDER BY other.n_mentions DESC, member) AS canonical, count(*) AS family_size
FROM families f JOIN wordings own USING (entity, text)
JOIN wordings other ON other.entity = f.entity AND other.text = member
GROUP BY ALL
