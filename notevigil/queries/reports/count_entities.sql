-- The mentions of each note by entity.
-- uses: merge_chunks
SELECT doc_id, entity, count(*) AS n FROM merge_chunks GROUP BY ALL
