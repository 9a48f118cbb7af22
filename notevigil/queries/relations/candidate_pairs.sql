-- Every drug and event that share a sentence.
-- uses: merge_chunks
SELECT doc_id, sent_id,
       a."begin" AS begin1, a."end" AS end1, a.chunk AS chunk1, a.entity AS entity1,
       b."begin" AS begin2, b."end" AS end2, b.chunk AS chunk2, b.entity AS entity2
FROM merge_chunks a JOIN merge_chunks b USING (doc_id, sent_id)
WHERE a."begin" < b."begin" AND a.entity <> b.entity
