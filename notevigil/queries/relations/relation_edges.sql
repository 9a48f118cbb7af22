-- Each note's edges from drug to event.
-- uses: classify_relations
SELECT doc_id, if(entity1 = 'ADE', chunk2, chunk1) AS drug,
       if(entity1 = 'ADE', chunk1, chunk2) AS ade, relation, count(*) AS n
FROM classify_relations GROUP BY ALL
