-- The corpus-wide mention counts, one column per entity.
-- uses: merge_chunks
SELECT entity, if(entity = 'ADE', count(*), NULL) AS "ADE",
       if(entity = 'Drug_BrandName', count(*), NULL) AS "Drug_BrandName"
FROM merge_chunks GROUP BY entity
