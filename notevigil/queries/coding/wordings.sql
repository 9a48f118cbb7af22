-- Each distinct lower-cased mention text.
-- uses: merge_chunks
SELECT entity, if(entity = 'ADE', 'icd10cm', 'rxnorm') AS code_system, lower(chunk) AS text,
       count(*) AS n_mentions
FROM merge_chunks GROUP BY ALL
