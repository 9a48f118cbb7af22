-- Each review request once, with its model and whether it can be answered.
SELECT request_id, doc_id, model,
       CASE WHEN model NOT IN (SELECT model FROM label_profiles WHERE model <> 'ade')
                THEN 'unknown_model'
            WHEN doc_id IN (SELECT doc_id FROM notes) THEN 'ok'
            ELSE 'unknown_note' END AS status
FROM (SELECT DISTINCT request_id, doc_id, coalesce(model, 'dosing_large') AS model
      FROM review_requests)
