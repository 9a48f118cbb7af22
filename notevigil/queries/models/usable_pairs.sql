-- The well-formed labelled pairs, with their ranges also in text order.
SELECT DISTINCT p.*, drug_from < ade_from AS drug_first,
       least(drug_from, ade_from) AS from1, least(drug_to, ade_to) AS to1,
       greatest(drug_from, ade_from) AS from2, greatest(drug_to, ade_to) AS to2
FROM labelled_pairs p JOIN labelled_sentences USING (sentence_id)
WHERE related IN (0, 1) AND drug_from <= drug_to AND ade_from <= ade_to
    AND from1 >= 0 AND to1 < from2 AND to2 < len(tokens)
