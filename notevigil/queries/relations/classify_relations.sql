-- Each nearby pair with its score and whether it is related.
-- uses: candidate_pairs, merge_chunks, span_scores
SELECT p.*, distance, score, if(score > 0, 'is_related', 'not_related') AS relation
FROM candidate_pairs p
JOIN merge_chunks a ON a.doc_id = p.doc_id AND a."begin" = begin1
JOIN merge_chunks b ON b.doc_id = p.doc_id AND b."begin" = begin2
JOIN span_scores s
    ON s.doc_id = p.doc_id AND s.sent_id = p.sent_id AND from1 = a.tok_begin AND from2 = b.tok_begin
