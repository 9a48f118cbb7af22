-- The words on the labelled tree's path from drug to event.
-- uses: usable_pairs, tree_tokens
WITH RECURSIVE anchors AS (
    SELECT pair_id, sentence_id, related,
           min(tok_id) FILTER (tok_id BETWEEN drug_from AND drug_to
                               AND head_id NOT BETWEEN drug_from AND drug_to) AS start,
           min(tok_id) FILTER (tok_id BETWEEN ade_from AND ade_to
                               AND head_id NOT BETWEEN ade_from AND ade_to) AS goal
    FROM usable_pairs JOIN tree_tokens USING (sentence_id) GROUP BY ALL
), edges AS (
    SELECT a.sentence_id, a.tok_id AS node, b.tok_id AS neighbour, lower(b.token) AS word
    FROM tree_tokens a JOIN tree_tokens b USING (sentence_id)
    WHERE a.head_id = b.tok_id OR b.head_id = a.tok_id
), walks AS (
    SELECT sentence_id, related, goal, start AS node, -1 AS came_from, []::VARCHAR[] AS words
    FROM anchors
    UNION ALL
    SELECT sentence_id, related, goal, neighbour, node, list_append(words, word)
    FROM walks JOIN edges USING (sentence_id, node) WHERE neighbour <> came_from AND node <> goal
)
SELECT coalesce(array_to_string(words[:len(words) - 1], ' '), '') AS pattern,
       len(words)::INT AS distance,
       count(*) FILTER (related = 1) AS n_related, count(*) FILTER (related = 0) AS n_unrelated
FROM walks WHERE node = goal GROUP BY ALL
