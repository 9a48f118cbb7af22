-- The amount of text and the share of unknown tokens, per site and note type.
-- uses: current_notes, embed_tokens
WITH per_note AS (
    SELECT doc_id, count(DISTINCT sent_id) AS sentences, count(*) AS tokens,
           max(tok_id) + 1 AS longest, count(*) FILTER (is_oov) AS unknown_tokens
    FROM embed_tokens GROUP BY doc_id
)
SELECT site, note_type, count(*) AS n_notes, count(*) FILTER (tokens IS NULL) AS n_empty,
       coalesce(sum(sentences), 0)::BIGINT AS n_sentences,
       coalesce(sum(tokens), 0)::BIGINT AS n_tokens,
       coalesce(max(longest), 0) AS longest_sentence,
       sum(unknown_tokens) / sum(tokens) AS oov_share
FROM current_notes LEFT JOIN per_note USING (doc_id)
GROUP BY ALL
