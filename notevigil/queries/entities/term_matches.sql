-- Each model's winning matches in the notes and, under sent_id -1, in the labelled corpus.
-- uses: tokenize, labelled_tokens
WITH terms AS (
    SELECT model, min(label) AS source_label,
           list_transform(
               regexp_extract_all(
                   term, '[\p{L}\p{N}]+(?:[-''][\p{L}\p{N}]+|\.[0-9][\p{L}\p{N}]*)*|[^ \t\r\n]'),
               lambda token: lower(token)) AS term
    FROM lexicon GROUP BY ALL
), tokens AS (
    SELECT doc_id, sent_id, tok_id, "begin", "end", lower(token) AS word FROM tokenize
    UNION ALL
    SELECT sentence_id, -1, tok_id, char_begin, char_end, lower(token) FROM labelled_tokens
), matches AS (
    SELECT model, doc_id, sent_id, term, source_label, (tok_id - place + 1)::INT AS tok_begin,
           max(tok_id) AS tok_end, min("begin") AS start, max("end") AS stop
    FROM tokens
    JOIN (SELECT *, unnest(term) AS word, generate_subscripts(term, 1) AS place
          FROM terms) USING (word)
    GROUP BY ALL HAVING count(*) = len(term)
)
SELECT model, doc_id, sent_id, unnest(list_reduce(contenders, lambda kept, next: if(
           len(list_filter(kept, lambda k: k.begin <= next[1].end AND next[1].begin <= k.end)) > 0,
           kept, kept || next)), recursive := true)
FROM (SELECT model, doc_id, sent_id,
             list([struct_pack("begin" := start, "end" := stop, tok_begin, tok_end, source_label)]
                  ORDER BY start - stop, start) AS contenders
      FROM matches GROUP BY ALL)
