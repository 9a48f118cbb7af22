-- Every token with its tags in the best well-formed sequences of its sentence. A path is a string
-- with one character per tag, so that the least (cost, path) also settles ties.
-- uses: token_features, fit_tagger_weights, fit_tag_transitions
WITH states AS (
    SELECT model, tag, row_number() OVER (PARTITION BY model ORDER BY tag)::INT AS number
    FROM (SELECT DISTINCT model, feature[7:] AS tag FROM fit_tag_transitions)
), moves AS (
    SELECT b.model, b.tag, list(
        coalesce(if(b.tag NOT LIKE 'I-%' OR a.tag IN (b.tag, 'B' || b.tag[2:]),
                    -round(weight * 1e6), NULL), 'inf'::DOUBLE) ORDER BY a.number) AS costs
    FROM states a JOIN states b USING (model)
    LEFT JOIN fit_tag_transitions t
        ON t.model = b.model AND t.feature = 'after=' || a.tag AND t.tag = b.tag
    GROUP BY b.model, b.tag
), taggers AS (
    SELECT model, list(tag ORDER BY tag) AS tags,
           list({cost: if(tag = '<s>', 0, 'inf'::DOUBLE), path: '', costs: costs} ORDER BY tag) AS opening
    FROM moves GROUP BY model
), emissions AS (
    SELECT doc_id, sent_id, tok_id, model, tag, number, -coalesce(sum(round(weight * 1e6)), 0) AS cost
    FROM (SELECT *, unnest(features[2:]) AS feature FROM token_features, states WHERE sent_id >= 0)
    LEFT JOIN fit_tagger_weights USING (model, feature, tag)
    GROUP BY ALL
), steps AS (
    SELECT doc_id, sent_id, tok_id, model,
           list({cost: cost, path: chr(64 + number), costs: costs} ORDER BY number) AS options
    FROM emissions JOIN moves USING (model, tag) GROUP BY ALL
), best AS (
    SELECT doc_id, sent_id, model, tags, list_min(list_reduce(tokens, lambda paths, options:
        list_transform(options, lambda o: list_min(list_transform(list_zip(paths, o.costs), lambda p:
            {cost: p[1].cost + p[2] + o.cost, path: p[1].path || o.path, costs: []::DOUBLE[]}))),
        opening)) AS chosen
    FROM (SELECT doc_id, sent_id, model, list(options ORDER BY tok_id) AS tokens FROM steps GROUP BY ALL)
    JOIN taggers USING (model)
), decoded AS (
    SELECT doc_id, sent_id, model, unnest(range(length(chosen.path))) AS tok_id,
           tags[unicode(unnest(string_split(chosen.path, ''))) - 64] AS tag
    FROM best WHERE isfinite(chosen.cost)
)
SELECT doc_id, sent_id, t.tok_id, token, a.tag AS ade_tag, d.tag AS drug_tag
FROM token_features t
LEFT JOIN (FROM decoded WHERE model = 'ade') a USING (doc_id, sent_id, tok_id)
LEFT JOIN (FROM decoded WHERE model = 'drug') d USING (doc_id, sent_id, tok_id)
WHERE sent_id >= 0
