"""Analytics for term list maintenance: merge conflicts, model agreement and missing terms."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from notevigil.analytics.coverage import count_words
from notevigil.functions.spans import (
    sort_by_priority,
    spans_overlap,
    group_overlapping_spans,
    resolve_overlaps,
)
from notevigil.functions.sql import literal
from notevigil.functions.text import extract_tokens, strip
from notevigil.operators.chunks import MERGE_ORDER, assign_bio_tags
from notevigil.operators.frames import with_pushdown_barrier, aggregate_by
from notevigil.operators.joins import LookupTable
from notevigil.operators.neighbours import SearchCriteria, build_index
from notevigil.sources.scratch import stage

# Shorter words are within two edits of too many terms to give meaningful matches.
MIN_MISSPELT_LENGTH = 6
MAX_EDIT_DISTANCE = 2

# Maximum squared distance at which a word inherits the entity of a labelled neighbour.
PROPAGATION_SQUARED_RADIUS = 0.25


def count_label_usage(chunks: DataFrame) -> DataFrame:
    """Count chunks and notes per model and label. `entity` is null for dropped labels."""
    label_keys = ["model", "source_label", "entity"]
    per_note = aggregate_by(chunks, ["doc_id", *label_keys], "count(*) AS n")
    return aggregate_by(per_note, label_keys, "sum(n) AS n", "count(*) AS n_notes")


def count_merge_conflicts(sentences: DataFrame) -> DataFrame:
    """Count how often each chunk text is dropped in the merge, by the text that took priority."""
    overlapping_winners = f"filter(winners, kept -> {spans_overlap('kept', 'dropped')})"
    conflicts = (
        sentences.filter("size(mentions) < size(chunks)")
        .selectExpr(
            "doc_id", f"explode({group_overlapping_spans('chunks')}) AS contest"
        )
        .filter("size(contest) > 1")
    )
    dropped_chunks = (
        with_pushdown_barrier(
            conflicts, "winners", resolve_overlaps("contest", MERGE_ORDER)
        )
        .selectExpr(
            "doc_id", "winners", "explode(array_except(contest, winners)) AS dropped"
        )
        .selectExpr(
            "doc_id",
            "dropped.entity AS dropped_entity",
            "lower(dropped.chunk) AS dropped_text",
            f"lower({sort_by_priority(overlapping_winners, MERGE_ORDER)}[0].chunk) AS winner_text",
        )
    )
    per_note = aggregate_by(dropped_chunks, dropped_chunks.columns, "count(*) AS n")
    return aggregate_by(
        per_note, dropped_chunks.columns[1:], "sum(n) AS n", "count(*) AS n_notes"
    )


def compute_model_consensus(chunks: DataFrame, n_models: int) -> DataFrame:
    """Return each detected span with the `models` that found it and a majority-vote flag."""
    spans = aggregate_by(
        chunks,
        ["doc_id", "begin", "end", "chunk"],
        "sort_array(collect_list(model)) AS models",
    )
    return spans.selectExpr(
        "*", "size(models) AS votes", f"2 * size(models) > {n_models} AS accepted"
    )


def compute_model_agreement(chunks: DataFrame, models: list[str]) -> DataFrame:
    """For each pair of `models`, count their chunks, exact matches and partial overlaps.

    To avoid a self-join on chunks, each token records the relative offsets of the chunks covering
    it, at most one per model. The few distinct offset patterns are counted, and only those are
    compared. Two overlapping chunks are counted at the token where the later one starts.
    """
    offsets = "struct(model, tok_id - tok_begin AS before, tok_end - tok_id AS after)"
    tokens = aggregate_by(
        chunks.selectExpr("*", "explode(sequence(tok_begin, tok_end)) AS tok_id"),
        ["doc_id", "sent_id", "tok_id"],
        f"sort_array(collect_list({offsets})) AS around",
    )
    overlaps = (
        aggregate_by(tokens, ["around"], "count(*) AS n")
        .selectExpr("*", "explode(around) AS a")
        .selectExpr("*", "explode(around) AS b")
        .filter("a.model <= b.model AND least(a.before, b.before) = 0")
        .selectExpr("a.model AS model_a", "b.model AS model_b", "a", "b", "n")
    )
    is_exact_match = "a.before = b.before AND a.after = b.after"
    counts = stage(
        aggregate_by(
            overlaps,
            ["model_a", "model_b"],
            f"sum(if({is_exact_match}, n, 0)) AS n_same",
            f"sum(if({is_exact_match}, 0, n)) AS n_partial",
        )
    )
    model_totals = counts.filter("model_a = model_b").select("model_a", "n_same")
    model_pairs = f"{literal(combinations(sorted(models), 2))}::array<array<string>>"
    return (
        chunks.sparkSession.sql(f"SELECT col[0], col[1] FROM explode({model_pairs})")
        .toDF("model_a", "model_b")
        .join(model_totals.toDF("model_a", "n_a"), "model_a", "left")
        .join(model_totals.toDF("model_b", "n_b"), "model_b", "left")
        .join(counts, ["model_a", "model_b"], "left")
        .fillna(0)
        .selectExpr("*", "try_divide(n_same, n_a + n_b - n_same) AS agreement")
    )


def _explode_deletion_variants(df: DataFrame, text_col: str) -> DataFrame:
    """Emit a hashed `variant` per way of deleting up to `MAX_EDIT_DISTANCE` characters."""
    df = df.selectExpr("*", f"{text_col} AS rest", "1 AS at")
    for _ in range(MAX_EDIT_DISTANCE):
        df = df.selectExpr(
            "* EXCEPT (at)", "explode(sequence(at, length(rest) + 1)) AS at"
        )
        df = df.withColumn("rest", expr("overlay(rest, '', at, 1)"))
    return df.selectExpr("* EXCEPT (rest, at)", "xxhash64(rest) AS variant")


def find_misspelling_candidates(sentences: DataFrame, terms: DataFrame) -> DataFrame:
    """Find words outside any mention within `MAX_EDIT_DISTANCE` edits of a single-word term.

    Two such strings become equal when up to that many characters are deleted from each, so an
    equi-join on deletion variants finds every match without cross-joining words and terms.
    """
    single_word_terms = terms.filter(f"size({extract_tokens('term')}) = 1")
    normalised_terms = single_word_terms.selectExpr(
        f"lower({strip('term')}) AS term"
    ).distinct()
    variants = stage(_explode_deletion_variants(normalised_terms, "term"))
    max_term_length = variants.selectExpr("coalesce(max(length(term)), 0)").first()[0]

    non_entity_tokens = assign_bio_tags(sentences, "mentions").filter("tag = 'O'")
    words = non_entity_tokens.selectExpr("doc_id", "lower(token) AS word").filter(
        f"length(word) BETWEEN {MIN_MISSPELT_LENGTH} AND {max_term_length + MAX_EDIT_DISTANCE}"
    )
    matches = LookupTable(variants, "variant").join(
        _explode_deletion_variants(count_words(words), "word"), "inner"
    )
    nearest_term = "min(struct(levenshtein(word, term) AS edits, term)) AS nearest"
    return (
        aggregate_by(matches, ["word", "n", "n_notes"], nearest_term)
        .filter(f"nearest.edits BETWEEN 1 AND {MAX_EDIT_DISTANCE}")
        .select("word", "nearest.term", "nearest.edits", "n", "n_notes")
    )


def select_seed_words(
    lexicon: DataFrame, sources: list[tuple[str, str, str]]
) -> DataFrame:
    """Return `word` and `entity` for terms in (model, label, entity) `sources`, by first match."""
    when_clauses = " ".join(
        f"WHEN model = {literal(model)} AND label = {literal(label)} THEN {priority}"
        for priority, (model, label, _) in enumerate(sources)
    )
    terms = lexicon.selectExpr(
        f"lower({strip('term')}) AS word", f"CASE {when_clauses} END AS place"
    )
    entities = literal([entity for _, _, entity in sources])
    return aggregate_by(terms.dropna(), ["word"], f"{entities}[min(place)] AS entity")


def expand_lexicon(
    seeds: DataFrame,
    word_vectors: DataFrame,
    squared_radius: float = PROPAGATION_SQUARED_RADIUS,
) -> DataFrame:
    """Propagate entity labels from the seeds to neighbouring word vectors until convergence.

    Returns each newly labelled `word` with its `entity`, `round_no`, source word (`via`) and
    `distance`. Words within the radius of an earlier frontier are already labelled, so each
    iteration only indexes the words added by the previous one.
    """
    vectors = word_vectors.selectExpr("'words' AS space", "token AS word", "vector")
    frontier = seeds
    labelled = seeds.select("word")
    round_results = []
    while not round_results or not frontier.isEmpty():
        sources = vectors.join(frontier.select("word", "entity"), "word")
        index = build_index(
            sources.selectExpr("space", "word AS via", "entity", "vector")
        )
        matches = index.search(
            vectors.join(labelled, "word", "left_anti"),
            SearchCriteria(1, squared_radius),
        )
        frontier = stage(matches.withColumn("round_no", lit(len(round_results) + 1)))
        labelled = stage(labelled.union(frontier.select("word")))
        round_results.append(frontier)
    return reduce(DataFrame.union, round_results).selectExpr(
        "word", "entity", "round_no", "via", "sqrt(squared_distance) AS distance"
    )
