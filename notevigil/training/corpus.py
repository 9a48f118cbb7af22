"""Validation and extraction of sentences, trees, chunks and pairs from the labelled corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame

from notevigil.functions.spans import group_bio_chunks
from notevigil.functions.sql import literal
from notevigil.functions.trees import (
    span_head,
    traverse_to_root,
    ancestor_path,
    lowest_common_ancestor,
    path_between,
)
from notevigil.operators.frames import with_pushdown_barrier, aggregate_by
from notevigil.operators.joins import join_skewed
from notevigil.operators.shares import reduce_with_bounded_partitions

TAG_FIELDS = ("ade_tag", "drug_tag")

# The labels in `drug_tag` that mark a drug; the others mark its strength, frequency or route.
DRUG_LABELS = ("Drug_BrandName", "Drug_Ingredient")


def distinct_sentences(labelled_df: DataFrame, fold: str | None = None) -> DataFrame:
    """Deduplicate labelled sentences by `sentence_id`, optionally filtering to one fold first."""
    filtered_df = (
        labelled_df if fold is None else labelled_df.filter(f"fold = {literal(fold)}")
    )
    return reduce_with_bounded_partitions(
        filtered_df, "sentence_id", lambda df: df.dropDuplicates(["sentence_id"])
    )


def build_sentence_frame(sentences_df: DataFrame) -> DataFrame:
    """Build a sentence frame from the labelled `tokens`, keeping them alongside `pieces`."""
    width_expr = "token.char_end - coalesce(get(tokens, i - 1).char_end, -1)"
    piece_expr = f"lpad(token.token, greatest({width_expr}, length(token.token)))"
    return sentences_df.filter("size(tokens) > 0").selectExpr(
        "sentence_id",
        "fold",
        "0 AS sent_begin",
        f"transform(tokens, (token, i) -> {piece_expr}) AS pieces",
        "tokens",
    )


def validate_treebank(sentences_df: DataFrame) -> DataFrame:
    """Add `n_tokens`, `status` and, for valid dependency trees, `depth`.

    `status` is empty, bad_head, bad_root, cycle or ok, whichever applies first.
    """
    heads_in_range = (
        "forall(heads, head -> coalesce(head >= -1 AND head < n_tokens, false))"
    )
    status_expr = """CASE
        WHEN n_tokens = 0 THEN 'empty'
        WHEN climbs IS NULL THEN 'bad_head'
        WHEN size(array_remove(heads, -1)) != n_tokens - 1 THEN 'bad_root'
        WHEN array_max(climbs.node) >= 0 THEN 'cycle'
        ELSE 'ok' END"""
    heads_df = sentences_df.selectExpr(
        "*", "tokens.head_id AS heads", "coalesce(array_size(tokens), 0) AS n_tokens"
    )
    return (
        with_pushdown_barrier(
            heads_df,
            "climbs",
            f"if({heads_in_range}, {traverse_to_root('heads')}, NULL)",
        )
        .selectExpr("*", f"{status_expr} AS status")
        .selectExpr(
            "* EXCEPT (heads, climbs)",
            "if(status = 'ok', int(array_max(climbs.steps)) - 1, NULL) AS depth",
        )
    )


def filter_valid_trees(sentences_df: DataFrame) -> DataFrame:
    """Return the sentences whose labelled heads form a valid dependency tree."""
    return (
        validate_treebank(sentences_df)
        .filter("status = 'ok'")
        .select(*sentences_df.columns)
    )


def extract_labelled_chunks(sentences_df: DataFrame) -> DataFrame:
    """Return one row per labelled BIO chunk in each `layer`, including malformed chunks."""
    stack_args = ", ".join(f"{literal(field)}, tokens.{field}" for field in TAG_FIELDS)
    indexed_tags = (
        "transform(tags, (tag, tok_id) -> named_struct('tok_id', tok_id, 'tag', tag))"
    )
    return (
        sentences_df.selectExpr(
            "*", f"stack({len(TAG_FIELDS)}, {stack_args}) AS (layer, tags)"
        )
        .selectExpr("*", f"{group_bio_chunks(indexed_tags, 'tag')} AS runs")
        .selectExpr("*", "explode_outer(runs) AS run")
        .filter("run IS NOT NULL")
        .selectExpr(
            "*", "run[0].tok_id AS tok_begin", "element_at(run, -1).tok_id AS tok_end"
        )
        .selectExpr(
            "*",
            "tokens[tok_begin].char_begin AS begin",
            "tokens[tok_end].char_end AS end",
        )
        .selectExpr(
            "sentence_id",
            "layer",
            "tok_begin",
            "tok_end",
            "begin",
            "end",
            "substring(text, begin + 1, end - begin + 1) AS chunk",
            "substring(run[0].tag, 3) AS label",
        )
    )


def join_valid_pairs(
    pairs_df: DataFrame, sentences_df: DataFrame, n_tokens_expr: str
) -> DataFrame:
    """Join the distinct, valid labelled pairs to their sentences.

    `n_tokens_expr` is a SQL expression for the sentence length, which bounds both token spans.
    """
    valid_df = pairs_df.filter("""related IN (0, 1)
        AND drug_from BETWEEN 0 AND drug_to AND ade_from BETWEEN 0 AND ade_to
        AND (drug_to < ade_from OR ade_to < drug_from)""")
    joined_df = join_skewed(
        valid_df.distinct(), sentences_df, ["sentence_id"], "pair_id"
    )
    return joined_df.filter(f"greatest(drug_to, ade_to) < {n_tokens_expr}")


def count_dependency_paths(pairs_df: DataFrame, trees_df: DataFrame) -> DataFrame:
    """Count the related and unrelated drug-event pairs for each dependency path."""
    sentences_df = trees_df.selectExpr(
        "sentence_id", "tokens.token AS words", "tokens.head_id AS heads"
    )
    drug_path, event_path = (
        ancestor_path(
            "heads",
            span_head("heads", f"{entity}_from", f"{entity}_to"),
            "size(heads) - 1",
        )
        for entity in ("drug", "ade")
    )
    path_cols = ("from_drug", "from_event")
    inner_words = (
        "transform(slice(path, 2, size(path) - 2), node -> lower(words[node]))"
    )
    paths_df = (
        join_valid_pairs(pairs_df, sentences_df, "size(heads)")
        .selectExpr(
            "related",
            "words",
            f"{drug_path} AS from_drug",
            f"{event_path} AS from_event",
        )
        .selectExpr(
            "related",
            "words",
            f"{path_between(*path_cols, lowest_common_ancestor(*path_cols))} AS path",
        )
        .selectExpr(
            "*",
            f"array_join({inner_words}, ' ') AS pattern",
            "size(path) - 1 AS distance",
        )
    )
    return aggregate_by(
        paths_df,
        ["pattern", "distance"],
        "count_if(related = 1) AS n_related",
        "count_if(related = 0) AS n_unrelated",
    )
