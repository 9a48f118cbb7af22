"""Build, relabel, merge and explode chunks, the labelled spans of a sentence.

A chunk is a struct with the fields in `CHUNK_FIELDS`. `source_label` is the label assigned by its
model and `entity` is the mapped output label. A *mention* is a chunk retained after merging.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from notevigil.functions.arrays import sort_by_fields
from notevigil.functions.spans import (
    is_chunk_tag,
    group_bio_chunks,
    resolve_overlaps_by_group,
)
from notevigil.functions.sql import let, literal
from notevigil.functions.text import extract_tokens, strip, trim_leading_whitespace
from notevigil.labels import ADE
from notevigil.operators.frames import (
    collect_bounded,
    with_pushdown_barrier,
    scalar_columns,
)
from notevigil.operators.segmentation import IS_FIRST_TOKEN_ROW, collect_token_layer

CHUNK_FIELDS = (
    "tok_begin",
    "tok_end",
    "begin",
    "end",
    "chunk",
    "model",
    "source_label",
    "entity",
)

# Sort keys for resolving overlaps. The lowest value wins, and ties go to the earlier span.
LONGEST_FIRST = "span.begin - span.end"
MERGE_ORDER = f"{LONGEST_FIRST}, span.entity = {literal(ADE)}"

# Maps model -> source label -> output label. Only listed labels are retained.
LabelProfiles = Mapping[str, Mapping[str, str]]

MAX_PROFILE_ROWS = 10_000


def read_profiles(profiles_df: DataFrame) -> LabelProfiles:
    """Collect the label profiles, a small configuration table, into a nested mapping."""
    df = profiles_df.select("model", "source_label", "label")
    profiles: dict[str, dict[str, str]] = {}
    for model, source, label in sorted(
        collect_bounded(df, MAX_PROFILE_ROWS, "label profiles")
    ):
        profiles.setdefault(model, {})[source] = label
    return profiles


def _entity_label_expr(profiles: LabelProfiles, model: str, label: str) -> str:
    label_map = f"try_element_at({literal(profiles)}::map<string, map<string, string>>, {model})"
    return f"try_element_at({label_map}, {label})"


def map_labels(df: DataFrame, profiles: LabelProfiles) -> DataFrame:
    """Add `entity` by looking up `source_label` in the profile for `model`; null if unmapped."""
    return df.withColumn(
        "entity", expr(_entity_label_expr(profiles, "model", "source_label"))
    )


def filter_chunks_by_profile(sentences: DataFrame) -> DataFrame:
    """Drop chunks whose label is not in their model's profile."""
    return sentences.withColumn(
        "chunks", expr("filter(chunks, c -> c.entity IS NOT NULL)")
    )


def chunks_from_tags(
    tokens: DataFrame,
    sentences: DataFrame,
    tag_cols: Mapping[str, str],
    profiles: LabelProfiles,
    keep_all: bool = False,
) -> DataFrame:
    """Add `chunks` to `sentences` from BIO tags; `tag_cols` maps each model to its tag column.

    Sentences with no chunks are dropped unless `keep_all` is set.
    """
    chunk_exprs = []
    for model, column in tag_cols.items():
        label = f"substring(run[0].tags.{column}, 3)"
        chunk_exprs.append(
            f"""transform({group_bio_chunks("tagged", f"tags.{column}")}, run -> struct(
            run[0].tok_id AS tok_begin,
            element_at(run, -1).tok_id AS tok_end,
            run[0].end + 1 - length(run[0].token) AS begin,
            element_at(run, -1).end AS end,
            {strip("array_join(run.piece, '')")} AS chunk,
            {literal(model)} AS model,
            {label} AS source_label,
            {_entity_label_expr(profiles, literal(model), label)} AS entity))"""
        )
    in_chunk = f"({' OR '.join(is_chunk_tag(f'tags.{column}') for column in tag_cols.values())})"
    df = with_pushdown_barrier(
        tokens, "tags", f"struct({', '.join(tag_cols.values())})"
    )
    df = df.filter(f"{IS_FIRST_TOKEN_ROW} OR {in_chunk}")
    fields = ["tok_id", "end", "piece", "token", "tags"]
    chunks = sort_by_fields(f"concat({', '.join(chunk_exprs)})", "tok_begin")
    grouped = collect_token_layer(df, sentences, "tagged", fields, where=in_chunk)
    filtered = grouped if keep_all else grouped.filter("size(tagged) > 0")
    return filtered.selectExpr("* EXCEPT (tagged)", f"{chunks} AS chunks")


def merge_chunks(sentences: DataFrame) -> DataFrame:
    """Add `mentions` by resolving overlaps in favour of longer chunks, then drugs."""
    return with_pushdown_barrier(
        sentences, "mentions", resolve_overlaps_by_group("chunks", MERGE_ORDER)
    )


def explode_chunks(sentences: DataFrame, layer: str) -> DataFrame:
    """Return one row per chunk in `layer`, with its fields and the sentence's scalar columns."""
    exploded = sentences.selectExpr(
        *scalar_columns(sentences), f"inline_outer({layer})"
    )
    return exploded.filter("begin IS NOT NULL")


def explode_chunk_tokens(sentences: DataFrame) -> DataFrame:
    """Return one row per token in `chunks`, with `model`, `tok_id`, `token` and `tag`."""
    return (
        explode_chunks(sentences, "chunks")
        .selectExpr("*", f"posexplode({extract_tokens('chunk')}) AS (nth, token)")
        .selectExpr(
            *scalar_columns(sentences),
            "model",
            "tok_begin + nth AS tok_id",
            "token",
            "if(nth = 0, 'B-', 'I-') || source_label AS tag",
        )
    )


def bio_tags_expr(chunks: str) -> str:
    """Build SQL for each token's BIO tag through the last chunk. Chunks must not overlap."""
    segment_tags = """concat(
        array_repeat('O', c.tok_begin - coalesce(get(own, i - 1).tok_end + 1, 0)),
        array('B-' || c.source_label),
        array_repeat('I-' || c.source_label, c.tok_end - c.tok_begin))"""
    return let("own", chunks, f"flatten(transform(own, (c, i) -> {segment_tags}))")


def assign_bio_tags(sentences: DataFrame, layer: str) -> DataFrame:
    """Return one row per token with its BIO tag, given a layer of non-overlapping chunks.

    Each sentence is split into segments containing one chunk and the gap before it. A final
    segment with no chunk covers any trailing tokens.
    """
    segment_token_ids = f"""sequence(
        coalesce(get({layer}, i - 1).tok_end + 1, 0), coalesce(own.tok_end, size(pieces)))"""
    tag = """CASE WHEN tok_id = own.tok_begin THEN 'B-' || own.source_label
        WHEN tok_id > own.tok_begin THEN 'I-' || own.source_label ELSE 'O' END"""
    return (
        sentences.selectExpr("*", f"explode(sequence(0, size({layer}))) AS i")
        .selectExpr("*", f"get({layer}, i) AS own")
        .selectExpr("*", f"explode({segment_token_ids}) AS tok_id")
        .filter("tok_id < size(pieces)")
        .selectExpr(
            *scalar_columns(sentences),
            "tok_id",
            f"{trim_leading_whitespace('pieces[tok_id]')} AS token",
            f"{tag} AS tag",
        )
    )
