"""Co-occurrence of drug and event mentions, whether or not they are related."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from notevigil.functions.arrays import value_counts
from notevigil.functions.sql import literal
from notevigil.functions.text import normalise_text
from notevigil.labels import ADE, DRUG
from notevigil.operators.chunks import explode_chunks
from notevigil.operators.frames import aggregate_by
from notevigil.operators.relations import (
    DRUG_MENTIONS_EXPR,
    EVENT_MENTIONS_EXPR,
    HAS_PAIRS,
    in_blocks,
)
from notevigil.sources.scratch import stage


def _build_mention_text_pairs(sentences: DataFrame) -> DataFrame:
    """Return each sentence's distinct `drug` and `ade` text pairs, with their count as `n_pairs`.

    Duplicates are counted on each side and the counts multiplied, to avoid enumerating every pair.
    """
    normalise_expr = f"m -> {normalise_text('m.chunk')}"
    drugs, events = (
        value_counts(f"transform({side}, {normalise_expr})")
        for side in (DRUG_MENTIONS_EXPR, EVENT_MENTIONS_EXPR)
    )
    return (
        in_blocks(sentences.filter(HAS_PAIRS), drugs, events=events)
        .selectExpr("doc_id", "events", "inline_outer(own) AS (drug, n_drug)")
        .selectExpr("*", "inline_outer(events) AS (ade, n_ade)")
        .selectExpr("doc_id", "drug", "ade", "bigint(n_drug) * n_ade AS n_pairs")
    )


def count_cooccurrences(sentences: DataFrame) -> DataFrame:
    """Count the pairs, sentences and notes in which each drug and event text share a sentence."""
    per_note = aggregate_by(
        _build_mention_text_pairs(sentences),
        ["doc_id", "drug", "ade"],
        "sum(n_pairs) AS n_pairs",
        "count(*) AS n_sentences",
    )
    return aggregate_by(
        per_note,
        ["drug", "ade"],
        "sum(n_pairs) AS n_pairs",
        "sum(n_sentences) AS n_sentences",
        "count(*) AS n_notes",
    )


def find_frequent_pairs(sentences: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find text pairs that make up at least `min_share` of all pairs, using a fixed-size sketch.

    Each task keeps a weighted Misra-Gries summary. The merged summaries underestimate any count by
    less than `min_share * total / 4`, so a threshold of `0.75 * min_share` keeps every frequent
    pair and none whose share is below `min_share / 2`.
    """
    pairs = _build_mention_text_pairs(sentences).drop("doc_id")
    max_counters = math.ceil(16 / min_share)
    schema = "drug string, ade string, n_pairs bigint"
    summaries = stage(
        pairs.mapInArrow(
            lambda batches: _sketch_heavy_hitters(batches, max_counters), schema
        )
    )
    total = summaries.selectExpr("coalesce(sum(n_pairs), 0)").first()[0]
    return (
        aggregate_by(summaries.dropna(), ["drug", "ade"], "sum(n_pairs) AS estimate")
        .selectExpr("*", f"{total}L AS total")
        .filter(f"estimate >= {literal(0.75 * min_share)} * total")
    )


def _sketch_heavy_hitters(
    batches: Iterator[pa.RecordBatch], max_counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield up to `max_counters` Misra-Gries counts and a null-key row with the total decrement."""
    schema = pa.schema({"drug": pa.string(), "ade": pa.string(), "n_pairs": pa.int64()})
    sketch, total_decrement = schema.empty_table(), 0
    for batch in batches:
        combined = pa.concat_tables([sketch, pa.table(batch).cast(schema)])
        summed = combined.group_by(["drug", "ade"], use_threads=False).aggregate(
            [("n_pairs", "sum")]
        )
        counts = np.asarray(summed["n_pairs_sum"])
        remaining = np.maximum(
            counts - np.sort(counts)[:-max_counters].max(initial=0), 0
        )
        total_decrement += int((counts - remaining).sum())
        sketch = pa.table(
            [summed["drug"], summed["ade"], remaining], schema=schema
        ).filter(remaining > 0)
    yield from sketch.to_batches()
    yield pa.RecordBatch.from_pylist([{"n_pairs": total_decrement}], schema)


def find_cross_sentence_pairs(sentences: DataFrame) -> DataFrame:
    """Pair each event whose sentence has no drug with the note's nearest preceding drug, if any."""
    has_drug = f"array_contains(mentions.entity, {literal(DRUG)}) AS has_drug"
    last_drug = f"""last(if(entity = {literal(DRUG)}, struct(sent_id, begin, chunk), NULL), true)
        OVER (PARTITION BY doc_id ORDER BY begin ROWS UNBOUNDED PRECEDING)"""
    return (
        explode_chunks(sentences.selectExpr("*", has_drug), "mentions")
        .selectExpr("*", f"{last_drug} AS earlier")
        .filter(f"entity = {literal(ADE)} AND NOT has_drug")
        .selectExpr(
            "doc_id",
            "begin AS ade_begin",
            "chunk AS ade",
            "earlier.begin AS drug_begin",
            "earlier.chunk AS drug",
            "sent_id - earlier.sent_id AS sentence_gap",
        )
    )
