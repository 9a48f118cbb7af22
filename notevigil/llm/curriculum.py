"""Mix data sources using weights that vary over the course of training.

A source's schedule lists its weights at evenly spaced knots from the start of training (position 0)
to the end (position 1), with linear interpolation between them. The area under the schedule sets
how many words the source contributes, and its shape sets when: a document is scheduled where the
source's cumulative word demand reaches that document's midpoint in the source's sampling order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    row_number,
    struct,
    xxhash64,
)

from notevigil.functions.sql import constant, let, literal
from notevigil.llm.queues import with_preceding_weight
from notevigil.llm.tables import WORD_PATTERN, PassthroughColumns
from notevigil.operators.frames import scalar_columns, aggregate_by
from notevigil.operators.joins import LookupTable
from notevigil.operators.ordering import with_row_index
from notevigil.sources.scratch import stage


def with_sizes(docs_df: DataFrame) -> DataFrame:
    """Add a `size` column with the word count of `text`, or 0 if the text is null."""
    passthrough = PassthroughColumns(docs_df, "text")
    word_count = expr(
        f"bigint(coalesce(regexp_count(text, {literal(WORD_PATTERN)}), 0))"
    )
    return passthrough.restore(passthrough.rows.withColumn("size", word_count), "size")


def assign_schedules_round_robin(
    docs_df: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Return (`source`, `weights`) rows, cycling `schedules` over sorted sources, nulls last."""
    sources_df = with_row_index(
        docs_df.select("source").distinct(), "turn", asc_nulls_last("source")
    )
    schedule_array = constant(
        [list(weights) for weights in schedules], "array<array<double>>"
    )
    schedule_index = (col("turn") % len(schedules)).cast("int")
    return sources_df.select("source", schedule_array[schedule_index].alias("weights"))


def plan_curriculum(
    sized_df: DataFrame,
    schedules_df: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each row of a `with_sizes` DataFrame is sampled during training.

    `schedules_df` has one (`source`, `weights`) row per source. A budget of `budget_share` times
    the total word count is split across sources by the areas under their schedules. Each source is
    capped at `max_epochs` times its size, and the excess is redistributed by weight. Adds
    `source_size`, `target` (the source's word budget), `positions` (one per time the document is
    sampled) and `taken` (words sampled, including repeats). Documents are never split, so a source
    misses its target by at most half a document.

    Rows within a source are ordered by a hash of id, size and `seed`, so runs are deterministic.
    Null is treated as a regular source. Sources with no schedule or zero weight, and documents with
    no words, are never sampled. Duplicate rows are separate documents. Empty input gives empty
    output. Added columns overwrite input columns of the same name; all others pass through.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be at least 1"
        )
    passthrough = PassthroughColumns(sized_df, "doc_id", "source", "size")
    keyed_df = _with_sampling_keys(passthrough.rows, seed)
    doc_stats_df = stage(keyed_df.select("group", "size", "draw"))
    targets_df = _targets(
        _summarise_sources(doc_stats_df, schedules_df), budget_share, max_epochs
    )
    offsets_df = with_preceding_weight(
        keyed_df,
        doc_stats_df,
        "group",
        col("size"),
        xxhash64(*scalar_columns(keyed_df)),
    )
    sampled_midpoints = f"filter({_document_midpoints(max_epochs)}, middle -> size > 0 AND middle < target)"
    plan_df = (
        LookupTable(targets_df, "group")
        .join(offsets_df)
        .withColumn(
            "positions",
            expr(
                f"transform({sampled_midpoints}, middle -> {_words_to_position('middle')})"
            ),
        )
        .withColumn("taken", expr("size * size(positions)"))
    )
    return passthrough.restore(plan_df, "source_size", "target", "taken", "positions")


def with_positions(
    samples_df: DataFrame, schedules_df: DataFrame, seed: int = 0
) -> DataFrame:
    """Recompute `epoch` and `position` for a saved mix with `size` and one row per sampled copy.

    The same schedules and `seed` reproduce the planned positions, except that each source's demand
    is scaled to its sampled word count rather than its target. Rows that no plan would sample (no
    words or zero weight) are placed at the end. Empty input gives empty output.
    """
    passthrough = PassthroughColumns(samples_df, "doc_id", "source", "size")
    keyed_df = _with_sampling_keys(passthrough.rows, seed)
    doc_keys = ["group", "size", "draw"]
    doc_stats_df = stage(aggregate_by(keyed_df, doc_keys, "int(count(*)) AS n_takings"))
    targets_df = aggregate_by(
        doc_stats_df, ["group"], "double(sum(size * n_takings)) AS target"
    )
    target_lookup = LookupTable(
        stage(_summarise_sources(doc_stats_df, schedules_df).join(targets_df, "group")),
        "group",
    )
    position = f"if(size > 0 AND weight > 0 AND middle < target, {_words_to_position('middle')}, 1D)"
    positions_df = target_lookup.join(
        with_preceding_weight(doc_stats_df, doc_stats_df, "group", col("size"))
    ).selectExpr(
        *doc_keys,
        f"transform({_document_midpoints('n_takings')}, middle -> {position}) AS positions",
    )
    doc_window = Window.partitionBy(doc_keys).orderBy(
        xxhash64(*scalar_columns(keyed_df))
    )
    numbered_df = keyed_df.withColumn("epoch", row_number().over(doc_window) - 1).join(
        positions_df, doc_keys
    )
    positioned_df = numbered_df.withColumn("position", expr("positions[epoch]"))
    return passthrough.restore(positioned_df, "epoch", "position")


def build_training_order(plan_df: DataFrame) -> DataFrame:
    """Explode the plan to one row per sampled copy with its `epoch`, range-sorted by `position`."""
    passthrough = PassthroughColumns(plan_df, "doc_id", "positions")
    samples_df = passthrough.rows.selectExpr(
        "*", "posexplode(positions) AS (epoch, position)"
    )
    ordered_df = samples_df.orderBy("position", "doc_id")
    return passthrough.restore(ordered_df, "epoch", "position").drop("positions")


def _with_sampling_keys(df: DataFrame, seed: int) -> DataFrame:
    return df.withColumns(
        {
            "group": struct("source"),
            "size": coalesce("size", lit(0)),
            "draw": xxhash64("doc_id", "size", lit(seed)),
        }
    )


def _document_midpoints(n_epochs: int | str) -> str:
    """Build SQL for a document's midpoint per epoch, as a cumulative word offset in its source."""
    return f"transform(sequence(0, {n_epochs} - 1), n -> n * source_size + ahead + size / 2)"


def _summarise_sources(doc_stats_df: DataFrame, schedules_df: DataFrame) -> DataFrame:
    """Return each source's size, validated schedule, weight and cumulative `areas` at each knot."""
    knots = "CAST(if(size(weights) = 1, concat(weights, weights), weights) AS array<double>)"
    segment_area = "(get(knots, k - 1) + get(knots, k)) / 2 / (size(knots) - 1)"
    areas = f"""aggregate(
        sequence(1, greatest(size(knots) - 1, 1)),
        array(0D),
        (areas, k) -> array_append(areas, areas[k - 1] + {segment_area}))"""
    is_valid_weight = "w IS NOT NULL AND w >= 0 AND w < double('inf')"
    knots_df = aggregate_by(
        schedules_df.selectExpr("struct(source) AS group", f"{knots} AS knots"),
        ["group"],
        "first(knots) AS knots",
        f"count(*) = 1 AND every(size(knots) > 0 AND forall(knots, w -> {is_valid_weight})) AS valid",
    )
    sources_df = stage(
        aggregate_by(doc_stats_df, ["group"], "sum(size) AS source_size")
        .join(knots_df, "group", "left")
        .selectExpr("*", f"{areas} AS areas")
        .selectExpr("*", "coalesce(element_at(areas, -1), 0D) AS weight")
    )
    if sources_df.selectExpr("every(valid)").first()[0] is False:
        raise ValueError(
            "a source needs one schedule, of finite weights that are not negative"
        )
    return sources_df.drop("valid")


def _targets(sources_df: DataFrame, budget_share: float, max_epochs: int) -> DataFrame:
    capped_df = sources_df.selectExpr("*", f"{max_epochs} * source_size AS cap")
    total_words = sources_df.selectExpr("coalesce(sum(source_size), 0)").first()[0]
    level = literal(_solve_water_filling_level(capped_df, budget_share * total_words))
    return capped_df.selectExpr(
        "* EXCEPT (cap)", f"least(double(cap), weight * {level}) AS target"
    )


def _solve_water_filling_level(sources_df: DataFrame, budget: float) -> float:
    """Solve for the words per unit of weight that fill the budget, subject to per-source caps."""
    level, n_saturated = 0.0, -1
    while True:
        is_saturated = f"cap <= weight * {literal(level)}"
        stats = sources_df.selectExpr(
            f"count_if({is_saturated}) AS n_full",
            f"coalesce(sum(cap) FILTER (WHERE {is_saturated}), 0) AS given",
            f"sum(CAST(weight AS decimal(38, 20))) FILTER (WHERE NOT {is_saturated}) AS open_weight",
        ).first()
        if stats.n_full <= n_saturated or not stats.open_weight:
            return level
        level = (budget - stats.given) / float(stats.open_weight)
        n_saturated = stats.n_full


def _words_to_position(word_offset: str) -> str:
    """Build SQL for the position at which a source's cumulative demand reaches `word_offset`.

    Cumulative demand is quadratic between knots, so this solves for the root, using the form of the
    quadratic formula that stays exact when the weight is constant.
    """
    root = "2 * rest / (knots[k] + sqrt(greatest(0D, pow(knots[k], 2) + 2 * slope * rest)))"
    position = let(
        "slope", "knots[k + 1] - knots[k]", f"(k + {root}) / (size(knots) - 1)"
    )
    position = let("rest", "(area - areas[k]) * (size(knots) - 1)", position)
    position = let("k", "size(filter(areas, reached -> reached < area)) - 1", position)
    return let("area", f"{word_offset} / target * weight", position)
