"""Partition documents into balanced shards with a k-d tree, keeping similar metadata together.

The tree is built level by level over a narrow projection of the corpus, and each leaf is a shard.
Every node is split along its widest dimension at the exact byte-weighted median, found in a few
histogram passes. Those passes shuffle only bin totals; documents are shuffled once, to assign slots.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    explode,
    expr,
    get,
    inline,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from notevigil.functions.sql import constant, literal
from notevigil.llm.queues import with_preceding_weight
from notevigil.llm.tables import PassthroughColumns, write_table
from notevigil.operators.frames import with_pushdown_barrier, aggregate_by
from notevigil.sources.scratch import stage

# A document's sort key on an axis is its scaled coordinate followed by a tie-breaking hash.
CELL_BITS, TIE_BITS = 22, 40
MAX_KEY = (1 << (CELL_BITS + TIE_BITS)) - 1

HISTOGRAM_BINS = 4096

# The tree is embedded in the query plan, so larger shard counts are rejected.
MAX_SHARDS = 1 << 20


class Split(NamedTuple):
    """A split of node n: keys up to `last_left` on `axis` go to node 2n, and the rest to 2n + 1."""

    axis: int = 0
    last_left: int = MAX_KEY


class MedianSearch(NamedTuple):
    """The key range containing a node's median, and how many of its bytes belong to the left child."""

    axis: int
    low: int
    high: int
    wanted: int


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
    target_bytes: int = 1 << 30,
    n_shards: int | None = None,
    slots: bool = True,
) -> DataFrame:
    """Add `size` (UTF-8 bytes of the text, plus 1) and zero-based `shard` and `slot` columns.

    Nodes are split until each leaf holds about `target_bytes`; if `n_shards` is given, the target
    is the corpus size divided by it. Each split is within half a document of its target. Numeric
    and temporal dimensions are ordered by value, and all others by hash. Dimension widths are
    normalised over the whole corpus. Slots are contiguous, in a deterministic pseudorandom order.
    With `slots=False`, `slot` is omitted and documents are not shuffled;
    `assign_slots_by_position` can add it later.

    Null metadata sorts first, and a null text has zero bytes. Documents with equal metadata, even
    with equal texts, are split by a hash of id and text, so a hot value does not skew the shards.
    Rows that also share an id get the same shard but distinct slots. A text is never split, so one
    larger than the target can leave shards empty. Empty input returns an empty result. Input
    columns with the same names as the added ones are replaced, and all others pass through.
    """
    if not dimensions or target_bytes < 1 or (n_shards is not None and n_shards < 1):
        raise ValueError(
            "sharding needs a dimension, and a target size or count of at least 1"
        )
    passthrough = PassthroughColumns(
        docs, *dict.fromkeys(["doc_id", "text", *dimensions])
    )
    rows = passthrough.rows.withColumns(
        {
            "point": array(
                *(_finite_coordinate(passthrough.rows, name) for name in dimensions)
            ),
            "size": expr("coalesce(octet_length(text), 0) + 1L"),
            "draw": xxhash64("doc_id", "text"),
        }
    )
    points = stage(rows.select("point", "size", "draw"))
    axes = range(len(dimensions))
    stats = aggregate_by(
        points,
        [],
        "coalesce(sum(size), 0) AS size",
        *_bounding_box_exprs("point", axes),
    ).first()
    n_shards = n_shards or max(1, -(-stats.size // target_bytes))
    if n_shards > MAX_SHARDS:
        raise ValueError(f"{n_shards:,} shards are more than {MAX_SHARDS:,}")

    keys_expr = f"array({', '.join(_key(axis, stats.low[axis], stats.high[axis]) for axis in axes)})"
    points, rows = (
        with_pushdown_barrier(df, "keys", keys_expr) for df in (points, rows)
    )
    shard_id = _build_kd_tree(points, axes, n_shards)
    points, rows = (df.withColumn("shard", shard_id) for df in (points, rows))
    if not slots:
        return passthrough.restore(rows, "size", "shard")
    with_slots = with_preceding_weight(rows, points, "shard", lit(1)).withColumn(
        "slot", col("ahead")
    )
    return passthrough.restore(with_slots, "size", "shard", "slot")


def assign_slots_by_position(sharded: DataFrame) -> DataFrame:
    """Add `slot`, the zero-based row number within each `shard`, ordered by `position` (0 to 1).

    Ties are broken by `doc_id`, and null positions sort last.
    """
    passthrough = PassthroughColumns(sharded, "doc_id", "shard", "position")
    scaled_position = (
        f"bigint((greatest(least(position, 1D), 0D) - 0.5D) * {literal(1.8e19)})"
    )
    rows = passthrough.rows.withColumn("draw", expr(scaled_position))
    ranked = with_preceding_weight(rows, rows, "shard", lit(1), col("doc_id"))
    return passthrough.restore(ranked.withColumn("slot", col("ahead")), "slot")


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of `assign_shards` to a new path, partitioned by shard and sorted by slot."""
    return write_table(sharded.orderBy("shard", "slot"), path, "shard")


def _finite_coordinate(df: DataFrame, name: str) -> Column:
    value = col(name)
    data_type = df.schema[name].dataType
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        value = value.cast("timestamp")
    elif not isinstance(data_type, NumericType):
        value = when(value.isNotNull(), xxhash64(value))
    value = value.cast("double")
    return when(F.abs(value) < float("inf"), value)


def _bounding_box_exprs(column: str, axes: range) -> list[str]:
    return [
        f"array({', '.join(f'{agg_func}({column}[{axis}])' for axis in axes)}) AS {alias}"
        for agg_func, alias in (("min", "low"), ("max", "high"))
    ]


def _key(axis: int, low: float | None, high: float | None) -> str:
    """Build the SQL sort key for an axis. Values are halved before subtracting to avoid overflow."""
    start, width = (low / 2, high / 2 - low / 2) if low is not None else (0.0, 0.0)
    scaled = f"(point[{axis}] / 2 - {literal(start)}) / {literal(width or 1.0)}"
    cell = f"coalesce(1 + floor({scaled} * {(1 << CELL_BITS) - 2}), 0)"
    return f"shiftleft({cell}, {TIE_BITS}) | (draw & {(1 << TIE_BITS) - 1})"


def _build_kd_tree(points: DataFrame, axes: range, n_shards: int) -> Column:
    """Build the tree and return the shard id expression. Each child gets half its parent's shards."""
    splits, level = [Split()], [range(n_shards)]
    while any(len(shards) > 1 for shards in level):
        node_points = points.select(
            "keys", "size", explode(array(_tree_node_id(splits))).alias("node")
        )
        boxes = aggregate_by(
            node_points,
            ["node"],
            "sum(size) AS size",
            *_bounding_box_exprs("keys", axes),
        ).collect()
        shard_counts = {box.node: len(level[box.node - len(level)]) for box in boxes}
        searches = {
            box.node: _init_median_search(box, shard_counts[box.node])
            for box in boxes
            if shard_counts[box.node] > 1
        }
        level_splits = _find_weighted_medians(node_points, searches)
        splits += [
            level_splits.get(len(level) + index, Split()) for index in range(len(level))
        ]
        level = [half for shards in level for half in _split_shard_range(shards)]
    return constant([shards.start for shards in level], "array<int>")[
        _tree_node_id(splits) - len(level)
    ]


def _split_shard_range(shards: range) -> tuple[range, range]:
    middle = (len(shards) + 1) // 2
    return shards[:middle], shards[middle:]


def _init_median_search(box: Row, n_shards: int) -> MedianSearch:
    widths = [
        (high >> TIE_BITS) - (low >> TIE_BITS) for low, high in zip(box.low, box.high)
    ]
    axis = widths.index(max(widths))
    return MedianSearch(
        axis,
        box.low[axis],
        box.high[axis],
        box.size * ((n_shards + 1) // 2) // n_shards,
    )


def _tree_node_id(splits: list[Split]) -> Column:
    """Return the id of the node a row reaches by traversing `splits`; the root is node 1."""
    lookup = constant(
        [split._asdict() for split in splits],
        "array<struct<axis:int,last_left:bigint>>",
    )

    def descend(node: Column, _: Column) -> Column:
        return node * 2 + (
            col("keys")[lookup[node].axis] > lookup[node].last_left
        ).cast("int")

    return aggregate(
        array_repeat(lit(0), len(splits).bit_length() - 1), lit(1), descend
    )


def _find_weighted_medians(
    node_points: DataFrame, searches: dict[int, MedianSearch]
) -> dict[int, Split]:
    """Narrow each search to the bin containing its median, until that bin is a single key."""
    splits = {}
    while searches:
        pending_searches = {}
        for median_bin in _collect_median_bins(node_points, searches):
            search = MedianSearch(
                searches[median_bin.node].axis,
                median_bin.low,
                median_bin.high,
                median_bin.wanted,
            )
            if search.low < search.high:
                pending_searches[median_bin.node] = search
            else:
                goes_left = 2 * search.wanted >= median_bin.size
                splits[median_bin.node] = Split(
                    search.axis, search.low if goes_left else search.low - 1
                )
        searches = pending_searches
    return splits


def _collect_median_bins(
    node_points: DataFrame, searches: dict[int, MedianSearch]
) -> list[Row]:
    searches_by_node = map(searches.get, range(max(searches) + 1))
    lookup = constant(
        [search._asdict() if search else None for search in searches_by_node],
        "array<struct<axis:int,low:bigint,high:bigint,wanted:bigint>>",
    )
    binned = (
        node_points.select("node", "size", "keys", inline(array(get(lookup, "node"))))
        .withColumn("key", expr("keys[axis]"))
        .filter("key BETWEEN low AND high")
        .withColumn(
            "bin", expr(f"(key - low) DIV ((high - low) DIV {HISTOGRAM_BINS} + 1)")
        )
    )
    agg_exprs = ("sum(size) AS size", "min(key) AS low", "max(key) AS high")
    bins = aggregate_by(binned, ["node", "wanted", "bin"], *agg_exprs)
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("node").orderBy("bin")
    ) - col("size")
    return (
        bins.withColumn("wanted", col("wanted") - preceding_bytes)
        .filter("wanted >= 0 AND wanted < size")
        .collect()
    )
