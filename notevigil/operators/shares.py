"""Repartition text rows into partitions of bounded size.

Spark sizes a task by its shuffle read bytes. Text grows about 50x when exploded into token rows,
and aggregating those rows sorts the whole partition. A default-sized task would therefore spill
once for every layer that is collected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from notevigil.operators.frames import aggregate_by
from notevigil.sources.files import get_input_bytes

# Session config key for the approximate number of text bytes processed per task.
TEXT_BYTES_PER_TASK_KEY = "spark.notevigil.textBytesPerTask"
DEFAULT_TEXT_BYTES_PER_TASK = 2 << 20


def reduce_with_bounded_partitions(
    df: DataFrame, key: str, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `reduce_fn`, which keeps one row per `key`, and bound the `text` bytes per partition.

    The result is partitioned by `key`. This takes one shuffle, unless a skewed key exceeds the
    per-task target: then each task reduces its rows first, and only the result is repartitioned.
    Small or non-file inputs are not measured and use Spark's default partition sizing.
    """
    spark = df.sparkSession
    bytes_per_task = int(
        spark.conf.get(TEXT_BYTES_PER_TASK_KEY, str(DEFAULT_TEXT_BYTES_PER_TASK))
    )
    n_shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    threshold_bytes = bytes_per_task * min(
        spark.sparkContext.defaultParallelism, n_shuffle_partitions
    )
    if (
        df.isStreaming
        or "text" not in df.columns
        or (get_input_bytes(df) or 0) <= threshold_bytes
    ):
        return reduce_fn(df)
    key_sizes = aggregate_by(df, [key], "sum(octet_length(text)) AS n_bytes")
    total_bytes, max_key_bytes = key_sizes.selectExpr(
        "sum(n_bytes)", "max(n_bytes)"
    ).first()
    if (total_bytes or 0) <= threshold_bytes:
        return reduce_fn(df)
    n_partitions = total_bytes // bytes_per_task + 1
    if max_key_bytes > bytes_per_task:
        return reduce_fn(df).repartition(n_partitions, key)
    return reduce_fn(df.repartition(n_partitions, key))
