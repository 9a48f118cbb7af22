"""Shared model training utilities: bounded sampling, tree aggregation and an optimiser."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from notevigil.sources.scratch import stage

# Tasks emit vectors in blocks of this many elements; all-zero blocks are skipped.
BLOCK_SIZE = 4096

# Maximum number of partial sums that one task merges per block.
FAN_IN = 32


def collect_bounded_sample(
    df: DataFrame, payload_col: str, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect a deterministic sample of at most `max_rows` distinct rows.

    The total size of `payload_col` is limited to `max_bytes`. Rows are never truncated, and any row
    whose payload exceeds one eighth of `max_bytes` is excluded.
    """
    size = coalesce(octet_length(payload_col), lit(0))
    hashed = stage(df.filter(size <= max_bytes // 8).distinct()).withColumn(
        "draw", xxhash64("*")
    )
    sizes = (
        hashed.select("draw", size.alias("size"))
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    n_rows = int(
        np.searchsorted(np.cumsum(sizes["size"], dtype=np.int64), max_bytes, "right")
    )
    in_sample = (
        col("draw") <= sizes["draw"][n_rows - 1].as_py() if n_rows else lit(False)
    )
    return hashed.filter(in_sample).toArrow().sort_by("draw").drop_columns("draw")


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect a bounded sample of texts and labels, dropping rows where either is null."""
    valid_labels = labels.select("doc_id", label).dropna().distinct()
    sampled = broadcast(valid_labels.orderBy(xxhash64("doc_id"), label).limit(max_rows))
    labelled = (
        docs.select("doc_id", "text")
        .dropna()
        .join(sampled, "doc_id")
        .select("text", label)
    )
    sample = collect_bounded_sample(labelled, "text", max_rows, max_bytes)
    return sample["text"].combine_chunks(), np.asarray(sample[label], np.int64)


def tree_sum_partitions(
    df: DataFrame,
    n_partitions: int,
    compute_vector: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    length: int,
) -> np.ndarray:
    """Compute one vector per partition and sum them by tree aggregation on the executors."""

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = compute_vector(batches).astype(float)
        blocks = {
            start: vector[start : start + BLOCK_SIZE]
            for start in range(0, length, BLOCK_SIZE)
        }
        if nonzero := {
            start: block.tobytes() for start, block in blocks.items() if block.any()
        }:
            yield pa.record_batch(
                {"start": list(nonzero), "amounts": list(nonzero.values())}
            )

    def sum_blocks(partial_sums: pa.Table) -> pa.Table:
        block_sum = sum(map(np.frombuffer, partial_sums["amounts"].to_pylist()))
        return partial_sums.slice(0, 1).set_column(
            1, "amounts", pa.array([block_sum.tobytes()])
        )

    sums = df.mapInArrow(emit_blocks, "start long, amounts binary")
    sums = sums.withColumn("task", spark_partition_id())
    for _ in range(math.ceil(math.log(max(n_partitions, 1), FAN_IN))):
        sums = sums.withColumn("task", expr(f"task DIV {FAN_IN}"))
        sums = sums.groupBy("start", "task").applyInArrow(
            sum_blocks, sums.schema.toNullable()
        )
    total = np.zeros(length)
    for start, block_bytes in sums.drop("task").collect():
        total[start : start + BLOCK_SIZE] += np.frombuffer(block_bytes)
    return total


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that avoids overflow."""
    return np.exp(-np.logaddexp(0, -values))


def take_rows(array: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
    """Return `array[rows]`, using the faster `take` for index arrays."""
    return array[rows] if isinstance(rows, slice) else array.take(rows, axis=0)


def put_rows(array: np.ndarray, rows: np.ndarray | slice, values: np.ndarray) -> None:
    """Set `array[rows] = values`. NumPy scatters much faster when each row is a single element."""
    if isinstance(rows, slice) or array.ndim != 2 or not array.flags.c_contiguous:
        array[rows] = values
    else:
        row_dtype = f"V{array.shape[1] * array.itemsize}"
        array.view(row_dtype).put(
            rows, np.ascontiguousarray(values, array.dtype).view(row_dtype)
        )


class Adagrad:
    """Optimiser with per-weight learning rates that decay as squared gradients accumulate.

    See Duchi et al. 2011.
    """

    def __init__(
        self, weights: dict[str, np.ndarray], rate: float, damping: float = 1e-3
    ):
        self.weights, self.rate = weights, rate
        self.squares = {
            name: np.full_like(array, damping) for name, array in weights.items()
        }

    def step(
        self, name: str, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply a gradient update to the given rows of one weight array. Rows must be distinct."""
        scale = gradient * gradient
        scale += take_rows(self.squares[name], rows)
        put_rows(self.squares[name], rows, scale)
        update = np.divide(gradient, np.sqrt(scale, out=scale), out=scale)
        update *= self.rate
        weights = take_rows(self.weights[name], rows)
        put_rows(self.weights[name], rows, np.subtract(weights, update, out=weights))

    def step_lookups(self, name: str, gradient: np.ndarray, rows: np.ndarray) -> None:
        """Sum the gradients of duplicate rows (e.g. from embedding lookups), then apply `step`."""
        order = np.argsort(rows, kind="stable")
        rows = rows[order]
        group_starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        gradient_sums = np.add.reduceat(gradient.take(order, axis=0), group_starts)
        self.step(name, gradient_sums, rows[group_starts])
