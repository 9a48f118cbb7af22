"""Assign global row indices without moving all rows to a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

from notevigil.functions.sql import constant
from notevigil.sources.scratch import stage

# Number of low bits that `monotonically_increasing_id` uses for the row offset in a partition.
ROW_OFFSET_BITS = 33


def with_row_index(
    df: DataFrame, index_column: str, *order_by: Column | str
) -> DataFrame:
    """Add `index_column` with consecutive, zero-based row indices ordered by `order_by`.

    Rows are range-partitioned, sorted and staged. Only one count per partition is collected.
    """
    sorted_df = stage(
        df.orderBy(*order_by).withColumn(index_column, monotonically_increasing_id())
    )
    partition_id = shiftright(index_column, ROW_OFFSET_BITS).cast("int")
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    starts = accumulate(
        (counts.get(index, 0) for index in range(max(counts, default=0))), initial=0
    )
    row_offset = col(index_column).bitwiseAND((1 << ROW_OFFSET_BITS) - 1)
    return sorted_df.withColumn(
        index_column, constant(list(starts), "array<bigint>")[partition_id] + row_offset
    )
