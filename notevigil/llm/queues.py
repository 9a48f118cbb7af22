"""Running totals in hash order within arbitrarily large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

# Each group is split into at least this many buckets per shuffle partition.
BUCKETS_PER_PARTITION = 2


def with_preceding_weight(
    df: DataFrame,
    weights_df: DataFrame,
    group_col: str,
    weight: Column,
    *tiebreakers: Column,
) -> DataFrame:
    """Add `ahead`: the total `weight` of the preceding rows in the same group.

    Rows are ordered by `draw`, a 64-bit hash, then by `tiebreakers`. The hash's leading bits split
    each group into even buckets. Bucket totals are computed first, then running totals within each
    bucket in parallel, so no task processes a whole group. The result is independent of the bucket
    count. `weights_df` holds the same rows as `df` and supplies the bucket totals; it may be a
    narrow projection. `group_col` must not contain nulls.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = (n_partitions * BUCKETS_PER_PARTITION).bit_length()
    bucket = shiftright("draw", 64 - bits).alias("stretch")

    def sum_preceding(value: Column, window) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    bucket_offset = sum_preceding(
        col("total"), Window.partitionBy(group_col).orderBy("stretch")
    )
    offsets_df = (
        weights_df.groupBy(group_col, bucket)
        .agg(F.sum(weight).alias("total"))
        .select(group_col, "stretch", bucket_offset.alias("stretch_start"))
    )
    local_offset = sum_preceding(
        weight, Window.partitionBy(group_col, "stretch").orderBy("draw", *tiebreakers)
    )
    return (
        df.select("*", bucket)
        .withColumn("ahead", local_offset)
        .join(offsets_df, [group_col, "stretch"], "left")
        .withColumn("ahead", col("ahead") + col("stretch_start"))
        .drop("stretch", "stretch_start")
    )
