"""DataFrame helpers shared across operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr
from pyspark.sql.types import AtomicType

from notevigil.functions.sql import literal, quoted


def scalar_columns(df: DataFrame) -> list[str]:
    """Return quoted SQL identifiers for the columns that are not arrays, maps or structs."""
    return [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table, such as a tag set, to the driver. Raise if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return rows


def with_pushdown_barrier(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so later filters do not recompute it.

    Catalyst inlines an ordinary column's expression, including UDFs, into every filter it pushes
    down. It cannot push such a filter past a generator, so this uses a single-row generator.
    """
    return df.selectExpr(
        "*", f"inline(array(named_struct({literal(name)}, {expression})))"
    )


def aggregate_by(df: DataFrame, group_cols: list[str], *agg_exprs: str) -> DataFrame:
    """Group by `group_cols` and apply SQL aggregate expressions."""
    return df.groupBy(*group_cols).agg(*map(expr, agg_exprs))


def top_k_per_group(
    df: DataFrame, k: int, partition_by: str, order_by: str, rank_col: str = "rank"
) -> DataFrame:
    """Return the top `k` rows per group, ranked from 1.

    Spark limits each task to `k` rows per group before the shuffle, so skewed groups are safe.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    return df.withColumn(rank_col, expr(rank_expr)).filter(f"{rank_col} <= {k}")
