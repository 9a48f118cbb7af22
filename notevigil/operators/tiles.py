"""Pairwise comparison of two DataFrames in bounded-size tiles, for highly selective searches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from notevigil.operators.frames import scalar_columns

TILE_KEYS = ("cell", "lane", "shard")


def compare_in_tiles(
    queries: DataFrame,
    entries: DataFrame,
    compare_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Compare each query with every entry in the same `cell` exactly once, using `compare_fn`.

    Both inputs need `cell`, `lanes` and `shards`; the last two are the cell's hash bucket counts
    for queries and entries. A tile pairs one query bucket with one entry bucket, so no task has to
    hold an entire large cell. Only the output of `compare_fn` leaves the task.
    """
    empty_result = to_arrow_schema(schema).empty_table()

    def group_by_tile(df: DataFrame, bucket_key: str, replica_key: str):
        bucket_expr = f"int(pmod(xxhash64({', '.join(scalar_columns(df))}), {bucket_key}s)) AS {bucket_key}"
        replica_expr = f"explode(sequence(0, int({replica_key}s) - 1)) AS {replica_key}"
        aliased = df.toDF(*df.columns)
        return aliased.selectExpr(
            "* EXCEPT (lanes, shards)", bucket_expr, replica_expr
        ).groupBy(*TILE_KEYS)

    def compare_tile(tile_queries: pa.Table, tile_entries: pa.Table) -> pa.Table:
        if not len(tile_queries) or not len(tile_entries):
            return empty_result
        return compare_fn(
            tile_queries.drop_columns(TILE_KEYS), tile_entries.drop_columns(TILE_KEYS)
        )

    query_groups = group_by_tile(queries, "lane", "shard")
    entry_groups = group_by_tile(entries, "shard", "lane")
    return query_groups.cogroup(entry_groups).applyInArrow(compare_tile, schema)
