"""Size-checked broadcast joins, and shuffle joins that salt hot keys to handle skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit, xxhash64
from pyspark.sql.types import ArrayType, NumericType, StructField

from notevigil.functions.sql import quoted
from notevigil.operators.frames import scalar_columns
from notevigil.sources.files import get_input_bytes
from notevigil.sources.scratch import stage

# Spark config key for the maximum size, in bytes, of a broadcast model table.
BROADCAST_LIMIT_KEY = "spark.notevigil.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 256 << 20

# Estimates of Parquet expansion when decoded, and of hash table overhead in bytes per row.
DECODING_EXPANSION_FACTOR = 32
ROW_OVERHEAD = 48

# Join keys with more than this many rows are considered hot and are salted.
HOT_KEY_ROWS = 100_000


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast limit in bytes, configured by `BROADCAST_LIMIT_KEY`."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)))


def _files_fit_broadcast(table: DataFrame, widening: int = 1) -> bool | None:
    """Check the estimated decoded file size against the limit; None if not read from files."""
    input_bytes = get_input_bytes(table)
    if input_bytes is None:
        return None
    return input_bytes * DECODING_EXPANSION_FACTOR * widening <= get_broadcast_limit(
        table.sparkSession
    )


def _measured_size_fits_broadcast(table: DataFrame) -> bool:
    def byte_size_expr(field: StructField) -> str:
        name, dtype = quoted(field.name), field.dataType
        if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
            return f"8L * coalesce(array_size({name}), 0)"
        return (
            "8L"
            if isinstance(dtype, NumericType)
            else f"octet_length(to_json(struct({name})))"
        )

    size = f"coalesce(sum({' + '.join(map(byte_size_expr, table.schema))} + {ROW_OVERHEAD}), 0)"
    return table.selectExpr(size).first()[0] <= get_broadcast_limit(table.sparkSession)


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a table derived by filtering or aggregation fits the broadcast limit.

    No Spark job runs if the source files are small enough. Otherwise the table is measured.
    """
    return _files_fit_broadcast(table) or _measured_size_fits_broadcast(table)


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `df` to `keys` with a broadcast semi-join, avoiding a shuffle.

    This only reduces the input to a later join. If `keys` is too large to broadcast, `df` is
    returned unchanged.
    """
    return (
        df.join(broadcast(keys), keys.columns, "left_semi")
        if fits_broadcast(keys)
        else df
    )


class LookupTable:
    """A model lookup table for joins against large DataFrames with skewed keys.

    A table within the broadcast limit is broadcast to avoid a shuffle. Larger tables use a salted
    join, so that a frequent key like "the" does not overload a single task.
    """

    def __init__(
        self, table: DataFrame, *keys: str, bounded: bool = False, widening: int = 1
    ):
        """Set `bounded` to skip the size check for a table that is small by construction.

        `widening` is the maximum ratio of the table's row size to that of its source files.
        """
        is_small = bounded or _files_fit_broadcast(table, widening)
        # Materialise a table derived from large files once, for the size check and all joins.
        self.table = stage(table) if is_small is False else table
        self.keys = list(keys)
        self.is_broadcast = is_small or _measured_size_fits_broadcast(self.table)

    def pin(self) -> None:
        """Materialise the table so that later jobs neither recompute it nor see source changes."""
        self.table = stage(self.table)

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup table to `df`, which must contain the join key columns."""
        if self.is_broadcast:
            return df.join(broadcast(self.table), self.keys, how)
        return join_skewed(
            stage(df), self.table, self.keys, ", ".join(scalar_columns(df)), how
        )


def join_skewed(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    row_id: str,
    how: str = "inner",
    hot_key_rows: int = HOT_KEY_ROWS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join two potentially large tables, salting the hot keys in `df` to handle skew.

    Rows with a hot key are hashed by `row_id` into salt buckets of about `hot_key_rows` rows. Only
    the `table` rows with that key are replicated to each bucket. `df` is scanned twice unless
    `sizes` provides `n_rows` per key.
    """
    join_keys = list(join_keys)
    key_hash = xxhash64(*join_keys).alias("key_hash")
    row_counts = df.withColumn("n_rows", lit(1)) if sizes is None else sizes
    hot_keys = stage(
        row_counts.groupBy(key_hash)
        .agg(expr(f"ceil(sum(n_rows) / {hot_key_rows}) AS parts"))
        .filter("parts > 1")
    )
    n_hot_keys = hot_keys.count()
    if not n_hot_keys:
        return df.join(table, join_keys, how)
    if n_hot_keys * ROW_OVERHEAD <= get_broadcast_limit(df.sparkSession):
        hot_keys = broadcast(hot_keys)

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        joined = side.select("*", key_hash).join(hot_keys, "key_hash", "left")
        return joined.selectExpr("* EXCEPT (key_hash, parts)", f"{salt_expr} AS part")

    salted = add_salt(df, f"pmod(xxhash64({row_id}), coalesce(parts, 1))")
    replicated = add_salt(table, "explode(sequence(0L, coalesce(parts, 1) - 1))")
    return salted.join(replicated, [*join_keys, "part"], how).drop("part")
