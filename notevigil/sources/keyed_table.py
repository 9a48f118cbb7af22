"""A hash-bucketed Parquet table that minimises the data scanned by point lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame

from notevigil.functions.sql import quoted
from notevigil.sources.files import save_table

# Keys are hashed into buckets (`shelf`). A row group holds a few buckets; a partition (`aisle`) holds many.
ROWS_PER_SHELF = 16
ROWS_PER_GROUP = 128
SHELVES_PER_AISLE = 2_048

# A lookup that needs more buckets than this is large enough to justify scanning whole partitions.
MAX_BUCKETS_IN_FILTER = 50_000


class KeyedTable:
    """A table bucketed and partitioned by a hash of its key.

    Lookups push partition and bucket filters down to the scan. Partition pruning and row group
    dictionary filtering then keep the number of rows read per key independent of table size.
    """

    def __init__(self, df: DataFrame, key: str, path: str):
        self._shelf = (
            f"pmod(xxhash64({quoted(key)}), {df.count() // ROWS_PER_SHELF + 1})"
        )
        bucketed = (
            self._placed(df).repartition("aisle").sortWithinPartitions("aisle", "shelf")
        )
        options = {"parquet.block.row.count.limit": ROWS_PER_GROUP}
        self._saved = save_table(bucketed, path, "aisle", options=options)

    def around(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows matching `keys`, including other rows in the same buckets."""
        bucketed_keys = self._placed(keys)
        df = self._saved
        for column in ("aisle", "shelf"):
            distinct_values = (
                bucketed_keys.select(column)
                .distinct()
                .limit(MAX_BUCKETS_IN_FILTER + 1)
                .collect()
            )
            if len(distinct_values) <= MAX_BUCKETS_IN_FILTER:
                df = df.filter(
                    f"{column} IN ({', '.join(str(row[0]) for row in distinct_values) or -1})"
                )
        return df.drop("aisle", "shelf")

    def _placed(self, df: DataFrame) -> DataFrame:
        partition_expr = f"{self._shelf} DIV {SHELVES_PER_AISLE} AS aisle"
        return df.selectExpr("*", f"{self._shelf} AS shelf", partition_expr)
