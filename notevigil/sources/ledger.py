"""A log that accumulates the batches of a long-running job and supports fast key lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from notevigil.sources.batch_table import BatchTable
from notevigil.sources.scratch import stage


class Ledger:
    """Stores the entries of all batches, compacted into a few folders each sorted by `key`.

    Compaction follows a binary counter pattern: every second batch merges in the previous batch,
    every fourth the previous three, and so on. After n batches a reader opens at most
    log2(n) + 1 folders, and a filter on the key skips most of their row groups. The `entered`
    column preserves each entry's original batch ID.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self._folders = BatchTable(spark, path, f"{schema}, entered int")
        self._key = key

    def batches(self) -> list[int]:
        """Return the IDs of the completed batches, in order."""
        return self._folders.batches()

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the next batch, or rewrite the latest one, and return its entries."""
        entries = stage(
            df.withColumn("entered", lit(batch_id)).select(*self._folders.schema.names)
        )
        prior_ids = self._folders.batches(before=batch_id)
        ids_to_merge = sorted(
            set(_covering_batches(prior_ids))
            - set(_covering_batches([*prior_ids, batch_id]))
        )
        merged = entries.union(self._folders.read(ids_to_merge).drop("batch"))
        self._folders.write(merged.orderBy(self._key), batch_id)
        return entries

    def history(self, before: int | None = None) -> DataFrame:
        """Return the entries written before the given batch, or all entries if `before` is None."""
        return self._folders.read(
            _covering_batches(self._folders.batches(before))
        ).drop("batch")


def _covering_batches(batch_ids: list[int]) -> list[int]:
    """Return the IDs of the batches whose folders together contain every entry exactly once."""
    count, covering_ids = len(batch_ids), []
    while count:
        covering_ids.append(batch_ids[count - 1])
        count &= count - 1
    return covering_ids
