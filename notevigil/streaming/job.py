"""Shared streaming infrastructure: the file source, micro-batch processing and checkpointing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, struct, to_json
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from notevigil.sources.batch_table import BatchTable
from notevigil.sources.files import escape_glob
from notevigil.sources.schemas import SCHEMAS

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# Target size for coalescing: even a tiny micro-batch has as many partitions as the state store.
ROWS_PER_TASK = 20_000

# A sentinel per type that never occurs in real data. Spark fills a column missing from a file with
# its declared default, so the sentinel distinguishes a missing column from a null value.
MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775808L",
    "int": "-2147483648",
    "string": "'\uffffabsent'",
    "timestamp_ntz": "TIMESTAMP_NTZ '1600-01-01 00:00:00.000001'",
}
MALFORMED_FIELDS = "file string, missing string"

# How often the stateful query of a keyed job polls for the output of the analysis query.
RELAY_INTERVAL = "250 milliseconds"


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `source_dir` using the table's declared schema.

    Rows from a file with missing columns are null except for `malformed`, which holds the file
    path and the `missing` columns. A type mismatch fails the query before the batch is committed.
    """
    schema = StructType.fromDDL(SCHEMAS[table_name])
    for field in schema:
        field.metadata = {
            "EXISTS_DEFAULT": MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        }
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    missing_checks = (
        f"if({f.name} = {f.metadata['EXISTS_DEFAULT']}, '{f.name}', NULL)"
        for f in schema
    )
    missing_expr = f"concat_ws(', ', {', '.join(missing_checks)}) AS missing"
    return (
        reader.parquet(source_dir)
        .selectExpr("*", "_metadata.file_path AS file", missing_expr)
        .selectExpr(
            *(f"if(missing = '', {name}, NULL) AS {name}" for name in schema.names),
            "if(missing = '', NULL, struct(file, missing)) AS malformed",
        )
    )


def deduplicate_stream(stream: DataFrame, *key_cols: str) -> DataFrame:
    """Deduplicate a stream, keeping the first row for each key.

    Streaming deduplication has no map-side step, so each task first drops duplicates locally.
    Otherwise a frequently resent row would become a hot key in the shuffle. Only the keys are sent
    to the Python UDF.
    """

    @arrow_udf("boolean")
    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        running_max = np.maximum.accumulate(
            np.asarray(keys.dictionary_encode().indices)
        )
        return pa.array(np.diff(running_max, prepend=-1) > 0)

    return stream.filter(
        is_first_occurrence(to_json(struct(*key_cols)))
    ).dropDuplicates(list(key_cols))


class StreamJob(ABC):
    """A streaming job that writes its result tables and checkpoints under `output`.

    Malformed files are recorded in `<output>/malformed`. Their keys never enter the deduplication
    state, so a corrected copy under a new file name is processed in full.
    """

    COLUMNS: tuple[str, ...]
    """The input columns that the job reads."""

    KEY: tuple[str, ...] = ()
    """The deduplication key columns. Leave empty to keep every row."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self._malformed = BatchTable(spark, f"{output}/malformed", MALFORMED_FIELDS)

    def admit(self, stream: DataFrame) -> DataFrame:
        """Select the required columns and deduplicate by `KEY`, if set."""
        if "malformed" not in stream.columns:
            stream = stream.selectExpr(
                "*", f"NULL::struct<{MALFORMED_FIELDS}> AS malformed"
            )
        projected_df = stream.selectExpr(*self.COLUMNS, "malformed")
        return (
            deduplicate_stream(projected_df, *self.KEY, "malformed")
            if self.KEY
            else projected_df
        )

    def malformed_files(self) -> DataFrame:
        """Return each malformed `file` with its `missing` columns."""
        return self._malformed.history()

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its results. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current results."""

    @contextmanager
    def running(
        self, stream: DataFrame, every: str | None = None
    ) -> Iterator[StreamingQuery]:
        """Start the query from its checkpoint, and stop it when the context exits.

        With a trigger interval such as "1 minute", the query runs until it is stopped. Without
        one, it terminates after processing all available data.
        """
        checkpoint_path = f"{self.output}/progress"
        with _run_foreach_batch(
            self.admit(stream), self._sort_and_update, checkpoint_path, every
        ) as query:
            yield query

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the current results."""
        with self.running(stream) as query:
            query.awaitTermination()
        return self.read()

    def _sort_and_update(self, batch: DataFrame, batch_id: int) -> None:
        with _materialize_batch(batch, "count(malformed)") as (cached_df, n_malformed):
            if n_malformed:
                self._malformed.write(
                    cached_df.select("malformed.*").dropna().distinct(), batch_id
                )
            self.update(
                cached_df.filter("malformed IS NULL").drop("malformed"), batch_id
            )


class KeyedJob(StreamJob):
    """A streaming job that maintains per-key state across micro-batches.

    The analysis aggregates, so it cannot precede a stateful operator in the same query. Its
    findings are therefore staged as files for a second query, which holds the keys in Spark's
    state store. A batch touches only its own keys, and completes only after they are merged.
    """

    FINDINGS: str
    """The output schema of `analyse`."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._relay = BatchTable(
            spark, f"{output}/relay", f"{self.FINDINGS}, entered int"
        )
        self.state_query: StreamingQuery | None = None

    @abstractmethod
    def analyse(self, batch: DataFrame) -> DataFrame:
        """Return the findings for one micro-batch."""

    @abstractmethod
    def remember(self, findings_df: DataFrame) -> DataFrame:
        """Return the stream of state changes. Replayed findings must leave the state unchanged."""

    @abstractmethod
    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of state changes into the output. Must be idempotent."""

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self._relay.write(
            self.analyse(batch).withColumn("entered", lit(batch_id)), batch_id
        )
        self.state_query.processAllAvailable()
        self._relay.discard(batch_id)

    @contextmanager
    def running(
        self, stream: DataFrame, every: str | None = None
    ) -> Iterator[StreamingQuery]:
        reader = stream.sparkSession.readStream.schema(self._relay.schema)
        # Staged files are deleted once merged, which can race with the directory listing.
        reader = reader.option("ignoreMissingFiles", "true")
        changes_df = self.remember(
            reader.parquet(f"{escape_glob(self._relay.path)}/batch=*")
        )
        checkpoint_path = f"{self.output}/state"
        with _run_foreach_batch(
            changes_df, self._merge_once, checkpoint_path, RELAY_INTERVAL
        ) as self.state_query:
            self.state_query.processAllAvailable()
            with super().running(stream, every) as query:
                yield query

    def _merge_once(self, changes_df: DataFrame, batch_id: int) -> None:
        with _materialize_batch(changes_df) as (cached_df,):
            self.merge(cached_df, batch_id)


@contextmanager
def _run_foreach_batch(
    stream: DataFrame,
    apply: Callable[[DataFrame, int], None],
    progress: str,
    every: str | None,
) -> Iterator[StreamingQuery]:
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = stream.writeStream.foreachBatch(apply).option(
        "checkpointLocation", progress
    )
    query = writer.trigger(**trigger).start()
    try:
        yield query
    finally:
        query.stop()


@contextmanager
def _materialize_batch(batch: DataFrame, *counts: str) -> Iterator[tuple]:
    """Cache a micro-batch and yield it with the values of the `counts` expressions.

    Upstream stateful operators require the batch to be consumed in full, exactly once. A stateful
    query also disables adaptive query execution (AQE) in its cloned session. Once the batch is
    materialized, AQE is safe to enable, and the update needs it to size and split its shuffles.
    """
    n_rows, *count_values = batch.persist().selectExpr("count(*)", *counts).first()
    n_tasks = max(
        batch.sparkSession.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK
    )
    conf = batch.sparkSession.conf
    previous_aqe = conf.get(AQE_ENABLED_KEY)
    conf.set(AQE_ENABLED_KEY, "true")
    try:
        yield batch.coalesce(n_tasks), *count_values
    finally:
        conf.set(AQE_ENABLED_KEY, previous_aqe)
        batch.unpersist()
