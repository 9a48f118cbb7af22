"""Compressed Arrow serialization for staging results that contain long arrays.

Staged data uses Spark's row format, where even the shortest string takes 16 bytes. A compressed
columnar format stores a sentence's layers in a fraction of that space. No step needs a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from notevigil.session import prepare_session
from notevigil.sources.scratch import stage

# The lowest level whose window is large enough to store a repeated word vector once per batch.
ZSTD_LEVEL = 3


def serialize_table(table: pa.Table | pa.RecordBatch) -> bytes:
    """Serialize a table or record batch to a compressed Arrow IPC stream within a task."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(
        compression=pa.Codec("zstd", ZSTD_LEVEL), use_threads=False
    )
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def unpack(packed: pa.Scalar) -> pa.Table:
    """Deserialize a value produced by `serialize_table`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(packed.as_py(), options=options).read_all()


def serialize_batches(df: DataFrame) -> DataFrame:
    """Serialize each Arrow batch of `df` to one value in the binary column `packed`."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"packed": [serialize_table(batch)]})

    return df.mapInArrow(serialize_partition, "packed binary")


def deserialize_batches(serialized: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize the `packed` column into rows, selecting only the columns in `schema`."""

    def deserialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in map(unpack, batch["packed"]):
                yield from table.select(schema.names).to_batches()

    return serialized.select("packed").mapInArrow(deserialize_partition, schema)


def stage_serialized(df: DataFrame) -> DataFrame:
    """Like `stage`, but store the rows in scratch space as compressed Arrow batches."""
    prepare_session(df.sparkSession)
    return deserialize_batches(stage(serialize_batches(df)), df.schema)
