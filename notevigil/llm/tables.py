"""Read and write corpus tables, and pass input columns through an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from notevigil.functions.sql import quoted
from notevigil.session import prepare_session
from notevigil.sources.files import get_input_bytes, escape_glob

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A single file up to this size yields too few partitions for expensive text processing.
SMALL_FILE_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of `<data_dir>/<name>.parquet`."""
    return (
        prepare_session(spark)
        .read.parquet(f"{data_dir}/{name}.parquet")
        .select(*COLUMNS[name])
    )


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    saved = df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
    return saved.select(*map(quoted, df.columns))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism only if the input is a single small file."""
    if len(df.inputFiles()) == 1 and get_input_bytes(df) <= SMALL_FILE_BYTES:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


class PassthroughColumns:
    """Preserves a table's columns under temporary aliases while an operator transforms it.

    `rows` also exposes `required_cols` under their original names. The aliases prevent collisions
    between input and intermediate columns, and Spark can still prune unused columns.
    """

    def __init__(self, table: DataFrame, *required_cols: str):
        prepare_session(table.sparkSession)
        self._names = {
            f"carried_{index}": name for index, name in enumerate(table.columns)
        }
        copies = [col(name).alias(name) for name in required_cols]
        self.rows = table.select("*", *copies).toDF(*self._names, *required_cols)

    def restore(self, df: DataFrame, *output_cols: str) -> DataFrame:
        """Restore the input columns, except those replaced by `output_cols`, and append `output_cols`."""
        restored_cols = [
            col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in output_cols
        ]
        return df.select(*restored_cols, *output_cols)
