"""Table lookup by name, usually backed by a directory of Parquet files."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from notevigil.session import prepare_session
from notevigil.sources.schemas import enforce_schema, get_schema


class Tables(Protocol):
    """Provides tables by name, such as a `DataFolder`, a `ModelStore` or a dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def read_validated(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files and validate them against the declared schema of `table_name`."""
    return enforce_schema(spark.read.parquet(path), table_name)


class DataFolder:
    """A folder in which each table is the Parquet file or directory `<name>.parquet`.

    Tables are read with their declared schemas. With `check`, the file schema is validated first,
    so a missing column raises an error instead of being read as null.
    """

    def __init__(self, spark: SparkSession, path: str, check: bool = False):
        self.spark = prepare_session(spark)
        self.path = path
        self.check = check
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            path = self.locate(name)
            self._opened[name] = (
                read_validated(self.spark, path, name)
                if self.check
                else self.spark.read.schema(get_schema(name)).parquet(path)
            )
        return self._opened[name]

    def locate(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.path}/{name}.parquet"
