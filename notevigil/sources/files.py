"""Parquet file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Fetching file sizes individually is too expensive beyond this many files.
MAX_FILES_TO_STAT = 256


def _open(spark: SparkSession, location: str):
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(context._jsc.hadoopConfiguration()), path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers match the path literally."""
    return re.sub(r"[*?\[\]{}]", r"\\\g<0>", path)


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a glob pattern."""
    fs, path = _open(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def get_input_bytes(rows: DataFrame) -> float | None:
    """Return the total size in bytes of the input files of `rows`.

    Returns None if there are no input files, or infinity if there are more than `MAX_FILES_TO_STAT`.
    """
    files = rows.inputFiles()
    if not 0 < len(files) <= MAX_FILES_TO_STAT:
        return math.inf if files else None
    resolved_paths = (_open(rows.sparkSession, unquote(file)) for file in files)
    return sum(fs.getFileStatus(path).getLen() for fs, path in resolved_paths)


def _ownership_marker_path(spark: SparkSession, folder):
    return _open(
        spark, f"{folder.getParent().toString() or '.'}/.{folder.getName()}.notevigil"
    )[1]


def _mark_as_managed(spark: SparkSession, location: str) -> None:
    """Mark a folder as managed by the library, raising an error if it is unmanaged and non-empty.

    The marker file is a sibling of the folder, so it survives a write that fails partway.
    """
    fs, folder = _open(spark, location)
    marker_path = _ownership_marker_path(spark, folder)
    if not fs.exists(marker_path):
        if fs.exists(folder) and len(fs.listStatus(folder)):
            raise FileExistsError(
                f"{location} was not written by notevigil and is left as it is"
            )
        fs.create(marker_path).close()


class ManagedFolders:
    """Saves tables and tracks the folders it creates, so that it only ever deletes those."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def save(self, rows: DataFrame, path: str) -> DataFrame:
        """Write a table with `save_table`, tracking its folder if it did not already exist."""
        fs, folder = _open(self._spark, path)
        if not fs.exists(folder):
            self._made.add(path)
        return save_table(rows, path)

    def discard(self, path: str) -> None:
        """Delete the table at `path` if this instance created it; otherwise do nothing."""
        if path in self._made:
            fs, folder = _open(self._spark, path)
            fs.delete(folder, True)
            fs.delete(_ownership_marker_path(self._spark, folder), False)
            self._made.remove(path)


def save_table(
    rows: DataFrame,
    path: str,
    *partition_by: str,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write `rows` as a Parquet table at `path` with a full overwrite, then read it back.

    Only tables previously written by this function can be overwritten.
    """
    _mark_as_managed(rows.sparkSession, path)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .options(**(options or {}))
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(escape_glob(path))
        .select(*rows.columns)
    )
