"""Spark session configuration and a helper for running independent jobs concurrently."""

from __future__ import annotations

import shutil
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path
from typing import Any

from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

# Text costs far more CPU per shuffled byte than Spark's defaults assume, so small shuffles
# should still use every core. Optimising a skewed join is worth an extra shuffle.
# Small Arrow batches limit Python worker memory when rows contain long texts.
TUNING_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# For sessions created by the library: reduce planning overhead for large queries, reuse generated
# code, clean up unreferenced checkpoints, and store streaming state on disk.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MAX_CONCURRENT_JOBS = 8

_ship_library_lock = threading.Lock()


def session_builder(app_name: str = "notevigil") -> SparkSession.Builder:
    """Return a session builder configured with `STARTUP_CONFIG`, leaving the master unset."""
    return SparkSession.builder.appName(app_name).config(map=STARTUP_CONFIG)


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply `TUNING_CONFIG` without overriding user settings, and ship the library to executors.

    These settings do not affect query results. Shipping lets executors import the library's Arrow
    functions even if the package is not installed on them.
    """
    for key, value in TUNING_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    with _ship_library_lock:
        _ship_library(spark.sparkContext)
    return spark


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of the given settings that the user has not already set."""
    added_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in added_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


@lru_cache(maxsize=1)
def _ship_library(context: SparkContext) -> None:
    package = Path(__file__).parent
    if package.is_dir():
        archive = Path(
            SparkFiles.getRootDirectory(), "library", f"{package.name}-shipped"
        )
        context.addPyFile(
            shutil.make_archive(archive, "zip", package.parent, package.name)
        )


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run callables that submit Spark jobs concurrently and return their results in input order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inherit_properties(task)) for task in tasks]
        return [future.result() for future in futures]
