"""Shared fixtures. TEST_DATA_DIR must point to the directory with sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from notevigil import DataFolder, session_builder
from notevigil.operators.joins import BROADCAST_LIMIT_KEY
from tests import awkward, clinic
from tests.sql import Database

# Use only the C1 JIT compiler: C2 compilation does not pay off for thousands of tiny jobs.
JVM_FLAGS = "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("notevigil-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JVM_FLAGS)
        .config("spark.buffer.pageSize", "2m")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def side_by_side(spark):
    """Provide a helper that runs a function on cases concurrently and returns futures by case.

    Running one case at a time would leave most cores idle.
    """

    def run_concurrently(func, cases):
        with_session = inheritable_thread_target(spark)
        with ThreadPoolExecutor(4) as pool:
            return {case: pool.submit(with_session(func), case) for case in cases}

    return run_concurrently


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """The small dataset with many edge-case rows added."""
    return awkward.write_dataset(small_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def awkward_db(awkward_dir) -> Database:
    return Database(awkward_dir)


@pytest.fixture(scope="session")
def clinic_dir(tmp_path_factory) -> str:
    """A dataset of notes and models small enough to compute expected results by hand."""
    return clinic.write_folder(tmp_path_factory.mktemp("clinic"))


@pytest.fixture(scope="session")
def clinic_data(spark, clinic_dir) -> DataFolder:
    return DataFolder(spark, clinic_dir)


@pytest.fixture
def nothing_broadcast(spark):
    """Disable broadcasting of model tables and indexes by setting the size limit to zero."""
    spark.conf.set(BROADCAST_LIMIT_KEY, "0")
    yield
    spark.conf.unset(BROADCAST_LIMIT_KEY)
