"""Shared helpers for loading query inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notevigil.operators.notes import get_latest_notes
from notevigil.plans.analyser import Analyser
from notevigil.sources.model_store import ModelStore
from notevigil.sources.scratch import new_scratch_path
from notevigil.sources.tables import DataFolder


def load_notes(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFolder, DataFrame]:
    """Return the data folder and its latest notes with `doc_id`, `text` and any extra `columns`."""
    data = DataFolder(spark, data_dir)
    return data, get_latest_notes(data["notes"], *columns, "text")


def load_analyser_and_notes(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[Analyser, DataFrame]:
    """Return a default analyser for the folder's models, along with the notes from `load_notes`."""
    data, notes = load_notes(spark, data_dir, *columns)
    return Analyser(data), notes


def open_store(spark: SparkSession, store_path: str | None) -> ModelStore:
    """Open the model store at `store_path`, or a new one in scratch space if no path is given."""
    return ModelStore(spark, store_path or new_scratch_path(spark, "models"))
