"""Queries that fit, store and evaluate models.

Training queries fit a model on the training fold, save it, and apply the saved model to the
held-out fold. Queries that accept `store` publish to the model store at that path, defaulting to a
new store in scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from notevigil.operators.coding import distinct_entries
from notevigil.operators.reports import diff_reports
from notevigil.operators.segmentation import build_sentence_frame
from notevigil.operators.sequences import SequenceTagger
from notevigil.operators.tagging import extract_token_features
from notevigil.operators.word_parsing import WordParser
from notevigil.plans.analyser import Analyser
from notevigil.plans.annotation import export_trees
from notevigil.queries.inputs import load_notes, open_store
from notevigil.session import run_concurrently
from notevigil.sources.files import save_table
from notevigil.sources.model_store import DEFAULT_NAME, ModelStoreOverlay
from notevigil.sources.scratch import new_scratch_path, stage
from notevigil.sources.tables import DataFolder
from notevigil.training import corpus


def _published(kind: str, model: DataFrame, store: str | None) -> DataFrame:
    """Materialise and save a model, then return it including any columns the store omits."""
    model = stage(model)
    open_store(model.sparkSession, store).save(kind, model)
    return model


def _saved(kind: str, model: DataFrame, store: str | None) -> DataFrame:
    model_store = open_store(model.sparkSession, store)
    model_store.save(kind, model)
    return model_store[kind]


def _load_labelled_sentences(data: DataFolder, fold: str | None = None) -> DataFrame:
    return corpus.distinct_sentences(data["labelled_sentences"], fold)


def store_and_load_models(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Publish all model tables to a store and return the row count of each reloaded model."""
    model_store = open_store(spark, store)
    model_store.publish(DataFolder(spark, data_dir, check=True))
    return model_store.inventory()


def validate_treebank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each labelled sentence's dependency tree and save the results partitioned by status."""
    validated = corpus.validate_treebank(
        _load_labelled_sentences(DataFolder(spark, data_dir))
    )
    saved = save_table(validated, new_scratch_path(spark, "treebank"), "status")
    return saved.select("sentence_id", "n_tokens", "status", "depth")
