"""Tests for serialized staging of results that scale with text size. Notes are synthetic."""

from __future__ import annotations

import pytest

from notevigil import Analyser
from notevigil.operators.encoding import WordVectorEncoder
from notevigil.operators.notes import get_latest_notes
from notevigil.operators.packs import stage_serialized
from notevigil.plans import annotation


class JobIntercepted(Exception):
    """Raised to abort a job so a test can inspect its intermediate rows."""


@pytest.fixture
def staged(spark, monkeypatch) -> list[list[str]]:
    """Record the column names of each checkpointed DataFrame."""
    df_class = type(spark.range(1))
    staged_columns = []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: staged_columns.append(df.columns) or checkpoint(df),
    )
    return staged_columns


@pytest.mark.parametrize("n_rows", [0, 7])
def test_stage_serialized_preserves_schema_and_rows(spark, n_rows):
    input_df = spark.range(0, n_rows, 1, 2).selectExpr(
        "nullif(id % 3, 0) AS key",
        "timestamp_seconds(id % 3) AS moment",
        "array_repeat(struct('é' AS chunk, array_repeat(1, int(id % 3) - 1) AS path), int(id % 3))"
        " AS mentions",
    )
    staged_df = stage_serialized(input_df)
    assert (staged_df.schema, staged_df.collect()) == (
        input_df.schema,
        input_df.collect(),
    )


def test_annotate_stages_serialized_sentences(clinic_data, staged):
    analyser = Analyser(clinic_data).prepare(clinic_data.spark)
    staged.clear()
    annotation.annotate(analyser, get_latest_notes(clinic_data["notes"], "text"))
    assert staged == [["packed"]]


def test_coded_mentions_stages_serialized_mentions(clinic_data, staged):
    analyser = Analyser(
        clinic_data, encoder=WordVectorEncoder(clinic_data["word_vectors"])
    )
    coded_df = analyser.coded_mentions(
        get_latest_notes(clinic_data["notes"], "text"), "chunk = 'rash'"
    )
    assert coded_df.select("doc_id", "code").collect() == [(1, "E1")]
    assert ["packed"] in staged
    assert not any("doc_id" in columns for columns in staged)
