"""Tests for the files written when exporting all annotation layers."""

from __future__ import annotations

import pyarrow.parquet as pq

from notevigil import Analyser
from notevigil.operators.notes import get_latest_notes
from notevigil.plans import annotation

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_export_stages_packed_layers_and_writes_without_sorting(
    clinic_data, monkeypatch, tmp_path
):
    conf, captured = clinic_data.spark.conf, {}
    stage = annotation.stage
    save_table = annotation.save_table

    def stage_spy(df):
        captured["staged"] = df.columns
        return stage(df)

    def save_table_spy(*args):
        captured["writers"] = int(conf.get(MAX_WRITERS_KEY))
        return save_table(*args)

    monkeypatch.setattr(annotation, "stage", stage_spy)
    monkeypatch.setattr(annotation, "save_table", save_table_spy)
    notes = get_latest_notes(clinic_data["notes"], "text")
    exported_df = annotation.export_annotations(
        Analyser(clinic_data), notes, str(tmp_path)
    )
    assert {row.layer for row in exported_df.collect()} == set(annotation.ALL_LAYERS)
    assert captured["staged"] == ["packed"] and captured["writers"] > len(
        annotation.ALL_LAYERS
    )
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
    assert conf.get(MAX_WRITERS_KEY, None) is None
