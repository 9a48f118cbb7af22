"""Tests for batch job output, input validation and rerun behaviour.

All notes, drugs and patients are synthetic.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline

from notevigil import Analyser, DataFolder, ModelStore
from notevigil.cli import main
from notevigil.operators.notes import get_latest_notes
from notevigil.operators.reports import get_report_page
from notevigil.plans.annotation import annotate
from notevigil.plans.reviews import ReviewDesk
from notevigil.plans.transformer import EntityReporter
from notevigil.plans.upkeep import CodedMentions
from notevigil.sources.model_store import UnknownModelError
from notevigil.sources.schemas import MODEL_SCHEMAS, SchemaError
from tests import clinic
from tests.clinic import make_note

EXPECTED_REPORT = [
    (1, "Zorvex", 0, 5, "Drug_BrandName", "D1", ["rash", "dry  mouth"]),
    (1, "dry  mouth", 23, 32, "ADE", "E2", ["Zorvex"]),
    (1, "rash", 14, 17, "ADE", "E1", ["Zorvex"]),
    (2, "Melbin", 30, 35, "Drug_BrandName", "D2", []),
    (2, "zorvex flush", 3, 14, "ADE", "E3", []),
]


def list_subdirectories(path) -> list[str]:
    return sorted(child.name for child in path.iterdir() if child.is_dir())


def test_report_is_partitioned_by_entity_and_overwritten_on_rerun(
    spark, clinic_dir, tmp_path
):
    (tmp_path / "mine.txt").write_text("not the job's")
    args = ["report", "--notes", f"{clinic_dir}/notes.parquet", "--models", clinic_dir]
    main([*args, "--output", str(tmp_path), "--drug-model", "brands"])
    main([*args, "--output", str(tmp_path)])
    report_df = spark.read.parquet(f"{tmp_path}/report")
    columns = ["doc_id", "chunks", "begin", "end", "entity", "code", "relations"]
    assert sorted(report_df.select(columns).collect()) == EXPECTED_REPORT
    assert list_subdirectories(tmp_path / "report") == [
        "entity=ADE",
        "entity=Drug_BrandName",
    ]
    assert (tmp_path / "mine.txt").exists()


def test_entity_reporter_runs_in_pipeline_and_keeps_uncoded_mentions(spark, tmp_path):
    data = DataFolder(spark, clinic.write_folder(tmp_path, terminology=[]))
    pipeline_model = Pipeline(stages=[EntityReporter(data)]).fit(data["notes"])
    expected = [(*row[:5], "", row[6]) for row in EXPECTED_REPORT]
    assert sorted(pipeline_model.transform(data["notes"]).collect()) == expected


def test_code_resolution_uses_custom_encoder(clinic_data):
    def encode_length(texts):
        assert all(text == text.lower() for text in texts)
        return np.array([[len(text)] for text in texts])

    notes = get_latest_notes(clinic_data["notes"], "text")
    coded_df = Analyser(clinic_data, encoder=encode_length).coded_mentions(notes)
    assert sorted(coded_df.select("chunk", "code", "distance").collect()) == [
        ("Melbin", "D1", 0),
        ("Zorvex", "D1", 0),
        ("dry  mouth", "E2", 1),
        ("rash", "E1", 0),
        ("zorvex flush", "E3", 0),
    ]


def test_annotate_computes_only_requested_layers(clinic_data):
    notes = get_latest_notes(clinic_data["notes"], "text")
    annotated_df = annotate(Analyser(models={}), notes, ["sentence"])
    assert {doc_id: len(sentences) for doc_id, sentences in annotated_df.collect()} == {
        1: 1,
        2: 1,
        3: 0,
        4: 0,
    }
    with pytest.raises(ValueError, match="unknown layers"):
        annotate(Analyser(clinic_data), notes, ["paragraph"])


def test_rejected_requests_are_partitioned_by_status(clinic_data, tmp_path):
    handler = ReviewDesk(clinic_data["notes"], clinic_data)
    answers = handler.save_answers(clinic_data["review_requests"], str(tmp_path))
    assert sorted(
        answers.select("request_id", "status", "n_ade", "marked").collect()
    ) == [
        (
            1,
            "ok",
            2,
            "[Zorvex](Drug_BrandName) caused [rash](ADE) and [dry  mouth](ADE).",
        ),
        (2, "ok", 1, "No [zorvex flush](ADE) was seen with [Melbin](Drug_BrandName)."),
        (3, "ok", 0, None),
        (4, "unknown_note", None, None),
        (5, "unknown_note", None, None),
        (6, "unknown_model", None, None),
        (7, "unknown_model", None, None),
    ]
    assert len(list_subdirectories(tmp_path / "answers")) == 3


def test_apply_release_recodes_mentions_idempotently(spark, clinic_data, tmp_path):
    terminology = clinic_data["terminology"]
    models = {name: clinic_data[name] for name in MODEL_SCHEMAS}
    initial_analyser = Analyser(
        {**models, "terminology": terminology.filter("code = 'E1'")}
    )
    store = CodedMentions(spark, str(tmp_path))
    store.create(
        initial_analyser.coded_mentions(get_latest_notes(clinic_data["notes"], "text"))
    )
    for _ in range(2):
        store.apply_release(terminology.filter("code = 'E3'"))
        recoded_df = (
            store.read()
            .filter("doc_id = 2")
            .select("chunk", "old_code", "code", "changed")
        )
        assert sorted(recoded_df.collect()) == [
            ("Melbin", None, None, False),
            ("zorvex flush", "E1", "E3", True),
        ]


@pytest.mark.parametrize("top_k_rows", [0, 1000])
def test_pagination_has_no_overlaps_or_gaps(spark, top_k_rows):
    report_df = spark.range(0, 250, 1, 5).selectExpr(
        "id % 9 AS doc_id", "string(id % 2) AS entity", "id AS begin"
    )
    pages = [
        get_report_page(report_df, page, 100, top_k_rows).collect() for page in range(4)
    ]
    assert [len(page) for page in pages] == [100, 100, 50, 0]
    expected = [
        (row_no, *row) for row_no, row in enumerate(sorted(report_df.collect()))
    ]
    assert sorted(row for page in pages for row in page) == expected


def test_model_store_round_trips_and_overwrites_per_model(spark, clinic_data, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    store.publish(clinic_data)
    for kind in MODEL_SCHEMAS:
        loaded_df = store[kind]
        source_df = clinic_data[kind]
        assert loaded_df.dtypes == source_df.dtypes
        assert sorted(loaded_df.collect(), key=str) == sorted(
            source_df.collect(), key=str
        )

    rows = [
        ("brands", None, "X"),
        ("brands", None, "X"),
        ("a/b c=%", "x", "X"),
        ("", "x", "X"),
    ]
    store.save("lexicon", spark.createDataFrame(rows, MODEL_SCHEMAS["lexicon"]))
    assert sorted(
        store.inventory().filter("kind = 'lexicon'").drop("kind").collect()
    ) == [
        ("", "en", 1, 1),
        ("a/b c=%", "en", 1, 1),
        ("ade", "en", 4, 4),
        ("brands", "en", 2, 1),
        ("dosing_large", "en", 4, 4),
    ]
    for model_key in [("lexicon", "Ade"), ("lexicon", "ade", "fr"), ("grammar",)]:
        with pytest.raises(UnknownModelError):
            store.load(*model_key)

    spark.range(1).write.parquet(f"{tmp_path}/pos_ranks/lang=en/name=foreign")
    with pytest.raises(SchemaError):
        store.load("pos_ranks", "foreign")


def test_empty_model_overwrites_existing_model_and_appears_in_inventory(
    spark, clinic_data, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    weights = clinic_data["relation_weights"]
    for df in (weights, weights.filter("false")):
        store.save("relation_weights", df, name="a/b c")
    assert store.load("relation_weights", "a/b c").collect() == []
    assert store.inventory().collect() == [("relation_weights", "a/b c", "en", 0, 0)]
