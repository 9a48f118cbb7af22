"""Tests that partitioning limits the text size per task. Notes are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import octet_length, spark_partition_id

from notevigil import DataFolder
from notevigil.operators import segmentation
from notevigil.operators.notes import get_latest_notes
from notevigil.operators.shares import TEXT_BYTES_PER_TASK_KEY
from notevigil.queries import entities, models, relations, reports, safety
from notevigil.sources.schemas import get_schema
from notevigil.training.corpus import distinct_sentences
from tests import clinic

TASK_SIZE_BUDGET = 1_000
TEXTS = {key: f"Zorvex caused rash on day {key}." for key in range(600)}

QUERIES = [
    reports.export_annotations,
    entities.misspelt_drug_candidates,
    entities.tag_adverse_events,
    entities.drug_model_agreement,
    entities.label_usage,
    entities.drug_model_consensus,
    safety.site_reporting_rates,
    reports.annotate_notes,
    reports.run_saved_analyser,
    safety.drug_combination_events,
    safety.drug_event_counts,
    relations.events_per_drug,
    safety.drug_event_signals,
]


class QueryIntercepted(Exception):
    """Raised to abort a query and capture its notes just before sentence splitting."""


@pytest.fixture(scope="module")
def session(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set(TEXT_BYTES_PER_TASK_KEY, TASK_SIZE_BUDGET)
    isolated_session.conf.set("spark.sql.shuffle.partitions", 2)
    return isolated_session


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    notes = [clinic.make_note(key, text, revision=2) for key, text in TEXTS.items()]
    tokens = [("Zorvex", 0, 5, "NOUN", -1, "O", "B-Drug_BrandName")]
    profiles = [
        (model, "DRUG", "Drug_BrandName")
        for model in ("broad_enriched", "drugs_greedy")
    ]
    data_dir = clinic.write_folder(
        tmp_path_factory.mktemp("shares"),
        notes=[*notes, clinic.make_note(0, "Amended since.")],
        label_profiles=[*clinic.ROWS["label_profiles"], *profiles],
    )
    labelled_rows = [(key, "train", text, tokens) for key, text in TEXTS.items()] * 2
    sentences_df = spark.createDataFrame(
        labelled_rows, get_schema("labelled_sentences")
    )
    sentences_df.write.parquet(f"{data_dir}/labelled_sentences.parquet")
    return data_dir


def max_task_size(df) -> int:
    sizes_df = df.select(
        spark_partition_id().alias("task"), octet_length("text").alias("n")
    )
    return max(total for _, total in sizes_df.groupBy("task").sum("n").collect())


def test_notes_are_deduplicated_and_repartitioned_in_one_shuffle(
    session, folder, capsys
):
    notes_df = get_latest_notes(DataFolder(session, folder)["notes"], "text")
    notes_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted(notes_df.collect()) == sorted(TEXTS.items())
    assert max_task_size(notes_df) <= 2 * TASK_SIZE_BUDGET


def test_heavily_duplicated_note_is_partially_aggregated_before_shuffle(
    session, tmp_path, capsys
):
    rows = [
        clinic.make_note(*note) for note in [*TEXTS.items(), *[(0, TEXTS[0])] * 200]
    ]
    data = DataFolder(session, clinic.write_folder(tmp_path, notes=rows))
    notes_df = get_latest_notes(data["notes"], "text")
    notes_df.explain()
    assert "partial_max_by" in capsys.readouterr().out.rpartition("Exchange")[2]
    assert sorted(notes_df.collect()) == sorted(TEXTS.items())
    assert max_task_size(notes_df) <= 2 * TASK_SIZE_BUDGET


@pytest.mark.parametrize("query", QUERIES)
def test_queries_limit_partition_size_before_sentence_splitting(
    session, folder, monkeypatch, query
):
    def intercept_notes(notes_df):
        raise QueryIntercepted(notes_df)

    monkeypatch.setattr(segmentation, "_sentence_pieces", intercept_notes)
    with pytest.raises(QueryIntercepted) as exc_info:
        query(session, folder)
    assert max_task_size(exc_info.value.args[0]) <= 2 * TASK_SIZE_BUDGET


def test_labelled_sentences_are_deduplicated_into_bounded_partitions(session, folder):
    sentences_df = distinct_sentences(
        DataFolder(session, folder)["labelled_sentences"], "train"
    )
    assert sorted(sentences_df.select("sentence_id", "text").collect()) == sorted(
        TEXTS.items()
    )
    assert max_task_size(sentences_df) <= 2 * TASK_SIZE_BUDGET
