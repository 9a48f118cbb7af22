"""Edge-case tests for every operator and stage.

Covers nulls, empty and very long texts, duplicate rows, column name conflicts and empty input.
"""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

import corpus_pipeline
from notevigil.llm import (
    curriculum,
    decontamination,
    extraction,
    language_model,
    licenses,
    near_duplicates,
    periodic_runs,
    quality_model,
    quality_rules,
    queries,
    secret_scan,
    sharding,
    toxicity,
)
from notevigil.llm.subwords import SubwordTokenizer
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    table,
    with_conflicting_columns,
)


def leaks(docs):
    items = [
        (1, prose(8)[:200]),
        (1, prose(8)[:200]),
        (None, prose(6)[:90]),
        (3, None),
        (4, ""),
    ]
    return decontamination.find_leaks(
        docs, table(docs.sparkSession, items, "item_id long, text string")
    )


def grades(docs):
    ratings = [
        (1, 0),
        (4, 0),
        (11, 0),
        (5, 1),
        (5, 1),
        (6, 1),
        (8, 1),
        (9, None),
        (None, 0),
    ]
    ratings = table(docs.sparkSession, ratings, "doc_id long, grade int")
    return quality_model.grade_documents(
        docs, quality_model.fit_quality_model(docs, ratings), 1
    )


def flags(docs):
    labels = [(1, 1), (2, 0), (4, 1), (5, 0), (5, 0), (6, None), (None, 1)]
    labels = table(docs.sparkSession, labels, "doc_id long, toxic int")
    scored_df = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))
    return toxicity.flag_toxic(
        scored_df, toxicity.calibrate_thresholds(scored_df, labels)
    )


def mix(docs):
    schedules = curriculum.assign_schedules_round_robin(docs, [[1.0]])
    return curriculum.plan_curriculum(curriculum.with_sizes(docs), schedules)


def likelihoods(docs):
    tokenizer = SubwordTokenizer()
    encoded_df = language_model.encode_texts(docs, tokenizer)
    model = language_model.fit_language_model(encoded_df, tokenizer)
    return language_model.score_texts(encoded_df, tokenizer, model)


OPERATORS = {
    "leaks": leaks,
    "shards": lambda docs: sharding.assign_shards(docs, n_shards=2),
    "rules": quality_rules.judge_quality,
    "licenses": licenses.scan_licenses,
    "grades": grades,
    "flags": flags,
    "mix": mix,
    "likelihoods": likelihoods,
    "pages": lambda docs: extraction.extract_main_text(
        docs.withColumn("html", docs["text"])
    ),
    "runs": periodic_runs.find_runs,
    "secrets": secret_scan.scan_secrets,
    "classes": near_duplicates.duplicate_classes,
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def outcomes(spark, medium_dir):
    """Run all cases concurrently and map each (name, has_rows) to a future of (dtypes, rows)."""

    def run_case(name, has_rows):
        docs = with_conflicting_columns(
            make_documents_df(spark, EDGE_CASE_ROWS if has_rows else [])
        )
        result_df = (
            STAGES[name](spark, docs, medium_dir)
            if name in STAGES
            else OPERATORS[name](docs)
        )
        return result_df.dtypes, result_df.collect()

    with ThreadPoolExecutor(4) as pool:
        cases = [
            (name, has_rows)
            for name in OPERATORS | STAGES
            for has_rows in (True, False)
        ]
        return {
            case: pool.submit(inheritable_thread_target(spark)(run_case), *case)
            for case in cases
        }


@pytest.fixture
def rows_of(outcomes):
    return lambda name: outcomes[name, True].result()[1]


@pytest.fixture
def by_id(rows_of):
    return lambda name: {row.doc_id: row for row in rows_of(name)}


@pytest.mark.parametrize("name", OPERATORS | STAGES)
def test_empty_input_returns_empty_output_with_same_schema(outcomes, name):
    assert outcomes[name, False].result() == (outcomes[name, True].result()[0], [])


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_row(rows_of, name):
    assert Counter(row.doc_id for row in rows_of(name)) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    ("name", "replaced"),
    [
        ("leaks", {"leaks"}),
        ("shards", {"size", "shard", "slot"}),
        ("rules", {"kept"}),
        ("licenses", {"labels", "score"}),
        ("grades", {"kept"}),
        ("flags", {"score", "threshold"}),
        ("mix", {"size", "target", "positions"}),
        ("likelihoods", {"score", "subword_ids"}),
        ("pages", set()),
        ("runs", {"runs"}),
        ("secrets", {"secrets"}),
    ],
)
def test_operator_overwrites_only_its_output_columns(rows_of, name, replaced):
    for row in rows_of(name):
        assert len(set(row.__fields__)) == len(row)
        assert {
            column for column in CONFLICTING_COLUMNS if row[column] != "mine"
        } == replaced


def test_handles_null_and_blank_texts(by_id):
    for doc_id in (1, 2, 3):
        assert by_id("leaks")[doc_id].leaks == []
        assert (by_id("rules")[doc_id].n_words, by_id("rules")[doc_id].kept) == (
            0,
            False,
        )
        assert (by_id("licenses")[doc_id].labels, by_id("licenses")[doc_id].score) == (
            [],
            0,
        )
        assert by_id("classes")[doc_id][2:] == (0, doc_id, True)
        assert by_id("grades")[doc_id].kept is False
        assert 0 <= by_id("flags")[doc_id].score == by_id("flags")[2].score <= 1
        assert by_id("mix")[doc_id].positions == []
        assert by_id("likelihoods")[doc_id].n_subwords == 1
        assert by_id("pages")[doc_id].text == ""
        assert by_id("runs")[doc_id][-3:] == (0, [], "")
        assert by_id("secrets")[doc_id].secrets == []
    assert [by_id("shards")[doc_id].size for doc_id in (1, 2, 3)] == [1, 1, 7]


def test_long_texts_are_not_truncated(by_id):
    assert by_id("rules")[10].n_words == by_id("licenses")[10].n_words == 60_000
    assert by_id("classes")[10].n_shingles == 59_996
    assert by_id("mix")[10].taken == 60_000
    assert by_id("likelihoods")[10].n_subwords > 60_000
    assert by_id("pages")[10].text == by_id("runs")[10].collapsed == prose(10, 60_000)


def test_duplicate_rows_get_same_result_and_null_keys_are_retained(rows_of, by_id):
    for name in OPERATORS.keys() - {"shards", "mix", "likelihoods", "flags"}:
        first, second = (row for row in rows_of(name) if row.doc_id == 8)
        assert first == second
    for name in ("likelihoods", "flags"):
        assert by_id(name)[8].score == pytest.approx(by_id(name)[9].score, rel=1e-4)
    assert len({(row.shard, row.slot) for row in rows_of("shards")}) == len(
        EDGE_CASE_ROWS
    )
    assert [
        leak.item_id for doc_id in (8, 6) for leak in by_id("leaks")[doc_id].leaks
    ] == [1, None]
    assert by_id("classes")[9].component_id == 8
    assert by_id("mix")[6].source_size == by_id("mix")[6].taken == 120


def test_stages_return_document_columns_and_drop_expected_rows(rows_of):
    def count_dropped_ids(stage):
        return Counter(row[0] for row in EDGE_CASE_ROWS) - Counter(
            row.doc_id for row in rows_of(stage)
        )

    for stage in STAGES:
        added_columns = (
            ["size", "shard", "slot", "epoch", "position"]
            if stage == "sharding"
            else []
        )
        assert rows_of(stage)[0].__fields__ == [
            *corpus_pipeline.DOCUMENT,
            *added_columns,
        ]
    assert count_dropped_ids("quality_classifier").keys() >= {1, 2, 3, None}
    assert count_dropped_ids("near_dedup") == {8: 1, 9: 1}
    assert count_dropped_ids("mixing") == {1: 1, 2: 1, 3: 1, None: 1}
    assert not count_dropped_ids("decontamination") and not count_dropped_ids(
        "sharding"
    )


def test_both_language_models_score_every_edge_case_row(spark, tmp_path):
    make_documents_df(spark, EDGE_CASE_ROWS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = queries.language_model_scores(spark, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(row.score < 0 and row.base_score < 0 for row in rows)
