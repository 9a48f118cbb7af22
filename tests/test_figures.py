"""Tests of safety and evaluation metrics against hand-computed values. All data is synthetic."""

from __future__ import annotations

import math
from datetime import date

import pytest
from notevigil.analytics.safety import compute_disproportionality_signals
from notevigil.queries import safety
from notevigil.sources.schemas import SCHEMAS
from tests import clinic
from tests.clinic import make_note

NOTES = [
    make_note(1, "Zorvex daily.", patient=1, day=1),
    make_note(2, "Zorvex caused rash. Zorvex caused rash.", patient=1, day=8),
    make_note(3, "Zorvex and melbin caused rash.", patient=2, day=3),
    make_note(4, "No zorvex caused rash.", patient=2, day=9),
    make_note(5, "Melbin caused dry mouth.", patient=None, day=5),
]
MARCH = {day: date(2024, 3, day) for day in range(1, 10)}

EXPECTED = {
    safety.drug_event_counts: [
        ("D1", "E1", 3, 2, 2, MARCH[3], MARCH[8]),
        ("D2", "E1", 1, 1, 1, MARCH[3], MARCH[3]),
        ("D2", "E2", 1, 1, 0, MARCH[5], MARCH[5]),
    ],
    safety.top_partners: [
        ("ADE", "E1", 1, "D1", 2, 2 / 3),
        ("ADE", "E1", 2, "D2", 1, 1 / 3),
        ("ADE", "E2", 1, "D2", 1, 1),
        ("Drug_BrandName", "D1", 1, "E1", 2, 1),
        ("Drug_BrandName", "D2", 1, "E1", 1, 0.5),
        ("Drug_BrandName", "D2", 2, "E2", 1, 0.5),
    ],
    safety.event_onset_times: [("D1", "E1", 2, 1, 3.5, 7), ("D2", "E1", 1, 1, 0, 0)],
    safety.drug_combination_events: [("D1", "D2", "E1", 1, 1, 1)],
    safety.conflicting_relations: [(2, "D1", "E1", 1, 1, "not_related", 4)],
    safety.site_reporting_rates: [("north", 5, 3, 0.6, 3, 1)],
}


@pytest.fixture(scope="module")
def figures(spark, side_by_side, tmp_path_factory):
    data_dir = clinic.write_folder(tmp_path_factory.mktemp("ward"), notes=NOTES)
    return side_by_side(
        lambda query: sorted(query(spark, data_dir).collect()), EXPECTED
    )


@pytest.mark.parametrize("query", EXPECTED)
def test_safety_metrics_match_expected_values(figures, query):
    assert figures[query].result() == EXPECTED[query]


def test_reporting_odds_ratio_from_contingency_table(spark):
    code_pairs = (
        [("D1", "E1")] * 20
        + [("D1", "E2")] * 5
        + [("D2", "E1")] * 4
        + [("D2", "E2")] * 10
    )
    pairs_df = spark.createDataFrame(
        [(doc_id, *pair) for doc_id, pair in enumerate(code_pairs)] * 2,
        "doc_id long, drug_code string, event_code string",
    )
    rows = sorted(compute_disproportionality_signals(pairs_df).collect())
    assert rows[0] == (
        "D1",
        "E1",
        20,
        5,
        4,
        10,
        10,
        pytest.approx(10 / math.exp(1.96 * 0.6**0.5)),
        True,
    )
    assert [row.signal for row in rows] == [True, False, False, True]


def make_labelled_data(spark, texts: list[str], pairs: list[tuple]):
    """Build DataFrames of space-tokenized sentences and (sentence, drug, event, related) pairs."""

    def tokenize(text):
        begin = 0
        for word in text.split(" "):
            yield word, begin, begin + len(word) - 1, None, None, None, None
            begin += len(word) + 1

    sentences = [
        (i, "test", text, list(tokenize(text))) for i, text in enumerate(texts)
    ]
    pairs = [
        (i, sent_id, d, d, e, e, related)
        for i, (sent_id, d, e, related) in enumerate(pairs)
    ]
    return (
        spark.createDataFrame(sentences, SCHEMAS["labelled_sentences"]),
        spark.createDataFrame(pairs, SCHEMAS["labelled_pairs"]),
    )
