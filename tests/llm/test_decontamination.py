"""Test q-gram search against brute-force edit distance. Texts and corruptions are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from notevigil.llm import decontamination, queries
from notevigil.llm.decontamination import MatchRule, PassageIndex, find_leaks
from notevigil.llm.tables import read_table
from tests.llm.corpus import make_documents_df, prose, table

ITEM_SCHEMA = "item_id long, text string"


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the edit distance to the closest substring of text, using Sellers' algorithm."""
    chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in passage:
        row = np.r_[
            row[0] + 1, np.minimum(row[:-1] + (chars != character), row[1:] + 1)
        ]
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def corrupt(text: str, n_edits: int, rng: random.Random) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "a", "c" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("hits_at_once", [50, 1 << 20])
def test_search_returns_exactly_the_matches_within_max_edit_distance(
    monkeypatch, hits_at_once
):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(1)
    rule = MatchRule(passage_chars=40, error_rate=0.1, q=5)

    def make_noise(length):
        return "".join(rng.choices("abc", k=length))

    items = [make_noise(rng.randint(10, 40)) for _ in range(8)] + ["ab" * 15]
    texts = [
        make_noise(rng.choice([0, 60]))
        + corrupt(item, rng.randint(0, 7), rng)
        + make_noise(n % 2 * 9)
        for n, item in enumerate(items * 25)
    ]
    index = PassageIndex(pa.table({"item_id": range(len(items)), "text": items}), rule)
    n_matches = 0
    for text, leaks in zip(texts, index.search(pa.array(texts)).to_pylist()):
        edits = {
            item_id: substring_edit_distance(item, text)
            for item_id, item in enumerate(items)
        }
        expected = {
            item_id: n for item_id, n in edits.items() if n <= len(items[item_id]) // 10
        }
        leaks.sort(key=lambda leak: -leak["edits"])
        assert {leak["item_id"]: leak["edits"] for leak in leaks} == expected
        n_matches += len(expected)
    assert 50 < n_matches < len(texts)


@pytest.mark.parametrize("block_chars", [300, 1_000_000])
def test_locates_reformatted_edited_and_partial_copies(spark, block_chars):
    item = prose(1, 40)
    other_item = prose(2, 40)
    prefix = "😀 " + prose(3) + ".\n"
    reformatted = item.replace("ka", "KA").replace(" ", ",\n ")
    texts = [
        prefix + item + " " + prose(4),
        prefix + reformatted,
        corrupt(item, 8, random.Random(0)),
        prose(5) + " " + other_item[60:190],
        prose(6) + " " + item[:45],
        item[45:90] + " " + prose(7),
    ]
    benchmark = table(
        spark, [(10, item), (20, other_item), (30, prose(7)[:20])], ITEM_SCHEMA
    )
    rows = sorted(
        find_leaks(
            make_documents_df(spark, texts), benchmark, block_chars=block_chars
        ).collect()
    )
    assert [[leak.item_id for leak in row.leaks] for row in rows] == [
        [10],
        [10],
        [10],
        [20],
        [],
        [30],
    ]
    assert rows[0].leaks == [(10, len(prefix), len(prefix + item) - 1, 0)]
    assert rows[1].leaks == [(10, len(prefix), len(prefix + reformatted) - 1, 0)]


def test_long_item_matches_when_any_passage_is_within_max_edit_distance():
    rng = random.Random(2)
    rule = MatchRule(passage_chars=40, error_rate=0.1, q=5)
    items = ["".join(rng.choices("abcd", k=length)) for length in (41, 100, 133)]
    texts = [
        corrupt(item[rng.randrange(len(item) - 40) :][:55], rng.randint(0, 14), rng)
        for item in items * 30
    ]
    index = PassageIndex(pa.table({"item_id": range(len(items)), "text": items}), rule)
    passages = [
        (item_id, item[start : start + 40])
        for item_id, item in enumerate(items)
        for start in [*range(0, len(item) - 40, 20), len(item) - 40]
    ]
    expected = [
        {
            item_id
            for item_id, passage in passages
            if substring_edit_distance(passage, text) <= 4
        }
        for text in texts
    ]
    results = index.search(pa.array(texts)).to_pylist()
    assert [{leak["item_id"] for leak in leaks} for leaks in results] == expected
    assert 20 < expected.count(set()) < 70


def test_matches_items_of_any_length_but_not_inside_other_words():
    items = ["Who wrote The Master and Margarita?", "Is Pluto a planet?!", "2 + 2?"]
    items += ["x", "谁写的", "?"]
    cases = {
        "so who wrote the master an margarita then": [0],
        "is pluto a planet": [1],
        "Is Pluto a planetoid? 12 + 2 or 2 + 20, extra.": [],
        "X: (2+2)": [2, 3],
        "请问这是谁写的书": [4],
        "?": [],
    }
    index = PassageIndex(
        pa.table({"item_id": range(len(items)), "text": items}), MatchRule()
    )
    results = index.search(pa.array(list(cases))).to_pylist()
    assert [[leak["item_id"] for leak in leaks] for leaks in results] == list(
        cases.values()
    )
    spans = [(leak["begin"], leak["end"]) for leak in results[3] + results[4]]
    assert spans == [(4, 6), (0, 0), (4, 6)]


@pytest.mark.parametrize("items", [[], [""], ["so"]])
def test_search_handles_index_with_no_passages(items):
    benchmark = pa.table(
        [pa.array(range(len(items)), "int64"), items], ["item_id", "text"]
    )
    results = PassageIndex(benchmark, MatchRule()).search(
        pa.array(["", "so", prose(1)])
    )
    assert list(map(len, results.to_pylist())) == [0, items.count("so"), 0]


def test_text_is_not_staged_between_benchmark_blocks(spark, monkeypatch):
    staged_cols = set()
    original_stage = decontamination.stage
    monkeypatch.setattr(
        decontamination,
        "stage",
        lambda df: staged_cols.update(df.columns) or original_stage(df),
    )
    benchmark = table(
        spark, [(seed, prose(seed, 20)) for seed in range(3)], ITEM_SCHEMA
    )
    docs = make_documents_df(
        spark, [None, prose(9), *[f"{prose(0)} {prose(1)} {prose(2)}"] * 2]
    )
    rows = sorted(find_leaks(docs, benchmark, block_chars=150).collect())
    assert [len(row.leaks) for row in rows] == [0, 0, 3, 3]
    assert staged_cols == {"digest", "leaks"}


def test_rejects_error_rate_too_high_for_qgram_lemma():
    with pytest.raises(ValueError, match="every q-gram"):
        MatchRule(error_rate=0.2)


def test_flags_documents_containing_benchmark_items(spark, medium_dir):
    def read_normalized(table_name):
        rows = read_table(spark, medium_dir, table_name).collect()
        return {row[0]: re.sub(r"\W+", " ", row.text.upper()).strip() for row in rows}

    items = read_normalized("benchmark").values()
    expected = {
        key: any(item in text for item in items)
        for key, text in read_normalized("documents").items()
    }
    assert (
        dict(queries.benchmark_leaks(spark, medium_dir).drop("leaks").collect())
        == expected
    )
    assert any(expected.values())
