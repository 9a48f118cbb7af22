"""Test longest common extensions and periodic runs against brute force, using synthetic texts."""

from __future__ import annotations

import random
from fractions import Fraction
from hashlib import sha256
from itertools import permutations
from os.path import commonprefix

import numpy as np
import pytest

from notevigil.llm import periodic_runs, queries
from notevigil.llm.extensions import COVER, MODULUS, LongestCommonExtensionIndex
from notevigil.llm.periodic_runs import RunRule, find_runs, find_maximal_runs
from tests.llm.corpus import make_documents_df, prose, words_of


def brute_force_runs(
    words: list, rule: RunRule = RunRule()
) -> list[tuple[int, int, int]]:
    ids = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(np.r_[False, ids[period:] == ids[:-period], False])
        )
        for start, stop in boundaries.reshape(-1, 2).tolist():
            if stop + period - start >= max(rule.min_words, rule.min_repeats * period):
                period_by_span.setdefault((start, stop + period - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def reference_run_summary(text: str | None) -> tuple:
    words = words_of(text, lower=False)
    runs = brute_force_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed = " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        len(runs),
        *top_run_stats,
        *(sha256(value.encode()).hexdigest() for value in (serialized_runs, collapsed)),
    )


def fibonacci_word(length: int) -> list[int]:
    previous, word = [1], [1, 2]
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


def make_nested_repeats(rng: random.Random, depth: int = 3) -> list[str]:
    if not depth:
        return rng.choices(["a", "A", "é😀", "b c"], k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in make_nested_repeats(rng, depth - 1)
    ]
    return (unit * 6)[: rng.randint(len(unit), 6 * len(unit))]


def test_difference_cover_generates_all_residues():
    assert {(a - b) % MODULUS for a in COVER for b in COVER} == set(range(MODULUS))


@pytest.mark.parametrize(
    "symbols",
    [[1, 1], [256] * 155, fibonacci_word(200), [1, 2, 3] * 40 + [4] + [1, 2, 3] * 30],
)
def test_longest_common_extension_matches_brute_force_for_all_pairs(symbols):
    pairs = list(permutations(range(len(symbols)), 2))
    actual = LongestCommonExtensionIndex(np.array(symbols)).lengths(*np.array(pairs).T)
    assert actual.tolist() == [
        len(commonprefix([symbols[a:], symbols[b:]])) for a, b in pairs
    ]


@pytest.mark.parametrize("rule", [RunRule(), RunRule(2, 2), RunRule(7, 4)])
def test_fibonacci_word_runs_match_brute_force(monkeypatch, rule):
    monkeypatch.setattr(periodic_runs, "PROBES_AT_ONCE", 100)
    word = fibonacci_word(900) + [3] * 30
    actual = find_maximal_runs(
        np.array([9, *word]), np.array([1]), np.array([len(word)]), rule
    )
    runs = [(start - 1, *rest) for start, *rest in actual.T.tolist()]
    assert runs == brute_force_runs(word, rule) != []


def test_summaries_match_brute_force_and_runs_do_not_cross_documents(spark):
    rng = random.Random(11)
    texts = [
        "".join(
            word + rng.choice([" ", "\r\n", "\x0b "])
            for word in make_nested_repeats(rng)
        )
        for _ in range(300)
    ]
    tied_runs_text = "x " * 24 + "y z " * 24
    texts += [
        None,
        "",
        " ",
        "a " * 23,
        "a " * 23,
        " a" * 24,
        tied_runs_text,
        f"{prose(1, 9)} " * 3,
    ]
    actual = queries.summarise_runs(make_documents_df(spark, texts)).collect()
    assert sorted(actual) == [
        (doc_id, *reference_run_summary(text)) for doc_id, text in enumerate(texts)
    ]


def test_very_long_runs_collapse_to_one_period(spark):
    passage = prose(3, 50_000)
    texts = ["go " * 300_000, f"first {passage} {passage} {passage} last"]
    actual = sorted(find_runs(make_documents_df(spark, texts)).collect())
    assert [row.runs for row in actual] == [[(0, 300_000, 1)], [(1, 150_000, 50_000)]]
    assert [row.collapsed for row in actual] == ["go", f"first {passage} last"]


def test_run_rule_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="at least twice"):
        RunRule(min_repeats=1)
