"""Test adaptive thresholds and compare text metrics with a pure-Python reference.

The low-quality texts are synthetic.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from notevigil.llm import queries
from notevigil.llm.quality_rules import (
    COUNT_COLUMNS,
    FENCE_MULTIPLIER,
    QUALITY_RULES,
    apply_thresholds,
    fit_thresholds,
    judge_quality,
    compute_text_metrics,
)
from notevigil.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document,
    make_documents_df,
    prose,
    words_of,
)


def reference_quality_metrics(text: str | None) -> tuple:
    words = words_of(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(4)
    fragments = ["a", "A", "b", "é😀", "<#>", " ", " ", " ", "\n", "\r\n", "\x0b", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    texts += ["a a a", "a a a a", "a b c a b c d", *(row[1] for row in EDGE_CASE_ROWS)]
    actual = (
        compute_text_metrics(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .select(*COUNT_COLUMNS[:5])
        .collect()
    )
    assert actual == [reference_quality_metrics(text) for text in texts]


def sentences(seed: int) -> str:
    return ". ".join(
        prose(seed * 100 + i, 5 + seed % 9).capitalize() for i in range(12)
    )


def test_thresholds_are_specific_to_language_and_source(spark):
    def make_noisy_text(seed):
        return sentences(seed).replace(" ", "* ")

    rows = [make_document(seed, sentences(seed), source="news") for seed in range(200)]
    rows += [
        make_document(seed, make_noisy_text(seed), source=None)
        for seed in range(200, 240)
    ]
    rows += [
        make_document(300, make_noisy_text(200), source="news"),
        make_document(301, make_noisy_text(200), source="tiny"),
    ]
    rows += [
        make_document(302, sentences(0), None),
        make_document(303, sentences(0).upper(), source="news"),
    ]
    docs = make_documents_df(spark, rows)
    rules = QUALITY_RULES[1:]
    failures_df = (
        judge_quality(docs, rules).filter("NOT kept").select("doc_id", "failed_rules")
    )
    assert dict(failures_df.collect()) == {
        300: ["symbols"],
        301: ["symbols"],
        303: ["shouting"],
    }
    basis_df = fit_thresholds(compute_text_metrics(docs)).select(
        "source", "limits.symbols.basis"
    )
    assert dict(basis_df.collect()) == {
        "news": "group",
        None: "group",
        "tiny": "language",
        "web": "corpus",
    }


def test_value_equal_to_threshold_passes(spark):
    metrics_df = compute_text_metrics(
        make_documents_df(spark, [sentences(1)] * 30 + [sentences(1) + "!"])
    )
    result_df = apply_thresholds(metrics_df, fit_thresholds(metrics_df))
    assert [row.doc_id for row in result_df.filter("NOT kept").collect()] == [30]


def test_thresholds_use_exact_group_quantiles(spark, medium_dir):
    metrics_df = (
        compute_text_metrics(read_table(spark, medium_dir, "documents"))
        .drop("text")
        .cache()
    )
    signal_exprs = (f"double({rule.signal}) AS {rule.name}" for rule in QUALITY_RULES)
    signal_rows = (
        metrics_df.filter("NOT base_failed")
        .selectExpr("lang", "source", *signal_exprs)
        .collect()
    )
    threshold_rows = fit_thresholds(metrics_df, min_docs=2).collect()
    for rule in QUALITY_RULES:
        limits = {row[:2]: row.limits[rule.name] for row in threshold_rows}
        upper_bounds = {
            group: limit.high
            for group, limit in limits.items()
            if limit.basis == "group"
        }
        assert len(set(upper_bounds.values())) > max(5, len(upper_bounds) / 2)
        for group, upper_bound in upper_bounds.items():
            values = [
                row[rule.name]
                for row in signal_rows
                if row[:2] == group and row[rule.name]
            ]
            q_low, q_high = np.quantile(
                values, [rule.tail, 1 - rule.tail], method="inverted_cdf"
            )
            assert upper_bound == pytest.approx(
                q_high + FENCE_MULTIPLIER * (q_high - q_low)
            )


def test_verdicts_match_labels_without_python_udfs(spark, medium_dir, capsys):
    verdicts_df = queries.quality_verdicts(spark, medium_dir)
    verdicts_df.explain()
    assert "Python" not in capsys.readouterr().out
    rows = verdicts_df.join(read_table(spark, medium_dir, "labels"), "doc_id").collect()
    assert not any(row.kept and row.base_failed for row in rows)
    long_docs = [row for row in rows if row.n_words >= 50]
    assert sum(row.kept == row.quality for row in long_docs) >= 0.99 * len(long_docs)
