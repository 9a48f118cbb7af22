"""Test the curriculum's per-source targets, sampled sizes and training positions."""

from __future__ import annotations

import numpy as np
import pytest

from notevigil.llm import queries
from notevigil.llm.curriculum import plan_curriculum, build_training_order
from tests.llm.corpus import make_document, make_documents_df, table

SIZED = "doc_id long, source string, size long"
SCHEDULES = "source string, weights array<double>"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, tmp_path):
    sizes = {"Z": 10, "a": 700, "é": 130, None: 160}
    sources = [source for source, size in sizes.items() for _ in range(size // 5)]
    rows = [
        make_document(i, "v w\tx\ny z", source=source)
        for i, source in enumerate(sources)
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    mixed = queries.source_mix(spark, str(tmp_path)).collect()
    for source, target in {"Z": 20, "a": 900, "é": 260, None: 320}.items():
        source_rows = [row for row in mixed if sources[row.doc_id] == source]
        assert {(row.size, row.source_size, row.target) for row in source_rows} == {
            (5, sizes[source], target)
        }
        assert sum(row.taken for row in source_rows) == target
        assert {row.taken for row in source_rows} <= {5, 10}


def test_training_order_prefixes_match_cumulative_schedules(spark):
    weights = {
        "rising": [0.0, 2.0],
        "falling": [3.0, 0.0, 0.0, 1.0],
        "flat": [1.0],
        "off": [0.0],
    }
    sources = [*weights, "unlisted"]
    docs = table(spark, [(i, sources[i % 5], 1 + i % 7) for i in range(5000)], SIZED)
    schedules = table(spark, list(weights.items()), SCHEDULES)
    order = build_training_order(
        plan_curriculum(docs, schedules, budget_share=0.4)
    ).collect()
    assert [row.position for row in order] == sorted(row.position for row in order)
    assert {row.source for row in order} == {"rising", "falling", "flat"}

    grid = (np.arange(10_000) + 0.5) / 10_000
    curves = {
        name: np.interp(grid, np.linspace(0, 1, len(w)), w)
        for name, w in weights.items()
    }
    words_per_area = (
        0.4 * sum(1 + i % 7 for i in range(5000)) / sum(map(np.sum, curves.values()))
    )
    for name, curve in curves.items():
        for cutoff in (0.1, 0.3, 0.5, 0.8, 1.0):
            n_words = sum(
                row.size
                for row in order
                if row.source == name and row.position <= cutoff
            )
            assert n_words == pytest.approx(
                curve[grid < cutoff].sum() * words_per_area, abs=3.6
            )

    repartitioned_plan = plan_curriculum(
        docs.repartition(7), schedules, budget_share=0.4
    )
    assert build_training_order(repartitioned_plan).collect() == order


@pytest.mark.parametrize(
    "rows", [[("a", [1.0, -1.0])], [("a", [])], [("a", [1.0]), ("a", [2.0])]]
)
def test_rejects_invalid_schedules(spark, rows):
    with pytest.raises(ValueError, match="one schedule"):
        plan_curriculum(
            table(spark, [(1, "a", 5)], SIZED), table(spark, rows, SCHEDULES)
        )
