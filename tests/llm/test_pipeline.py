"""End-to-end tests that check the output of each corpus pipeline stage."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

import corpus_pipeline
from notevigil.llm import curriculum, queries
from notevigil.llm.tables import read_table, write_table
from tests.llm.corpus import make_document, make_documents_df, prose
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_sharding import group_by_shard


def test_each_stage_processes_full_output_of_previous_stage(
    spark, medium_dir, tmp_path
):
    sharded = corpus_pipeline.run(spark, medium_dir, str(tmp_path)).collect()
    filtered, deduplicated, decontaminated, mixed = (
        sorted(spark.read.parquet(f"{tmp_path}/{name}").collect())
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    retained_ids = {row.doc_id for row in filtered}
    labels = read_table(spark, medium_dir, "labels").collect()
    assert sum(
        (row.doc_id in retained_ids) == row.quality for row in labels
    ) >= 0.99 * len(labels)

    cluster_assignments = brute_force_clusters([row.text for row in filtered], 5)
    assert (
        deduplicated
        == [
            row
            for row, assignment in zip(filtered, cluster_assignments)
            if assignment[-1]
        ]
        != filtered
    )

    benchmark_items = [
        row.text for row in read_table(spark, medium_dir, "benchmark").collect()
    ]
    assert (
        decontaminated
        == [
            row
            for row in deduplicated
            if not any(item in row.text for item in benchmark_items)
        ]
        != deduplicated
    )

    assert set(mixed) <= set(decontaminated) and set(Counter(mixed).values()) == {1, 2}
    n_words_before, n_words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (decontaminated, mixed)
    )
    assert 1.45 < n_words_after / n_words_before < 1.55

    assert sorted(row[:5] for row in sharded) == mixed
    assert {row.shard for row in sharded} == set(range(16))


def test_saved_shards_follow_curriculum_in_slot_order(spark, tmp_path):
    rows = [
        make_document(i, prose(i, 10 + i % 7), source="abc"[i % 3])
        for i in range(3_000)
    ]
    docs = saved_df = make_documents_df(spark, rows)
    for name, run_stage in corpus_pipeline.STAGES[-2:]:
        saved_df = write_table(run_stage(spark, saved_df, ""), f"{tmp_path}/{name}")
    shards = group_by_shard(saved_df.collect())
    plan = curriculum.build_training_order(
        queries.plan_mix(curriculum.with_sizes(docs))
    ).collect()
    actual = {
        (row.doc_id, row.epoch): row.position for shard in shards for row in shard
    }
    assert actual == pytest.approx(
        {(row.doc_id, row.epoch): row.position for row in plan}, abs=1e-3
    )

    word_counts = np.zeros((2, 3))
    for shard in shards:
        assert all(
            previous.position <= current.position
            for previous, current in pairwise(shard)
        )
        assert all(
            previous.doc_id != current.doc_id for previous, current in pairwise(shard)
        )
        for row in shard:
            word_counts[2 * row.slot // len(shard), "abc".index(row.source)] += len(
                row.text.split()
            )
    first_half_shares = [
        (start + middle) / (4 * middle) for start, middle, _ in queries.SCHEDULES
    ]
    assert word_counts[0] / word_counts.sum(axis=0) == pytest.approx(
        first_half_shares, abs=0.02
    )
