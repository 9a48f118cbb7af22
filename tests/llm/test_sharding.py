"""Test the balance, locality and numbering of k-d tree shards."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from datetime import date, timedelta
from itertools import accumulate

import pytest

from notevigil.llm import queries
from notevigil.llm.sharding import assign_shards, write_shards
from notevigil.llm.tables import read_table
from tests.llm.corpus import make_document, make_documents_df, table


def group_by_shard(rows) -> list[list]:
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        shards[row.shard].append(row)
    assert list(shards) == list(range(len(shards)))
    assert all(
        [row.slot for row in shard] == list(range(len(shard)))
        for shard in shards.values()
    )
    return list(shards.values())


def test_query_assigns_all_documents_to_sixteen_balanced_shards(spark, medium_dir):
    rows = queries.shard_assignment(spark, medium_dir).collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, medium_dir, "documents").collect()
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    assert sorted(row[:3] for row in rows) == expected
    sizes = [sum(row.size for row in shard) for shard in group_by_shard(rows)]
    assert sizes == pytest.approx(
        [sum(sizes) / 16] * 16, abs=max(row.size for row in rows)
    )


def test_splits_at_weighted_median_of_widest_dimension(spark):
    rng = random.Random(3)
    xs = rng.sample(range(1000), 200)
    days = rng.sample(range(1000), 200)
    points = [(i, rng.randint(1, 99), xs[i], days[i]) for i in range(200)]

    def split_into_leaves(node_points, depth):
        if not depth:
            return [sorted(point[0] for point in node_points)]
        widths = [
            (max(p[axis] for p in node_points) - min(p[axis] for p in node_points))
            / (max(values) - min(values))
            for axis, values in ((2, xs), (3, days))
        ]
        node_points = sorted(
            node_points, key=lambda point: point[2 + widths.index(max(widths))]
        )
        totals = [0, *accumulate(point[1] for point in node_points)]
        split_index = min(
            range(len(totals)), key=lambda i: (abs(totals[i] - totals[-1] // 2), -i)
        )
        return split_into_leaves(
            node_points[:split_index], depth - 1
        ) + split_into_leaves(node_points[split_index:], depth - 1)

    rows = [
        (doc_id, "t" * (size - 1), x, date(2020, 1, 1) + timedelta(day))
        for doc_id, size, x, day in points
    ]
    docs = table(spark, rows, "doc_id long, text string, x int, day date")
    shards = group_by_shard(assign_shards(docs, ["x", "day"], n_shards=4).collect())
    assert [
        sorted(row.doc_id for row in shard) for shard in shards
    ] == split_into_leaves(points, 2)


def test_duplicates_in_skewed_source_are_split_to_target_size_and_saved_in_order(
    spark, tmp_path
):
    docs = make_documents_df(
        spark,
        [make_document(i, "x" * 9, source="hot" if i else None) for i in range(300)],
    )
    saved_df = write_shards(
        assign_shards(docs, target_bytes=1000), f"{tmp_path}/shards"
    )
    assert [len(shard) for shard in group_by_shard(saved_df.collect())] == [
        100,
        100,
        100,
    ]
    repartitioned_df = assign_shards(docs.repartition(5), target_bytes=1000)
    assert sorted(repartitioned_df.collect()) == sorted(saved_df.collect())


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least 1"):
        assign_shards(make_documents_df(spark, []), n_shards=0)
