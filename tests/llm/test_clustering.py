"""Test sharded k-means against a pure-Python integer implementation of Lloyd's algorithm."""

from __future__ import annotations

import math
import random
from collections import Counter
from hashlib import sha256

import pytest

from notevigil.llm import queries
from notevigil.llm.clustering import cluster_vectors
from notevigil.llm.tables import read_table
from tests.llm.corpus import table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reference_kmeans(
    rows: list[tuple], k: int, iterations: int, seed: int = 0
) -> tuple[list, list]:
    points = [(key, [math.floor(256 * x) for x in vector]) for key, vector in rows]
    shuffled = sorted(
        points, key=lambda row: (row[0] is None, digest(f"{seed}:{row[0]}"), row[1])
    )
    centroids = [point for _, point in shuffled[:k]]

    def find_nearest_centroid(point):
        distances = [
            sum((x - y) ** 2 for x, y in zip(point, centroid)) for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(iterations):
        labels = [find_nearest_centroid(point)[0] for _, point in points]
        for cluster in set(labels):
            members = [
                point for (_, point), label in zip(points, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return [(key, *find_nearest_centroid(point)) for key, point in points], centroids


def test_embedding_clusters_match_reference_kmeans(spark, small_dir):
    members, centroids = reference_kmeans(
        read_table(spark, small_dir, "embeddings").collect(), 40, 5, seed=2
    )
    inertias = Counter()
    for _, cluster, distance in members:
        inertias[cluster] += distance
    digests = [digest(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertias[row[1]], inertias.total(), digests[row[1]]) for row in members
    ]
    assert sorted(queries.embedding_clusters(spark, small_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(("shard_width", "n_partitions"), [(2, 5), (5, 1)])
def test_handles_ties_duplicates_and_invalid_vectors(spark, shard_width, n_partitions):
    rng = random.Random(12)
    rows = [(key, [rng.randint(-2, 2) / 256 for _ in range(5)]) for key in range(80)]
    rows += (
        [(key, [0.5] * 5) for key in range(100, 160)] + rows[:7] + [(None, [-1.0] * 5)]
    )
    invalid = [
        None,
        [],
        [0.0] * 4,
        *([value] + [0.0] * 4 for value in (None, math.nan, -math.inf)),
    ]
    df = table(spark, rows + list(enumerate(invalid, 200)), VECTOR_SCHEMA).repartition(
        n_partitions
    )
    result = cluster_vectors(
        with_conflicting_columns(df), 9, 5, 2, shard_width=shard_width
    )
    members, centroids = reference_kmeans(rows, 9, 2)
    assert (Counter(result.members.collect()), result.centroids) == (
        Counter(members),
        centroids,
    )
    assert result.clusters().count() < 9


def test_assignments_are_correct_with_many_blocks_per_task(spark, monkeypatch):
    monkeypatch.setattr("notevigil.llm.clustering.DISTANCES_PER_BLOCK", 6)
    rows = [(key, [math.sin(key), key / 100]) for key in range(700)]
    result = cluster_vectors(table(spark, rows, VECTOR_SCHEMA), 3, 2, 2, shard_width=1)
    assert (sorted(result.members.collect()), result.centroids) == reference_kmeans(
        rows, 3, 2
    )


def test_large_components_do_not_lose_precision(spark):
    values = [0.0, 1.0, 3e6, 3e6 + 1, -1e30, 2e30, 3e30]
    rows = [(key, [value, 1.0]) for key, value in enumerate(values)]
    result = cluster_vectors(table(spark, rows, VECTOR_SCHEMA), 3, 2, 1, shard_width=1)
    members, centroids = reference_kmeans(rows, 3, 1)
    expected = [
        (key, cluster, dist if dist < 2**63 else None) for key, cluster, dist in members
    ]
    assert (sorted(result.members.collect()), result.centroids) == (expected, centroids)
    assert None in [row.inertia for row in result.clusters().collect()]


def test_distance_is_null_when_sum_of_partial_distances_overflows(spark):
    rows = [(0, [0.0, 0.0]), (1, [1e7, 1e7])]
    result = cluster_vectors(
        table(spark, rows, VECTOR_SCHEMA), 1, 2, iterations=0, shard_width=1
    )
    assert {row.distance for row in result.members.collect()} == {0, None}


@pytest.mark.parametrize("rows", [[], [(1, [0.5]), (2, [2.0])]])
def test_fewer_vectors_than_clusters(spark, rows):
    result = cluster_vectors(
        table(spark, rows, VECTOR_SCHEMA), k=4, dimensions=1, iterations=1
    )
    assert (sorted(result.members.collect()), result.centroids) == reference_kmeans(
        rows, 4, 1
    )
    assert [dtype for _, dtype in result.members.dtypes] == ["bigint", "int", "bigint"]
    assert result.clusters().count() == len(rows)
