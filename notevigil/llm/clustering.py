"""Lloyd's k-means in exact integer arithmetic, with the dimensions sharded across tasks.

Vectors are stored in row blocks, each split into column shards. A task processes one shard and
loads only that shard's slice of the centroids, so neither wide vectors nor a large centroid table
have to fit in its memory. `reduceByKey` sums the shards' partial distances per block to find the
nearest centroid; the labels are joined back to the shards, and each updates its own slice. Nothing
is keyed by cluster, so a large cluster does not become a hot key.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, StructType

from notevigil.functions.batches import to_lists, to_matrix
from notevigil.functions.sql import constant, quoted
from notevigil.operators.frames import aggregate_by
from notevigil.session import prepare_session
from notevigil.sources.scratch import stage

# Blocks are sized so that each distance matrix has about this many entries.
DISTANCES_PER_BLOCK = 1 << 17

# Upper limit on k * dimensions, because the centroid slices are collected to the driver.
MAX_COMPONENTS = 1 << 24

# Up to this magnitude, squared distances over MAX_COMPONENTS components fit in 64 bits.
_MAX_SAFE_MAGNITUDE = 1 << 18

_to_python_ints = np.frompyfunc(int, 1, 1)


class ClusteringResult(NamedTuple):
    """The result of `cluster_vectors`."""

    members: DataFrame
    """One row per valid vector: its id, its `cluster` and its squared `distance`."""
    centroids: list[list[int]]
    """The final centroids, ordered by cluster index."""

    def clusters(self) -> DataFrame:
        """Return the member count, `inertia` and `centroid` string of each non-empty `cluster`.

        The inertia is the sum of the squared distances, or null if it overflows a bigint.
        """
        inertia = "if(count(distance) = count(*), try_sum(distance), NULL) AS inertia"
        centroid_strings = constant(
            [",".join(map(str, centroid)) for centroid in self.centroids],
            "array<string>",
        )
        totals_df = aggregate_by(
            self.members, ["cluster"], "count(*) AS n_members", inertia
        )
        return totals_df.withColumn("centroid", centroid_strings[col("cluster")])


def cluster_vectors(
    df: DataFrame,
    k: int,
    dimensions: int,
    iterations: int = 5,
    scale: int = 256,
    seed: int = 0,
    shard_width: int = 16,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> ClusteringResult:
    """Cluster the vectors that have exactly `dimensions` finite components, dropping the rest.

    Each component x is quantised to floor(`scale` * x). Centroids are initialised to the `k`
    vectors with the smallest SHA-256 of "<seed>:<id>". Each iteration assigns every vector to its
    nearest centroid, breaking ties by lowest index, and updates each non-empty cluster's centroid
    to the floor of its mean. A final assignment pass follows. All arithmetic is exact, so the
    result is independent of partitioning and `shard_width`.

    With fewer than `k` vectors there is one centroid per vector; empty input gives empty output.
    Duplicate rows are all counted and returned. Null ids are kept and sort last when seeding
    centroids. A distance that overflows a bigint is null. No other column is read or returned.
    """
    if min(k, dimensions, scale, shard_width) < 1 or k * dimensions > MAX_COMPONENTS:
        raise ValueError(
            f"expected positive settings and at most {MAX_COMPONENTS:,} components"
        )
    sc = prepare_session(df.sparkSession).sparkContext
    is_finite = f"coalesce(abs(double(x) * {scale}) < double('inf'), false)"
    vectors_df = df.selectExpr(
        f"{quoted(id_column)} AS id", f"{quoted(vector_column)} AS vector"
    )
    vectors_df = vectors_df.filter(
        f"size(vector) = {dimensions} AND forall(vector, x -> {is_finite})"
    )
    hash_order = expr(f"sha2('{int(seed)}:' || string(id), 256)").asc_nulls_last()
    seed_rows = vectors_df.orderBy(hash_order, "vector").limit(k).collect()
    if not seed_rows:
        empty_df = vectors_df.selectExpr("id", "0 AS cluster", "0L AS distance").limit(
            0
        )
        return ClusteringResult(empty_df.toDF(id_column, "cluster", "distance"), [])

    shard_boundaries = range(shard_width, dimensions, shard_width)
    blocks_df = _pack_vector_blocks(
        vectors_df, scale, shard_boundaries, max(1, DISTANCES_PER_BLOCK // k)
    )
    shards = [
        blocks_df.select("block", col("tiles")[shard_id]).rdd.map(
            lambda row: (row[0], _load(row[1]))
        )
        for shard_id in range(len(shard_boundaries) + 1)
    ]
    initial_centroids = np.floor(
        scale * np.array([row.vector for row in seed_rows], float)
    )
    slices = np.hsplit(_to_overflow_safe_ints(initial_centroids), shard_boundaries)
    for _ in range(iterations):
        broadcast_slices = [sc.broadcast(part) for part in slices]
        labels = _compute_squared_distances(shards, broadcast_slices).mapValues(
            lambda distances: _downcast_ints(distances.argmin(axis=1))
        )
        updated_slices = _update_centroid_slices(
            shards, broadcast_slices, labels, len(seed_rows)
        )
        slices = [
            part
            for _, part in sorted(updated_slices.collect(), key=operator.itemgetter(0))
        ]
        updated_slices.cleanShuffleDependencies()
    members_df = _build_cluster_assignments(
        blocks_df,
        _compute_squared_distances(shards, [sc.broadcast(part) for part in slices]),
    )
    centroids = np.hstack([part.astype(object) for part in slices]).tolist()
    return ClusteringResult(
        stage(members_df.toDF(id_column, "cluster", "distance")), centroids
    )


def _to_overflow_safe_ints(values: np.ndarray) -> np.ndarray:
    """Cast integral values to int64, or to Python ints if squared distances could overflow."""
    is_safe = (
        -_MAX_SAFE_MAGNITUDE <= values.min() and values.max() <= _MAX_SAFE_MAGNITUDE
    )
    return values.astype(np.int64) if is_safe else _to_python_ints(values)


def _downcast_ints(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest signed integer dtype that fits, if any. Skip object arrays."""
    dtype = np.min_scalar_type(-int(np.abs(values).max()) - 1)
    return values if dtype.hasobject or values.dtype.hasobject else values.astype(dtype)


def _load(tile: bytes) -> np.ndarray:
    return np.load(BytesIO(tile))


def _pack_vector_blocks(
    vectors_df: DataFrame, scale: int, shard_boundaries: range, block_rows: int
) -> DataFrame:
    """Pack vectors into one row per `block`, with `ids` and serialised `tiles`, one per shard."""

    def serialise_tile(tile: np.ndarray) -> bytes:
        np.save(buffer := BytesIO(), _downcast_ints(tile))
        return buffer.getvalue()

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                ids, vectors = batch.slice(start, block_rows).columns
                tiles = [
                    serialise_tile(tile)
                    for tile in np.hsplit(
                        np.floor(scale * to_matrix(vectors)), shard_boundaries
                    )
                ]
                yield pa.record_batch(
                    {"ids": to_lists(ids, [len(ids)]), "tiles": [tiles]}
                )

    schema = StructType().add("ids", ArrayType(vectors_df.schema["id"].dataType))
    packed_df = vectors_df.mapInArrow(
        pack_batches, schema.add("tiles", ArrayType(BinaryType()))
    )
    # The hash is collision-free on a single bigint, and it distributes the blocks evenly.
    return stage(packed_df.withColumn("block", xxhash64(monotonically_increasing_id())))


def _compute_squared_distances(
    shards: list[RDD], broadcast_slices: list[Broadcast]
) -> RDD:
    """Compute each block's (vector, centroid) matrix of squared distances."""

    def compute_partial_distances(shard: RDD, broadcast_slice: Broadcast) -> RDD:
        def compute_tile_distances(tile: np.ndarray) -> np.ndarray:
            points = _to_overflow_safe_ints(tile)
            centroids = _to_overflow_safe_ints(broadcast_slice.value)
            squared_norms = (points * points).sum(axis=1)[:, None] + (
                centroids * centroids
            ).sum(axis=1)
            return _downcast_ints(squared_norms - 2 * points @ centroids.T)

        return shard.mapValues(compute_tile_distances)

    def add_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.add(left, right, dtype=np.result_type(left, right, np.int64))

    partial_distances = shards[0].context.union(
        list(map(compute_partial_distances, shards, broadcast_slices))
    )
    return partial_distances.reduceByKey(add_distances, shards[0].getNumPartitions())


def _update_centroid_slices(
    shards: list[RDD], broadcast_slices: list[Broadcast], labels: RDD, k: int
) -> RDD:
    """Return (shard id, new centroid slice) pairs, aggregating in two stages to limit fan-in."""
    shard_ids = range(len(shards))
    n_partitions = shards[0].getNumPartitions()
    n_salt_buckets = math.isqrt(n_partitions)

    def key_by_shard_and_block(shard_id: int) -> RDD:
        return shards[shard_id].map(lambda pair: ((shard_id, pair[0]), pair[1]))

    def compute_partial_sums(pair: tuple) -> tuple[tuple[int, int], np.ndarray]:
        (shard_id, block_id), (tile, block_labels) = pair
        points = _to_overflow_safe_ints(tile)
        sums = np.zeros((k, 1 + points.shape[1]), points.dtype)
        np.add.at(sums, block_labels, np.insert(points, 0, 1, axis=1))
        return (shard_id, block_id % n_salt_buckets), sums.astype(object)

    def update_slice(pair: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
        shard_id, (counts, sums) = pair[0], np.hsplit(pair[1], [1])
        means = sums // np.maximum(counts, 1)
        return shard_id, _to_overflow_safe_ints(
            np.where(counts > 0, means, broadcast_slices[shard_id].value)
        )

    replicated_labels = labels.flatMap(
        lambda pair: [((shard_id, pair[0]), pair[1]) for shard_id in shard_ids]
    )
    return (
        labels.context.union(list(map(key_by_shard_and_block, shard_ids)))
        .join(replicated_labels, n_partitions)
        .map(compute_partial_sums)
        .reduceByKey(operator.add, len(shard_ids) * n_salt_buckets)
        .map(lambda pair: (pair[0][0], pair[1]))
        .reduceByKey(operator.add, len(shard_ids))
        .map(update_slice)
    )


def _build_cluster_assignments(blocks_df: DataFrame, distances: RDD) -> DataFrame:
    def find_nearest_centroids(pair: tuple[int, np.ndarray]) -> tuple[int, list, list]:
        block_id, block_distances = pair
        min_distances = [
            distance if distance < 1 << 63 else None
            for distance in block_distances.min(axis=1).tolist()
        ]
        return block_id, block_distances.argmin(axis=1).tolist(), min_distances

    schema = "block long, clusters array<int>, distances array<long>"
    nearest_df = blocks_df.sparkSession.createDataFrame(
        distances.map(find_nearest_centroids), schema, verifySchema=False
    )
    joined_df = blocks_df.select("block", "ids").join(nearest_df.hint("merge"), "block")
    return joined_df.selectExpr("inline(arrays_zip(ids, clusters, distances))")
