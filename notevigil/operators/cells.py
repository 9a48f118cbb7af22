"""Partition vectors into cells around k-means centroids, and prune cells for a query."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from notevigil.functions.batches import from_matrix, to_matrix
from notevigil.operators.frames import aggregate_by

# Number of distances a task holds in memory at a time.
DISTANCES_PER_BATCH = 1 << 21

LLOYD_ITERATIONS = 4


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between rows, subject to matmul rounding error."""
    distances = left @ (-2 * right.T)
    distances += (left * left).sum(1)[:, None]
    distances += (right * right).sum(1)
    return np.maximum(distances, 0, out=distances)


def _batch_slices(vectors: np.ndarray, n_centroids: int) -> Iterator[slice]:
    batch_size = max(1, DISTANCES_PER_BATCH // n_centroids)
    return (
        slice(start, start + batch_size) for start in range(0, len(vectors), batch_size)
    )


@dataclass(frozen=True)
class Centroids:
    """Fine-grained clusters, each with a centroid, a radius and an assigned cell.

    Small clusters make pruning effective; large cells limit how often a query is replicated when
    nothing can be pruned.
    """

    points: np.ndarray
    radii: np.ndarray
    cell_of: np.ndarray

    @classmethod
    def single(cls, dimensions: int, cell: int) -> Centroids:
        """Create a single cell that contains all vectors."""
        return cls(
            np.zeros((1, dimensions)), np.array([np.inf]), np.array([cell], np.int32)
        )

    def visits(
        self, vectors: np.ndarray, search_radii: np.ndarray, probes: int
    ) -> np.ndarray:
        """Return (vector index, cell) pairs for the `probes` nearest clusters and any others in range.

        A cluster is out of range if its bounding ball is beyond the search radius, or if the
        hyperplane bisecting its centroid and the vector's nearest centroid is, since all of the
        cluster's points lie beyond that hyperplane.
        """
        packed_pairs = []
        for chunk in _batch_slices(vectors, len(self.points)):
            distances = squared_distances(vectors[chunk], self.points)
            nearest = distances.argmin(1)
            probe_mask = np.zeros(distances.shape, bool)
            probe_indices = (
                nearest[:, None] if probes == 1 else np.argsort(distances)[:, :probes]
            )
            np.put_along_axis(probe_mask, probe_indices, True, axis=1)
            if not np.isnan(search_radii[chunk]).all():
                scale = np.sqrt((vectors[chunk] ** 2).sum(1) + distances.max(1))
                tolerance = 1e-6 * (1 + scale)[:, None]
                max_distance = search_radii[chunk, None] + tolerance
                centroid_distances = (
                    np.sqrt(squared_distances(self.points[nearest], self.points))
                    + tolerance
                )
                plane_in_range = (
                    distances - distances.min(1, keepdims=True)
                    <= 2 * centroid_distances * max_distance
                )
                probe_mask |= plane_in_range & (
                    np.sqrt(distances) <= self.radii + max_distance
                )
            row, cluster = np.nonzero(probe_mask)
            packed_pairs.append(
                np.unique((row + chunk.start) << 32 | self.cell_of[cluster])
            )
        return np.column_stack(np.divmod(np.concatenate(packed_pairs), 1 << 32))


def fit_centroids(
    entries: DataFrame, n_rows: int, cell_rows: int, first_cell: int
) -> Centroids:
    """Fit sqrt(`n_rows`) centroids by running Lloyd's algorithm over all `n_rows` entries.

    Only the centroids are collected and broadcast: 32,000 for a billion entries. Cells of up to
    `cell_rows` entries are numbered from `first_cell`; with `cell_rows=0`, every cluster is a cell.
    """
    vectors = entries.select("vector")
    seeds = entries.selectExpr("xxhash64(*) AS draw", "vector").orderBy("draw")
    centroids = to_matrix(seeds.limit(math.isqrt(n_rows)).toArrow()["vector"])
    for _ in range(LLOYD_ITERATIONS):
        centroids = to_matrix(_summarise_clusters(vectors, centroids)["mean"])
    clusters = _summarise_clusters(vectors, centroids)
    sizes, radii = np.zeros((2, len(centroids)))
    sizes[clusters["cluster"]], radii[clusters["cluster"]] = (
        clusters["size"],
        clusters["radius"],
    )

    def split_into_cells(members: np.ndarray) -> list[np.ndarray]:
        if len(members) == 1 or sizes[members].sum() <= cell_rows:
            return [members]
        coords = centroids[members]
        left, right = np.array_split(
            members[np.argsort(coords[:, coords.var(0).argmax()])], 2
        )
        return split_into_cells(left) + split_into_cells(right)

    cell_ids = np.zeros(len(centroids), np.int32)
    for cell, members in enumerate(
        split_into_cells(np.arange(len(centroids))), first_cell
    ):
        cell_ids[members] = cell
    return Centroids(centroids, radii, cell_ids)


def _summarise_clusters(vectors: DataFrame, centroids: np.ndarray) -> pa.Table:
    """Compute the `size`, `mean` and `radius` of the vectors nearest to each centroid.

    A vector equidistant from two centroids within rounding error counts towards both radii.
    """
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        centres = broadcast_centroids.value
        sums, (sizes, radii) = np.zeros_like(centres), np.zeros((2, len(centres)))
        for matrix in (to_matrix(batch["vector"]) for batch in batches):
            for chunk in _batch_slices(matrix, len(centres)):
                distances = squared_distances(matrix[chunk], centres)
                np.add.at(sums, distances.argmin(1), matrix[chunk])
                sizes += np.bincount(distances.argmin(1), minlength=len(centres))
                tolerance = 1e-12 * (1 + (matrix[chunk] ** 2).sum(1) + distances.max(1))
                is_nearest = distances <= (distances.min(1) + tolerance)[:, None]
                radii = np.maximum(radii, np.sqrt((distances * is_nearest).max(0)))
        active_ids = np.flatnonzero(sizes + radii)
        columns = [
            active_ids,
            sizes[active_ids],
            radii[active_ids],
            from_matrix(sums[active_ids]),
        ]
        yield pa.record_batch(columns, ["cluster", "size", "radius", "sums"])

    mean_exprs = ", ".join(
        f"round(sum(sums[{i}]) / greatest(sum(size), 1), 9)"
        for i in range(centroids.shape[1])
    )
    partial_stats = vectors.mapInArrow(
        summarise_partition,
        "cluster long, size double, radius double, sums array<double>",
    )
    agg_exprs = (
        "sum(size) AS size",
        "max(radius) AS radius",
        f"array({mean_exprs}) AS mean",
    )
    return (
        aggregate_by(partial_stats, ["cluster"], *agg_exprs)
        .toArrow()
        .sort_by("cluster")
    )
