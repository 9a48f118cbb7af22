"""Nearest-neighbour joins by Euclidean distance.

Entries and queries both have `space` and `vector` columns and only match within the same space.
An entry's remaining columns form its ID and break ties in column order. A query's remaining
columns form its ID and must not share names with the entry's. Distances are squared and rounded to
nine decimals before comparison.

An index that passes a size check is broadcast. A larger one is partitioned into cells around
k-means centroids, and each query probes only the cells that could contain a match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.types import StructType

from notevigil.functions.batches import from_matrix, rank_within, to_lists, to_matrix
from notevigil.functions.sql import quoted
from notevigil.operators.cells import DISTANCES_PER_BATCH, Centroids, fit_centroids
from notevigil.operators.frames import collect_bounded, aggregate_by
from notevigil.operators.joins import LookupTable, get_broadcast_limit
from notevigil.operators.notes import build_range_predicate
from notevigil.operators.tiles import compare_in_tiles
from notevigil.sources.scratch import stage

# Maximum number of entries in a broadcast index.
BROADCAST_ENTRIES = 32_768

# Rows on each side of a tile.
TILE_ROWS = 16_384
STRETCHES_PER_NEIGHBOUR = 8

# An index with more spaces than this is rejected.
MAX_SPACES = 1_024

CLUSTER_SCHEMA = (
    "space string, cluster long, cell int, radius double, vector array<double>"
)


@dataclass(frozen=True)
class SearchCriteria:
    """Criteria for selecting the neighbours of each query."""

    k: int | None = 1
    """Maximum number of neighbours to return, or None for all within the radius."""
    squared_radius: float = math.inf
    distinct_first: bool = False
    """Whether to deduplicate entries by their first ID column, keeping the nearest."""


def _id_columns(columns: list[str]) -> list[str]:
    return [name for name in columns if name not in ("space", "vector")]


class EntryBlock:
    """An in-memory block of entries from one space, searched within a task."""

    def __init__(self, entries: pa.Table):
        id_columns = _id_columns(entries.column_names)
        sorted_entries = entries.sort_by([(name, "ascending") for name in id_columns])
        self.ids = sorted_entries.select(id_columns)
        self.vectors = to_matrix(sorted_entries["vector"])
        self.norms = (self.vectors * self.vectors).sum(1)
        self.groups = np.asarray(
            self.ids[0].combine_chunks().dictionary_encode().indices
        )
        self.group_starts = np.unique(self.groups, return_index=True)[1]

    def search(self, queries: pa.Table, criteria: SearchCriteria) -> Iterator[pa.Table]:
        """Yield batches of matches with query and entry IDs, `squared_distance` and `rank`."""
        batch_size = max(1, DISTANCES_PER_BATCH // len(self.vectors))
        for start in range(0, len(queries), batch_size):
            batch = queries.slice(start, batch_size)
            query_idx, entry_idx, distances = self._best(
                to_matrix(batch["vector"]), criteria
            )
            matches = batch.drop_columns("vector").take(query_idx)
            for name in self.ids.column_names:
                matches = matches.append_column(name, self.ids[name].take(entry_idx))
            matches = matches.append_column("squared_distance", pa.array(distances))
            yield matches.append_column(
                "rank", pa.array(rank_within(query_idx) + 1, pa.int32())
            )

    def _shortlist(
        self, queries: np.ndarray, criteria: SearchCriteria
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate (query, entry) pairs by matrix product, allowing for rounding error."""
        query_norms = (queries * queries).sum(1)
        partial_distances = (-2 * queries) @ self.vectors.T
        partial_distances += self.norms
        cutoff = criteria.squared_radius - query_norms
        if criteria.k is not None and len(self.group_starts) >= criteria.k:
            # The minima of k disjoint segments are distinct matches and bound the k-th distance.
            stride = max(
                1, len(self.group_starts) // (STRETCHES_PER_NEIGHBOUR * criteria.k)
            )
            segment_minima = np.minimum.reduceat(
                partial_distances, self.group_starts[::stride], axis=1
            )
            cutoff = np.minimum(cutoff, np.sort(segment_minima)[:, criteria.k - 1])
        tolerance = 2e-9 + 1e-12 * (query_norms + self.norms.max())
        return np.divmod(
            np.flatnonzero(partial_distances <= (cutoff + tolerance)[:, None]),
            len(self.vectors),
        )

    def _best(
        self, queries: np.ndarray, criteria: SearchCriteria
    ) -> tuple[np.ndarray, ...]:
        query_idx, entry_idx = self._shortlist(queries, criteria)
        distances = np.zeros(len(query_idx))
        for query_coords, entry_coords in zip(queries.T, self.vectors.T):
            distances += (query_coords[query_idx] - entry_coords[entry_idx]) ** 2
        distances = distances.round(9)

        keep = np.lexsort((entry_idx, distances, query_idx))
        keep = keep[distances[keep] <= criteria.squared_radius]
        if criteria.distinct_first:
            dedup_keys = (
                query_idx[keep] * len(self.groups) + self.groups[entry_idx[keep]]
            )
            keep = keep[np.sort(np.unique(dedup_keys, return_index=True)[1])]
        if criteria.k is not None:
            keep = keep[rank_within(query_idx[keep]) < criteria.k]
        return query_idx[keep], entry_idx[keep], distances[keep]


def _group_by_space(table: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    for space in pc.unique(table["space"]).drop_null().to_pylist():
        yield space, table.filter(pc.equal(table["space"], space))


def search_blocks(
    blocks: dict[str, EntryBlock], queries: pa.Table, criteria: SearchCriteria
) -> Iterator[pa.Table]:
    """Search the blocks of a `BroadcastIndex` from inside a task."""
    for space, space_queries in _group_by_space(queries):
        if space in blocks:
            yield from blocks[space].search(space_queries, criteria)


def _result_schema(queries: DataFrame, entries: DataFrame) -> StructType:
    id_fields = [
        *queries.drop("vector").schema,
        *entries.drop("space", "vector").schema,
    ]
    return (
        StructType(id_fields)
        .add("squared_distance", "double")
        .add("rank", "integer")
        .toNullable()
    )


class BroadcastIndex:
    """An index that is broadcast in full to avoid shuffling the queries."""

    def __init__(self, entries: DataFrame, collected: pa.Table):
        self._entries = entries
        blocks = {
            space: EntryBlock(table) for space, table in _group_by_space(collected)
        }
        self.blocks = entries.sparkSession.sparkContext.broadcast(blocks)

    def search(
        self, queries: DataFrame, criteria: SearchCriteria = SearchCriteria()
    ) -> DataFrame:
        """Return one row per query and neighbour, with both IDs, `squared_distance` and `rank`."""
        blocks = self.blocks

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for matches in search_blocks(blocks.value, pa.table(batch), criteria):
                    yield from matches.to_batches()

        return queries.mapInArrow(
            search_batches, _result_schema(queries, self._entries)
        )


class CellIndex:
    """A distributed index of any size, partitioned into cells of nearby entries.

    Searches are exact unless `probe_share` is set, in which case each query probes only its
    nearest `probe_share * sqrt(number of cells)` cells.

    `placed` and `clusters()` fully describe the index. Pass them as `entries` and `clusters` to
    restore it without refitting or copying data.
    """

    def __init__(
        self,
        entries: DataFrame,
        probe_share: float | None = None,
        tile_rows: int = TILE_ROWS,
        clusters: DataFrame | None = None,
    ):
        self._entries = stage(entries) if clusters is None else entries.drop("cell")
        self._tile_rows = tile_rows
        self._is_exact = probe_share is None
        centroids_by_space = (
            self._fit_centres() if clusters is None else _load_centroids(clusters)
        )
        max_cells = max(
            (len(centroids.points) for centroids in centroids_by_space.values()),
            default=1,
        )
        self._probes = (
            1 if self._is_exact else math.ceil(probe_share * math.sqrt(max_cells))
        )
        self._centres = entries.sparkSession.sparkContext.broadcast(centroids_by_space)
        self.placed = entries
        if clusters is None:
            self.placed = stage(
                self._entries.withColumn("cell", self._cells("NULL", probes=1)[0])
            )

    def clusters(self) -> DataFrame:
        """Return the centroids used to assign entries to cells, in `CLUSTER_SCHEMA`."""
        tables = [
            pa.table(
                {
                    "space": pa.repeat(space, len(centroids.points)),
                    "cluster": np.arange(len(centroids.points)),
                    "cell": centroids.cell_of,
                    "radius": centroids.radii,
                    "vector": from_matrix(centroids.points),
                }
            )
            for space, centroids in self._centres.value.items()
        ]
        rows = pa.concat_tables(tables) if tables else []
        return self.placed.sparkSession.createDataFrame(rows, CLUSTER_SCHEMA)

    def _fit_centres(self) -> dict[str, Centroids]:
        """Fit centroids per space. Exact search uses few, large cells as it may probe them all."""
        centroids_by_space, first_cell = {}, 0
        valid_entries = self._entries.dropna(subset="space")
        space_stats = aggregate_by(
            valid_entries, ["space"], "count(*)", "max(size(vector))"
        )
        cell_rows = self._tile_rows if self._is_exact else 0
        for space, size, dimensions in sorted(
            collect_bounded(space_stats, MAX_SPACES, "spaces")
        ):
            if size <= cell_rows:
                centroids_by_space[space] = Centroids.single(dimensions, first_cell)
            else:
                space_entries = self._entries.filter(col("space") == space)
                centroids_by_space[space] = fit_centroids(
                    space_entries, size, cell_rows, first_cell
                )
            first_cell += len(centroids_by_space[space].points)
        return centroids_by_space

    def _cells(self, squared_radius: str, probes: int) -> Column:
        """Return each row's cells to probe. A null radius selects only the nearest `probes`."""
        centroids_by_space = self._centres

        @arrow_udf("array<int>")
        def find_cells(
            spaces: pa.Array, vectors: pa.Array, squared_radii: pa.Array
        ) -> pa.Array:
            radii = np.sqrt(squared_radii.to_numpy(zero_copy_only=False) + 1e-9)
            assignments = [np.empty((0, 2), np.int64)]
            for space, centroids in centroids_by_space.value.items():
                rows = np.flatnonzero(pc.equal(spaces, space).fill_null(False))
                if len(rows):
                    row_idx, cell_ids = centroids.visits(
                        to_matrix(vectors.take(rows)), radii[rows], probes
                    ).T
                    assignments.append(np.column_stack([rows[row_idx], cell_ids]))
            row_idx, cell_ids = np.concatenate(assignments).T
            cells_by_row = cell_ids[np.argsort(row_idx, kind="stable")].astype(np.int32)
            return to_lists(cells_by_row, np.bincount(row_idx, minlength=len(spaces)))

        return find_cells("space", "vector", expr(f"double({squared_radius})"))

    def search(
        self, queries: DataFrame, criteria: SearchCriteria = SearchCriteria()
    ) -> DataFrame:
        """Return one row per query and neighbour, with both IDs, `squared_distance` and `rank`."""

        def probe_cells(df: DataFrame, squared_radius: str) -> DataFrame:
            cells = self._cells(squared_radius, self._probes).alias("cells")
            return self._visit(df.select(*queries.columns, cells), criteria)

        max_squared_radius = f"double('{criteria.squared_radius}')"
        if not self._is_exact:
            return probe_cells(queries, "NULL")
        if criteria.k is None:
            return probe_cells(queries, max_squared_radius)

        # The k-th neighbour in a query's nearest cell bounds the search radius for other cells.
        queries = stage(queries)
        join_keys = queries.drop("vector").columns
        bounds = (
            probe_cells(queries, "NULL")
            .filter(f"rank = {criteria.k}")
            .select(*join_keys, "squared_distance")
        )
        return probe_cells(
            queries.join(bounds, join_keys, "left"),
            f"coalesce(squared_distance, {max_squared_radius})",
        )

    def _visit(self, routed_queries: DataFrame, criteria: SearchCriteria) -> DataFrame:
        """Search each query's `cells`, splitting cells with many entries or queries into tiles."""
        query_cells = stage(routed_queries).selectExpr(
            "* EXCEPT (cells)", "explode(cells) AS cell"
        )

        def count_splits(df: DataFrame, alias: str) -> DataFrame:
            return df.groupBy("cell").agg(
                expr(f"ceil(count(*) / {self._tile_rows}) AS {alias}")
            )

        # A saved index is sorted by cell, so the scan can skip cells that no query probes.
        pruned_entries = self.placed.filter(
            build_range_predicate(query_cells.select("cell"))
        )
        split_counts = count_splits(query_cells, "lanes").join(
            count_splits(pruned_entries, "shards"), "cell"
        )
        layout = LookupTable(stage(split_counts), "cell")
        schema = _result_schema(routed_queries.drop("cells"), self._entries)

        def search_tile(queries: pa.Table, entries: pa.Table) -> pa.Table:
            return pa.concat_tables(EntryBlock(entries).search(queries, criteria))

        matches = compare_in_tiles(
            layout.join(query_cells, "inner"),
            layout.join(pruned_entries, "inner"),
            search_tile,
            schema,
        )
        return self._merge(
            matches, routed_queries.drop("vector", "cells").columns, criteria
        )

    def _merge(
        self, matches: DataFrame, query_id_columns: list[str], criteria: SearchCriteria
    ) -> DataFrame:
        """Rank each query's neighbours across its tiles."""
        query_keys = ", ".join(map(quoted, query_id_columns))
        entry_keys = [quoted(name) for name in _id_columns(self._entries.columns)]

        def add_rank(df: DataFrame, partition_by: str) -> DataFrame:
            window = f"PARTITION BY {partition_by} ORDER BY squared_distance, {', '.join(entry_keys)}"
            return df.withColumn("rank", expr(f"row_number() OVER ({window})"))

        if criteria.distinct_first:
            matches = add_rank(matches, f"{query_keys}, {entry_keys[0]}").filter(
                "rank = 1"
            )
        matches = add_rank(matches, query_keys)
        return (
            matches if criteria.k is None else matches.filter(f"rank <= {criteria.k}")
        )


def _load_centroids(clusters: DataFrame) -> dict[str, Centroids]:
    return {
        space: Centroids(
            to_matrix(table["vector"]),
            np.asarray(table["radius"]),
            np.asarray(table["cell"]),
        )
        for space, table in _group_by_space(clusters.toArrow().sort_by("cluster"))
    }


VectorIndex = BroadcastIndex | CellIndex


def build_index(entries: DataFrame, clusters: DataFrame | None = None) -> VectorIndex:
    """Build an exact index: broadcast if `entries` is small enough, otherwise partitioned by cell.

    If the `clusters` of a saved `CellIndex` are given, `entries` must already have a `cell` column.
    """
    collected = entries.drop("cell").limit(BROADCAST_ENTRIES + 1).toArrow()
    is_complete = len(collected) <= BROADCAST_ENTRIES
    if is_complete and collected.nbytes <= get_broadcast_limit(entries.sparkSession):
        return BroadcastIndex(entries.drop("cell"), collected)
    return CellIndex(entries, clusters=clusters)
