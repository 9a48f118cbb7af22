"""Graph algorithms built on iterative joins, with iteration counts logarithmic in graph depth."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from notevigil.operators.frames import aggregate_by
from notevigil.operators.joins import join_skewed
from notevigil.sources.scratch import stage

# Number of edges a task buffers before merging them in memory.
EDGES_PER_BATCH = 500_000


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every (`scope`, `source`, `target`) connected by a directed path within that scope.

    Each iteration doubles the path length covered. Only shortest paths of the current maximum
    length are extended, so the search terminates on cycles and never builds a path twice.
    """
    keys = ["scope", "source", "target"]
    paths = stage(edges.selectExpr(*keys, "1L AS steps").distinct())
    length = 1
    while not (frontier := paths.filter(f"steps = {length}")).isEmpty():
        suffixes = paths.selectExpr("scope", "source AS middle", "target", "steps")
        prefixes = frontier.selectExpr("scope", "source", "target AS middle")
        joined = join_skewed(prefixes, suffixes, ["scope", "middle"], "source")
        extended = joined.selectExpr(*keys, f"steps + {length} AS steps")
        paths = stage(aggregate_by(paths.union(extended), keys, "min(steps) AS steps"))
        length *= 2
    return paths.select(*keys)


def connected_components(
    edges: DataFrame, edges_at_once: int = EDGES_PER_BATCH
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` must have two columns of the same type. Tasks first merge their edges locally to avoid
    shuffling every edge of a dense cluster. Large-star and small-star steps (Kiveris et al. 2014)
    then merge components across partitions.
    """

    def merge_locally(df: DataFrame) -> DataFrame:
        return df.mapInArrow(lambda batches: _merge(batches, edges_at_once), df.schema)

    stars = stage(merge_locally(merge_locally(edges.toDF("node", "root")).distinct()))
    while not _is_star_forest(stars):
        stars = stage(merge_locally(_small_star(stage(_large_star(stars))).distinct()))
    return stars


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest parent, if the target has one."""
    min_roots = aggregate_by(edges, ["node"], "min(root) AS lowest").toDF(
        "root", "lowest"
    )
    joined = join_skewed(edges, min_roots, ["root"], "node", "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    min_roots = aggregate_by(edges, ["node"], "min(root) AS lowest")
    return join_skewed(edges, min_roots, ["node"], "root").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("posexplode(array(root, node)) AS (is_member, id)")
    node_stats = aggregate_by(
        endpoints, ["id"], "max(is_member) AS is_member", "count(*) AS n"
    )
    return node_stats.filter("is_member = 1 AND n > 1").isEmpty()


def _merge(
    batches: Iterator[pa.RecordBatch], edges_at_once: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), edges_at_once):
            buffer.append(batch.slice(start, edges_at_once))
            if sum(map(len, buffer)) >= edges_at_once:
                yield _to_stars(pa.Table.from_batches(buffer))
                buffer = []
    if buffer:
        yield _to_stars(pa.Table.from_batches(buffer))


def _to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Reduce each connected component to a star rooted at its smallest node."""
    nodes = pa.chunked_array(edges[0].chunks + edges[1].chunks).unique().sort()
    src, dst = (np.asarray(pc.index_in(column, nodes)) for column in edges.columns)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        low = np.minimum(root[src], root[dst])
        high = np.maximum(root[src], root[dst])
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(leaves), nodes.take(root[leaves])], schema=edges.schema
    )
