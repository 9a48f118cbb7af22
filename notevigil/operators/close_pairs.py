"""Similarity self-join within a small radius for sparse unit vectors, such as hashed trigrams.

Two unit vectors with cosine similarity t each have at least t^2 of their squared norm in their
shared components. Each vector therefore has only a few possible prefixes of shared components: its
*signatures*. Only vectors with a common signature are compared (prefix filtering; Bayardo et al.
2007, Wang et al. 2012). Signature length grows with the input size, reducing the fraction of pairs
compared. Vectors with many non-zero components would produce too many long signatures, so they use
shorter ones. Each pair is matched at the shorter of its two signature lengths.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from notevigil.functions.batches import positions, to_lists, to_matrix
from notevigil.operators.frames import collect_bounded, aggregate_by
from notevigil.operators.joins import join_skewed
from notevigil.sources.scratch import stage

# Target rows per block in a tile. Signatures are hashed into cells about a quarter of this size.
BLOCK_ROWS = 2_048

# Approximate factor by which each additional component shrinks a signature's group.
NARROWING = 4

# Each vector uses the longest signature length that produces at most this many signatures.
MAX_SIGNATURES = 1_024


class Signatures:
    """Assigns vectors to cells by prefix signature, sized for an input of `n_rows` rows."""

    def __init__(self, squared_radius: float, n_rows: int, block_rows: int):
        min_cosine = max(1 - squared_radius / 2 - 1e-6, 0)
        self.spare = 1 - min_cosine**2
        n_blocks = n_rows / block_rows
        self.length = (
            math.ceil(math.log(n_blocks, NARROWING)) + 1 if n_blocks > 8 else 0
        )
        self.n_cells = math.ceil(4 * n_blocks * math.comb(self.length + 3, 3))

    def cells(self, vector: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the vector's cell IDs for each signature length from 0 to the longest it uses."""
        nonzero = np.flatnonzero(vector)
        keys = np.r_[self._keys(len(vector))[nonzero], 0]
        cum_mass = np.r_[0, np.cumsum(vector[nonzero] ** 2)]
        pos, signature, slack = (
            np.zeros(1, int),
            np.zeros(1, int),
            np.array([self.spare]),
        )
        for length in range(self.length + 1):
            yield np.unique(self._cell(signature, length))
            # Extend each prefix by any later component, or by none, provided the squared mass
            # of the skipped components fits within the remaining slack.
            fanout = (
                np.searchsorted(cum_mass, cum_mass[pos] + slack + 1e-12, "right") - pos
            )
            if fanout.sum() > MAX_SIGNATURES:
                return
            start, signature, slack = (
                np.repeat(arr, fanout) for arr in (pos, signature, slack)
            )
            shared = start + positions(fanout)
            signature, slack = signature + keys[shared], slack - (
                cum_mass[shared] - cum_mass[start]
            )
            pos = np.minimum(shared + 1, len(nonzero))

    def meeting_cells(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the cell of each pair's actual shared prefix, the only one that emits the pair."""
        shared = (left != 0) & (right != 0)
        shared_prefix = shared & (shared.cumsum(1) <= lengths[:, None])
        return self._cell(shared_prefix @ self._keys(left.shape[1]), lengths)

    def _cell(self, signatures: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return signatures % self.n_cells + np.int64(self.n_cells) * length

    @staticmethod
    @cache
    def _keys(n_components: int) -> np.ndarray:
        return np.random.default_rng(0).integers(1 << 56, size=n_components)


def assign_points_to_tiles(
    points: DataFrame, signatures: Signatures, block_rows: int
) -> DataFrame:
    """Replicate each point to every tile (`space`, `cell`, `low`, `high`) containing its `block`.

    A point is a *host* in cells at its own signature `length`, and a *guest* in cells at shorter
    lengths used by other points. Points in a cell are hashed into blocks. Each pair of blocks
    forms a tile, unless both are guest blocks.
    """

    @arrow_udf("int")
    def get_signature_length(vectors: pa.Array) -> pa.Array:
        return pa.array(
            [len([*signatures.cells(vec)]) - 1 for vec in to_matrix(vectors)], "int32"
        )

    points = stage(points.withColumn("length", get_signature_length("vector")))
    lengths = collect_bounded(
        points.select("length").distinct(), signatures.length + 1, "lengths"
    )
    used_lengths = {row.length for row in lengths}

    @arrow_udf("array<bigint>")
    def get_cell_ids(vectors: pa.Array) -> pa.Array:
        cells = [
            np.concatenate(
                [
                    ids
                    for n, ids in enumerate(signatures.cells(vec))
                    if n in used_lengths
                ]
            )
            for vec in to_matrix(vectors)
        ]
        return to_lists(np.concatenate(cells), list(map(len, cells)))

    assignments = (
        stage(points.withColumn("cells", get_cell_ids("vector")))
        .selectExpr("* EXCEPT (cells)", "explode(cells) AS cell")
        .selectExpr("*", f"cell DIV {signatures.n_cells} < length AS is_guest")
    )
    cell_stats = aggregate_by(
        assignments,
        ["space", "cell"],
        "count(*) AS n_rows",
        f"ceil(count_if(NOT is_guest) / {block_rows}) AS hosts",
        f"ceil(count_if(is_guest) / {block_rows}) AS guests",
    )
    sizes = stage(cell_stats)
    block = "if(is_guest, hosts + pmod(xxhash64(id), guests), pmod(xxhash64(id), hosts)) AS block"
    paired_block = (
        "explode(sequence(0L, hosts + if(is_guest, 0, guests) - 1)) AS partner"
    )
    candidate_cells = sizes.filter("hosts > 0 AND n_rows > 1")
    return (
        join_skewed(assignments, candidate_cells, ["space", "cell"], "id", sizes=sizes)
        .selectExpr("space", "cell", "id", "vector", "length", block, paired_block)
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
    )


def find_pairs_within_radius(
    points: DataFrame, squared_radius: float, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return pairs within the radius in each `space`, as `one` < `other` and `squared_distance`.

    Each point needs an `id` of any orderable type and a unit-length `vector`. Squared distances
    are rounded to nine decimal places before comparison.
    """
    points = stage(points.select("space", "id", "vector").dropna(subset="space"))
    signatures = Signatures(squared_radius, max(points.count(), 1), block_rows)

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
        vectors = to_matrix(tile["vector"])
        lengths = np.asarray(tile["length"])
        left, right = (
            np.flatnonzero(np.asarray(tile["block"]) == block) for block in (low, high)
        )
        i, j = np.nonzero(
            vectors[left] @ vectors[right].T >= 1 - squared_radius / 2 - 1e-6
        )
        pairs = np.column_stack([left[i], right[j]])[(i < j) | (low < high)]
        matches, distances = [], []
        for batch in np.array_split(pairs, len(pairs) // (16 * block_rows) + 1):
            left_vecs, right_vecs = vectors[batch.T]
            squared_distances = sum(((left_vecs - right_vecs) ** 2).T).round(9)
            canonical_cells = signatures.meeting_cells(
                left_vecs, right_vecs, lengths[batch].min(1)
            )
            is_match = (squared_distances <= squared_radius) & (canonical_cells == cell)
            matches.append(batch[is_match])
            distances.append(squared_distances[is_match])
        i, j = np.concatenate(matches).T.copy()
        columns = tile["space"].take(i), tile["id"].take(i), tile["id"].take(j)
        return pa.table(
            [*columns, np.concatenate(distances)],
            ["space", "a", "b", "squared_distance"],
        )

    id_type = points.schema["id"].dataType
    schema = StructType().add("space", "string").add("a", id_type).add("b", id_type)
    tiles = assign_points_to_tiles(points, signatures, block_rows).groupBy(
        "space", "cell", "low", "high"
    )
    return tiles.applyInArrow(
        find_tile_pairs, schema.add("squared_distance", "double")
    ).selectExpr(
        "space", "least(a, b) AS one", "greatest(a, b) AS other", "squared_distance"
    )
