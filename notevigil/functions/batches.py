"""Moving between Arrow list columns and flat NumPy arrays inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def flat_values(lists: ArrowColumn) -> np.ndarray:
    """The elements of all the lists, end to end."""
    return np.asarray(pc.list_flatten(lists))


def list_sizes(lists: ArrowColumn) -> np.ndarray:
    """The length of each list; null counts as empty."""
    return np.asarray(pc.list_value_length(lists).fill_null(0))


def list_starts(lists: ArrowColumn) -> np.ndarray:
    """Where each list starts in `flat_values`."""
    sizes = list_sizes(lists)
    return np.cumsum(sizes) - sizes


def positions(sizes: np.ndarray) -> np.ndarray:
    """For lists of the given sizes laid end to end, each element's position in its list."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def group_indices_by_position(sizes: np.ndarray) -> list[np.ndarray]:
    """Where the first elements of such lists are, where the second ones, and so on."""
    position = positions(sizes)
    return np.split(
        np.argsort(position, kind="stable"), np.cumsum(np.bincount(position))[:-1]
    )


def to_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Cut `values` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), values
    )


def list_totals(lists: ArrowColumn) -> np.ndarray:
    """The running total within each list, end to end; no list affects another's rounding."""
    totals = flat_values(lists)
    position = positions(list_sizes(lists))
    for power in range(int(position.max(initial=0)).bit_length()):
        totals = totals + np.where(position >> power, np.roll(totals, 1 << power), 0)
    return totals


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """One or more lists of equal length as the rows of a matrix of doubles."""
    return flat_values(vectors).astype(np.float64).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def rank_within(groups: np.ndarray) -> np.ndarray:
    """For sorted group numbers, each element's position in its group, from 0."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)
