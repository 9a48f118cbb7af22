"""Longest common extension (LCE) queries using a difference-cover sample of suffixes.

Only the suffixes that start on a difference cover are sorted (Burkhardt and Kärkkäinen 2003). Any
two positions reach sampled suffixes at a shared offset below `MODULUS`, so a query compares that
many symbols and then runs a range minimum query over the sample (Puglisi and Turpin 2008).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A perfect difference set: every residue is the difference of two members of the cover.
MODULUS, COVER = 31, (0, 1, 3, 8, 12, 18)

_ON_COVER = np.isin(
    np.add.outer(np.arange(MODULUS), np.arange(MODULUS)) % MODULUS, COVER
)
_STEPS_TO_COVER = (_ON_COVER[:, None] & _ON_COVER).argmax(axis=2)


class LongestCommonExtensionIndex:
    """Index of longest common prefix (LCP) lengths for suffixes of a positive integer sequence."""

    def __init__(self, symbols: np.ndarray):
        n_periods = len(symbols) // MODULUS + 1
        # Pad with unique sentinels so that every comparison terminates.
        padding = symbols.max(initial=0) + 1 + np.arange(2 * MODULUS)
        self._symbols = np.concatenate([symbols, padding]).astype(np.uint32)
        self._sampled = np.add.outer(MODULUS * np.arange(n_periods), COVER).ravel()
        ranks = self._rank_by_doubling()
        self._rank = np.zeros(len(self._symbols), np.int32)
        self._rank[self._sampled] = ranks[-1]
        self._minima = _build_sparse_table(self._neighbour_extensions(ranks))

    def lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of positions. The two positions must differ."""
        steps = _STEPS_TO_COVER[left % MODULUS, right % MODULUS]
        lengths = self._compare(left, right, steps)
        matched = np.flatnonzero(lengths == steps)
        ranks = (
            self._rank[(left + steps)[matched]],
            self._rank[(right + steps)[matched]],
        )
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        range_minima = (
            self._minima[level, low],
            self._minima[level, high - (1 << level)],
        )
        lengths[matched] += np.minimum(*range_minima)
        return lengths

    def _compare(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute LCE lengths by direct symbol comparison, capped at `limits`."""
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limits)
        for step in range(MODULUS):
            active = active[
                self._symbols[left[active] + step]
                == self._symbols[right[active] + step]
            ]
            lengths[active] += 1
            active = active[limits[active] > step + 1]
        return lengths

    def _rank_by_doubling(self) -> list[np.ndarray]:
        """Rank sampled suffixes by their first 1, 2, 4, ... periods until all ranks are unique."""
        blocks = sliding_window_view(self._symbols, MODULUS)[self._sampled].astype(
            ">u4"
        )
        keys = blocks.view(f"S{4 * MODULUS}").ravel()
        ranks = []
        while True:
            unique_keys, rank = np.unique(keys, return_inverse=True)
            ranks.append(rank.astype(np.int32))
            if len(unique_keys) == len(rank):
                return ranks
            keys = rank * len(rank) + np.roll(rank, -(len(COVER) << len(ranks) - 1))

    def _neighbour_extensions(self, ranks: list[np.ndarray]) -> np.ndarray:
        """Return the LCP length of each sampled suffix and its successor in sorted order."""
        order = np.argsort(ranks[-1])
        left, right = order[:-1].copy(), order[1:].copy()
        for level, rank in reversed(list(enumerate(ranks[:-1]))):
            offset = (rank[left] == rank[right]) * (len(COVER) << level)
            left, right = left + offset, right + offset
        left = self._sampled[left]
        right = self._sampled[right]
        remainder = self._compare(left, right, np.full(len(left), MODULUS))
        return left - self._sampled[order[:-1]] + remainder


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a sparse table whose row k holds the minimum of 2^k values starting at each index."""
    table = np.tile(values.astype(np.int32), (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        prev_row, half = table[level - 1], 1 << level - 1
        np.minimum(prev_row[:-half], prev_row[half:], out=table[level, :-half])
    return table
