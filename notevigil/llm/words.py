"""Vectorised word splitting and hashing within a task, without a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Approximate number of text bytes processed at a time. A longer text starts a new slice.
SLICE_BYTES = 1 << 18

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_translation_table(lower: bool, separators: str = "") -> bytes:
    """Build a byte table mapping whitespace and `separators` to spaces, and A-Z to a-z if `lower`."""
    delimiters = string.whitespace + separators
    letters = string.ascii_uppercase if lower else ""
    return bytes.maketrans(
        (delimiters + letters).encode(),
        (" " * len(delimiters) + letters.lower()).encode(),
    )


LOWERCASE_TABLE = build_translation_table(lower=True)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, replacing nulls with empty strings."""
    texts = texts.fill_null("")
    end_offsets = np.cumsum(np.asarray(pc.binary_length(texts), np.int64) + 1)
    boundaries = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts[start:stop]


def per_text(
    function: Callable[[pa.Array], pa.Array],
    data_type: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `function` to slices of a text column as an Arrow UDF.

    The UDF is marked nondeterministic only to stop Spark from evaluating it twice for one row.
    """

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(text_slice)
                for text_slice in iter_text_slices(texts, slice_bytes)
            ]
        )

    return arrow_udf(apply, data_type).asNondeterministic()(column)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function for 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit values."""
    return mix64(first * _HASH_MULTIPLIER + second)


def hash_to_buckets(views: list[np.ndarray], bits: int) -> np.ndarray:
    """Map several hashes of each word to a (view, word) array of independent bucket indices."""
    multipliers = mix64(np.arange(1, len(views) + 1, dtype=np.uint64)) | np.uint64(1)
    return ((np.stack(views) * multipliers[:, None]) >> np.uint64(64 - bits)).view(
        np.int64
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


class WordSpans:
    """The words in a batch of texts, stored as spans of a single byte buffer.

    Text i has `counts[i]` words, starting at word `bounds[i]`. A space precedes every word in `data`.
    """

    def __init__(self, texts: pa.Array, table: bytes = LOWERCASE_TABLE):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self.data = np.frombuffer(
            b" ".join([b"", *encoded, b" " * 8]).translate(table), np.uint8
        )
        edges = np.flatnonzero(np.diff(self.data != _SPACE)) + 1
        self.starts = edges[::2].copy()
        self.lengths = edges[1::2] - edges[::2]
        self.bounds = np.searchsorted(
            self.starts, np.cumsum([0, *(len(t) + 1 for t in encoded)])
        )
        self.counts = np.diff(self.bounds)
        self._eight_bytes_at = np.ndarray(
            len(self.data) - 7, "<u8", self.data, strides=(1,)
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = combine_hashes(
            self.lengths.view(np.uint64), self._load(self.starts, self.lengths)
        )
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), n_tail_blocks)
        blocks = self._load(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        tail_hashes = np.add.reduceat(
            combine_hashes(offsets.view(np.uint64), blocks),
            np.cumsum(n_tail_blocks) - n_tail_blocks,
        )
        hashes[long_words] = combine_hashes(hashes[long_words], tail_hashes)
        return hashes

    def prefixes(self, *sizes: int) -> list[np.ndarray]:
        """Hash each word's prefix at each of the given sizes (at most 8 bytes)."""
        leading_bytes = self._load(self.starts, self.lengths)
        return [mix64(leading_bytes & _LOW_BYTE_MASKS[size]) for size in sizes]

    def suffixes(self, size: int) -> np.ndarray:
        """Hash the last `size` bytes (at most 8) of each word."""
        lengths = np.minimum(self.lengths, size)
        return mix64(self._load(self.starts + self.lengths - lengths, lengths))

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
