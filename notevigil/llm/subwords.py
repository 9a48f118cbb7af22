"""Subword tokenization with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken

from notevigil.llm.words import WordSpans, concat_ranges

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Each word is encoded with its leading space; very long words are encoded in chunks.
_PRETOKENIZE_PATTERN = r" ?[^ ]{1,256}"

# Encoder cache capacity in words (32 MB) and token ids (16 MB at two bytes per id).
REMEMBERED_WORDS = 1 << 21
REMEMBERED_IDS = 1 << 23

_CACHE_ENTRY_DTYPE = np.dtype(
    [("hash", np.uint64), ("first", np.int32), ("n_ids", np.int32)]
)


class SubwordTokenizer:
    """Encodes the words of each text as token ids in [0, `size`), after lowercasing A-Z.

    `path` is a ranks file in tiktoken's format, as published for public byte-level BPE tokenizers;
    none is bundled with the library. It defaults to `DEFAULT_VOCABULARY` in the directory given by
    the TOKENIZER_DIR environment variable. The file is read only on the driver.
    """

    def __init__(self, path: str | None = None):
        if not path and not os.environ.get("TOKENIZER_DIR"):
            raise ValueError(
                "no subword vocabulary: pass the path of a file of BPE ranks in tiktoken's format, "
                f"or set TOKENIZER_DIR to a folder that holds one named {DEFAULT_VOCABULARY}"
            )
        vocab_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        lines = map(bytes.split, vocab_file.read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.size = max(self._ranks.values()) + 1
        self.id_type = np.min_scalar_type(self.size)
        self._starts_word = np.zeros(self.size, bool)
        self._starts_word[
            [rank for token, rank in self._ranks.items() if token[:1] == b" "]
        ] = True

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """The underlying tiktoken encoding, built lazily in the process that first uses it."""
        return tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as packed `id_type` bytes, encoding each distinct word once."""
        return CachingEncoder(self, n_words=1, n_ids=0).encode(texts)

    def split(
        self, words: WordSpans, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words at `indices`, and each word's start offset."""
        word_bytes = words.data.take(
            concat_ranges(words.starts[indices] - 1, words.lengths[indices] + 1)
        )
        ids = self.encoding.encode_to_numpy(
            word_bytes.tobytes().decode(), disallowed_special=()
        )
        return ids, np.flatnonzero(self._starts_word.take(ids))

    def unpack(self, packed: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Unpack a column produced by `encode` into arrays of token ids."""
        return [np.frombuffer(ids, self.id_type) for ids in packed.to_pylist()]


class CachingEncoder:
    """Encodes like `SubwordTokenizer.encode`, with a bounded word cache shared across calls.

    The cache is direct-mapped by word hash: each entry points into a pool of token ids and is
    overwritten on collision. The cache is cleared when the pool is full, which costs time but never
    changes the output.
    """

    def __init__(
        self,
        subwords: SubwordTokenizer,
        n_words: int = REMEMBERED_WORDS,
        n_ids: int = REMEMBERED_IDS,
    ):
        self.subwords = subwords
        self.n_words = n_words
        self.n_ids = n_ids
        self._entries = None
        self._pool = None
        self._used = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed into bytes."""
        if self._entries is None or self._used >= self.n_ids:
            self._entries = np.zeros(self.n_words, _CACHE_ENTRY_DTYPE)
            self._pool, self._used = np.empty(self.n_ids, self.subwords.id_type), 0
        words = WordSpans(texts)
        hashes = words.hashes()
        entries = self._entries.take(self._slots(hashes))
        cache_misses = np.flatnonzero(
            (entries["hash"] != hashes) | (entries["n_ids"] == 0)
        )
        codes, unique_hashes = pd.factorize(hashes.take(cache_misses))
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[codes] = cache_misses
        new_entries = self._remember(
            unique_hashes, *self.subwords.split(words, unique_indices)
        )
        entries.put(cache_misses, new_entries.take(codes))

        n_ids = entries["n_ids"].astype(np.int64)
        packed = self._pool.take(concat_ranges(entries["first"], n_ids))
        offsets = (np.r_[0, np.cumsum(n_ids)][words.bounds] * packed.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
        return pa.Array.from_buffers(pa.binary(), len(texts), buffers)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.n_words)).view(np.int64)

    def _remember(
        self, hashes: np.ndarray, ids: np.ndarray, word_offsets: np.ndarray
    ) -> np.ndarray:
        start, stop = self._used, self._used + len(ids)
        if stop > len(self._pool):
            self._pool = np.pad(self._pool, (0, stop - len(self._pool)))
        self._pool[start:stop], self._used = ids, stop
        entries = np.empty(len(hashes), _CACHE_ENTRY_DTYPE)
        entries["hash"], entries["first"] = hashes, start + word_offsets
        entries["n_ids"] = np.diff(word_offsets, append=len(ids))
        self._entries.put(self._slots(hashes), entries)
        return entries
