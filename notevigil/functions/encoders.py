"""Text encoders: functions that map a batch of lower-cased texts to one vector per text.

Any picklable function with this signature can be passed where an encoder is expected. It runs on
the executors, so a neural model should be loaded lazily inside it and cached for later batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache

import numpy as np

Encoder = Callable[[Sequence[str]], np.ndarray]

TRIGRAM_DIMENSIONS = 64
SUBWORD_DIMENSIONS = 256
TERM_DIMENSIONS = 256


def encode_trigrams(texts: Sequence[str]) -> np.ndarray:
    """Encode texts as hashed character trigrams. The default encoder; robust to misspellings."""
    return _hash_vectorise(
        [_ngrams(f"#{text}#", 3) for text in texts], TRIGRAM_DIMENSIONS
    )


def encode_subwords(texts: Sequence[str]) -> np.ndarray:
    """Encode texts as hashed per-word character 2- to 4-grams, ignoring word order and spacing."""
    grams = [
        [
            gram
            for word in text.split()
            for n in (2, 3, 4)
            for gram in _ngrams(f"#{word}#", n)
        ]
        for text in texts
    ]
    return _hash_vectorise(grams, SUBWORD_DIMENSIONS)


def encode_token_ngrams(tokens: Sequence[str]) -> np.ndarray:
    """Encode tokens by signed hashing of 3- and 4-grams, so unrelated tokens are near-orthogonal.

    The L2 norm is about 1 for an eight-character token and grows slowly with token length.
    """
    counts = np.zeros((len(tokens), TERM_DIMENSIONS))
    for token_counts, token in zip(counts, tokens):
        for digest in (
            _hash_ngram(gram) for n in (3, 4) for gram in _ngrams(f"#{token}#", n)
        ):
            token_counts[digest % TERM_DIMENSIONS] += -1 if digest >> 31 else 1
    return counts / (2 * np.sqrt(np.linalg.norm(counts, axis=1, keepdims=True).clip(1)))


def _ngrams(text: str, n: int) -> list[str]:
    return [text[start : start + n] for start in range(len(text) - n + 1)]


@lru_cache(maxsize=1 << 16)
def _hash_ngram(gram: str) -> int:
    return int(hashlib.md5(gram.encode(), usedforsecurity=False).hexdigest()[:8], 16)


def _hash_vectorise(
    grams_per_text: Sequence[Iterable[str]], dimensions: int
) -> np.ndarray:
    """Hash each text's n-grams into `dimensions` buckets and L2-normalise the counts."""
    flat_indices = [
        row * dimensions + _hash_ngram(gram) % dimensions
        for row, grams in enumerate(grams_per_text)
        for gram in grams
    ]
    size = len(grams_per_text) * dimensions
    counts = np.bincount(
        np.array(flat_indices, dtype=np.int64), minlength=size
    ).reshape(-1, dimensions)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1.0)
