"""A convolutional text classifier with hashed word embeddings (after Kim 2014), in NumPy.

Each word is looked up under several hashes of the word and its prefixes, so an unseen inflection
shares embedding rows with its stem and a single collision has little effect. The embedding has two
channels. The static channel holds each row's smoothed log-count ratio between the classes (Wang and
Manning 2012), which lets max pooling find discriminative words from few examples. The other channel
is learned jointly with the filters.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from notevigil.llm.fitting import Adagrad, sigmoid
from notevigil.llm.words import (
    WordSpans,
    hash_to_buckets,
    build_translation_table,
    concat_ranges,
    iter_text_slices,
)

TABLE_BITS = 20
PREFIX_BYTES = (4, 5, 6, 7)
N_VIEWS, LEARNED_SIZE = 2 + len(PREFIX_BYTES), 4
WIDTHS, N_FILTERS = (1, 2, 3), 8

# Pseudocount, in documents, that smooths each embedding row's class ratio towards 1.
PRIOR_DOCUMENTS = 10

# Minimum number of steps between convergence checks, rounded up to whole epochs.
STEPS_PER_COMPARISON = 100

# The extra last embedding row stays zero. It pads every text, so no window spans two texts.
_PADDING_INDEX = 1 << TABLE_BITS
_NORMALIZATION_TABLE = build_translation_table(
    lower=True, separators=string.punctuation
)


class Batch(NamedTuple):
    """Concatenated padded texts: a (view, position) array of embedding indices, and text offsets."""

    rows: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Batch:
        """Build a batch by lowercasing texts and splitting on whitespace and ASCII punctuation."""
        words = WordSpans(texts, _NORMALIZATION_TABLE)
        pad = max(WIDTHS)
        hashes = words.hashes()
        starts = words.bounds + 2 * pad * np.arange(len(texts) + 1)
        indices = np.full((N_VIEWS, starts[-1]), _PADDING_INDEX, np.int32)
        views = hash_to_buckets(
            [hashes, hashes, *words.prefixes(*PREFIX_BYTES)], TABLE_BITS
        )
        positions = concat_ranges(starts[:-1] + pad, words.counts)
        for padded, view in zip(indices, views):
            padded[positions] = view
        return cls(indices, starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text at each position."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


class TextCnn:
    """A binary classifier with embeddings, multi-width filters, max pooling and a sigmoid output."""

    def __init__(self, seed: int = 0):
        self.seed = seed
        rng = np.random.default_rng(seed)
        self.ratios = np.zeros(_PADDING_INDEX + 1, np.float32)
        self.weights = {
            "embeddings": np.zeros((_PADDING_INDEX + 1, LEARNED_SIZE), np.float32),
            "output": np.zeros(len(WIDTHS) * N_FILTERS, np.float32),
            "offsets": np.zeros(len(WIDTHS) * N_FILTERS, np.float32),
            "bias": np.full(1, -3, np.float32),
        }
        for width in WIDTHS:
            filters = rng.normal(0, 0.1, (width, N_FILTERS, N_VIEWS + LEARNED_SIZE))
            filters[:, :, :N_VIEWS] += 0.1 / width
            self.weights[f"filters{width}"] = filters.astype(np.float32)

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability for each text."""
        batch = Batch.of(texts)
        feature_maps = self._convolve(self._embed(batch, self.ratios.take(batch.rows)))
        return self._decide(
            np.maximum.reduceat(feature_maps, batch.starts[:-1], axis=1)
        )[1]

    def fit(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        tolerance: float = 0.01,
        batch_size: int = 32,
    ) -> TextCnn:
        """Compute class ratios, then train whole epochs until the loss improves by under `tolerance`.

        Training uses leave-one-out ratios that exclude each text's own counts, as for unseen text.
        """
        if not len(texts):
            return self
        neg_counts, pos_counts = _document_counts(texts, labels)
        pos_prior = (pos_counts.sum() + 1) / (pos_counts.sum() + neg_counts.sum() + 2)
        self.ratios[:-1] = _log_ratios(neg_counts, pos_counts, pos_prior)[:-1]
        optimiser = Adagrad(
            {k: v for k, v in self.weights.items() if k != "embeddings"}, rate=0.2
        )
        embedding_optimiser = Adagrad(
            {"embeddings": self.weights["embeddings"]}, rate=0.02, damping=1.0
        )
        rng = np.random.default_rng(self.seed)

        def train_step(indices: np.ndarray) -> float:
            batch = Batch.of(texts.take(indices))
            is_positive = labels[indices][batch.owners()]
            ratios = _log_ratios(
                neg_counts[batch.rows] - ~is_positive,
                pos_counts[batch.rows] - is_positive,
                pos_prior,
            )
            inputs = self._embed(batch, ratios * (batch.rows != _PADDING_INDEX))
            return self._learn(
                batch, inputs, labels[indices], optimiser, embedding_optimiser
            )

        def train_epoch() -> float:
            batches = np.array_split(rng.permutation(len(texts)), n_steps)
            return sum(map(train_step, batches)) / len(texts)

        n_steps = -(-len(texts) // batch_size)
        losses = [np.inf]
        while len(losses) == 1 or losses[-2] - losses[-1] >= tolerance:
            losses.append(
                np.mean(
                    [train_epoch() for _ in range(-(-STEPS_PER_COMPARISON // n_steps))]
                )
            )
        return self

    def _embed(self, batch: Batch, ratios: np.ndarray) -> np.ndarray:
        embeddings = sum(
            self.weights["embeddings"].take(view, axis=0) for view in batch.rows
        )
        return np.vstack([ratios, embeddings.T], dtype=np.float32)

    def _convolve(self, inputs: np.ndarray) -> np.ndarray:
        """Return (filter, position) feature maps for the window starting at each position."""
        feature_maps = np.zeros((len(WIDTHS), N_FILTERS, inputs.shape[1]), np.float32)
        for responses, width in zip(feature_maps, WIDTHS):
            for shift, taps in enumerate(self.weights[f"filters{width}"]):
                responses[:, : inputs.shape[1] - shift] += taps @ inputs[:, shift:]
        return feature_maps.reshape(len(WIDTHS) * N_FILTERS, -1)

    def _decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled.T + self.weights["offsets"], 0).astype(np.float64)
        return hidden, sigmoid(hidden @ self.weights["output"] + self.weights["bias"])

    def _learn(
        self, batch, inputs, labels, optimiser: Adagrad, embedding_optimiser: Adagrad
    ) -> float:
        """Run one step and return the pre-update loss. Gradients flow only through each pool's argmax."""
        feature_maps = self._convolve(inputs)
        spans = zip(batch.starts[:-1], batch.starts[1:])
        max_positions = np.stack(
            [
                start + feature_maps[:, start:stop].argmax(axis=1)
                for start, stop in spans
            ]
        )
        hidden, predicted = self._decide(
            np.take_along_axis(feature_maps, max_positions.T, axis=1)
        )
        error = predicted - labels
        pool_grad = np.outer(error, self.weights["output"]) * (hidden > 0)
        optimiser.step("output", error @ hidden)
        optimiser.step("bias", error.sum(keepdims=True))
        optimiser.step("offsets", pool_grad.sum(axis=0))
        for index, width in enumerate(WIDTHS):
            filter_slice = slice(index * N_FILTERS, (index + 1) * N_FILTERS)
            name = f"filters{width}"
            windows = max_positions[:, filter_slice] + np.arange(width)[:, None, None]
            word_grad = np.einsum(
                "tf,wfd->wtfd",
                pool_grad[:, filter_slice],
                self.weights[name][:, :, N_VIEWS:],
            )
            optimiser.step(
                name,
                np.einsum(
                    "tf,dwtf->wfd", pool_grad[:, filter_slice], inputs[:, windows]
                ),
            )
            embedding_grad = np.tile(word_grad.reshape(-1, LEARNED_SIZE), (N_VIEWS, 1))
            embedding_optimiser.step_lookups(
                "embeddings", embedding_grad, batch.rows[:, windows].ravel()
            )
        self.weights["embeddings"][_PADDING_INDEX] = 0
        return -np.log(np.maximum(1 - np.abs(error), 1e-12)).sum()


def _document_counts(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return each embedding row's document frequency in the negative and positive classes."""
    counts = np.zeros((2, _PADDING_INDEX + 1), np.float32)
    offset = 0
    for text_slice in iter_text_slices(texts):
        batch = Batch.of(text_slice)
        for label, start, stop in zip(labels[offset:], batch.starts, batch.starts[1:]):
            counts[int(label)][batch.rows[:, start:stop]] += 1
        offset += len(text_slice)
    return counts


def _log_ratios(
    neg_counts: np.ndarray, pos_counts: np.ndarray, pos_prior: float
) -> np.ndarray:
    return np.log(
        (pos_counts / pos_prior + PRIOR_DOCUMENTS)
        / (neg_counts / (1 - pos_prior) + PRIOR_DOCUMENTS)
    )
