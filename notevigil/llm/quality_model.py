"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

A single weight vector over hashed text features maps each document to a latent score, and
ordered thresholds divide the latent scale into grades (McCullagh 1980):

    P(grade is at least the k-th) = sigmoid(weights . features - thresholds[k - 1])
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from notevigil.functions.descent import minimise_lbfgs
from notevigil.llm.fitting import collect_labelled_sample, sigmoid
from notevigil.llm.tables import PassthroughColumns
from notevigil.llm.words import (
    WordSpans,
    hash_to_buckets,
    combine_hashes,
    build_translation_table,
    per_text,
    mix64,
    iter_text_slices,
)

FEATURE_BITS = 18

# Approximate curvature of the per-example loss near the optimum; only affects convergence speed.
TYPICAL_CURVATURE = 0.01

_CASE_PRESERVING_TABLE = build_translation_table(lower=False)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: the training `grades`, ascending, with a threshold between adjacent ones."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: pa.Array, min_grade: int) -> pa.Array:
        """Return each text's expected grade and its probability of `min_grade` or higher."""
        text_ids, feature_ids, values = extract_text_features(texts)
        latent = np.bincount(text_ids, values * self.weights[feature_ids], len(texts))
        prob_at_least = sigmoid(
            latent[:, None] - np.r_[-np.inf, self.thresholds, np.inf]
        )
        expected = -np.diff(prob_at_least) @ self.grades
        tail_prob = prob_at_least[:, np.searchsorted(self.grades, min_grade)]
        return pa.StructArray.from_arrays(
            [expected, tail_prob], ["expected_grade", "tail_probability"]
        )


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix in COO format: (text indices, feature indices, values).

    Each word produces four features: the word itself, its two-byte prefix, its two-byte suffix, and
    its length combined with flags for repeating the previous word and for ending a trigram seen
    earlier in the text. Values are square roots of relative frequencies, so text length has little
    effect.
    """
    words = WordSpans(texts, _CASE_PRESERVING_TABLE)
    hashes = words.hashes()
    word_text_ids = words.owners()
    word_keys = combine_hashes(word_text_ids.view(np.uint64), hashes)
    repeats_word, repeats_trigram = np.zeros((2, len(hashes)), bool)
    repeats_word[1:] = word_keys[1:] == word_keys[:-1]
    repeats_trigram[2:] = pd.Index(
        combine_hashes(combine_hashes(word_keys[:-2], word_keys[1:-1]), word_keys[2:])
    ).duplicated()
    shape_hashes = mix64(
        (np.minimum(words.lengths, 16) * 4 + repeats_word * 2 + repeats_trigram).view(
            np.uint64
        )
    )
    features = hash_to_buckets(
        [hashes, *words.prefixes(2), words.suffixes(2), shape_hashes], FEATURE_BITS
    )
    entries, counts = np.unique(
        word_text_ids << FEATURE_BITS | features, return_counts=True
    )
    text_ids = entries >> FEATURE_BITS
    feature_ids = entries & ((1 << FEATURE_BITS) - 1)
    values = np.sqrt(counts / words.counts[text_ids], dtype=np.float32)
    return text_ids.astype(np.int32), feature_ids.astype(np.int32), values


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    penalty: float = 0.03,
    max_rows: int = 4_000,
    max_bytes: int = 12 << 20,
) -> OrdinalModel | None:
    """Fit to `ratings` (`doc_id`, integer `grade`) by maximum likelihood with a ridge penalty.

    Trains on a deterministic sample of untruncated rated texts, capped at `max_rows` rows and
    `max_bytes` bytes. Rows with a null id, text or grade are dropped, and the sample is
    deduplicated by text and grade. Returns None if there are no rated texts.
    """
    texts, labels = collect_labelled_sample(docs, ratings, "grade", max_rows, max_bytes)
    if not len(texts):
        return None
    grades, ranks = np.unique(labels, return_inverse=True)
    batches = [
        (len(batch), *extract_text_features(batch))
        for batch in iter_text_slices(texts, 1 << 20)
    ]
    n_features = 1 << FEATURE_BITS

    def unpack_thresholds(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the thresholds and their derivatives; exponentiated gaps keep them ordered."""
        first = params[n_features : n_features + 1]
        gaps = np.exp(params[n_features + 1 :])
        return np.cumsum(np.r_[first, gaps]), np.r_[np.ones_like(first), gaps]

    # Diagonal preconditioning: rescale each weight to compensate for its feature's frequency.
    sum_squares = sum(
        np.bincount(feature_ids, values**2, n_features)
        for _, _, feature_ids, values in batches
    )
    scales = (penalty + TYPICAL_CURVATURE * sum_squares) ** -0.5

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, (thresholds, derivatives) = params[
            :n_features
        ] * scales, unpack_thresholds(params)
        latent = np.concatenate(
            [np.bincount(t, v * weights[f], n) for n, t, f, v in batches]
        )
        loss, grad_latent, grad_thresholds = ordinal_loss(latent, thresholds, ranks)
        grad_weights, offset = penalty * weights, 0
        for n_texts, text_ids, feature_ids, values in batches:
            grad_weights += np.bincount(
                feature_ids, values * grad_latent[offset + text_ids], n_features
            )
            offset += n_texts
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * derivatives
        return (
            loss + penalty / 2 * (weights @ weights),
            np.r_[grad_weights * scales, grad_gaps],
        )

    best_params = minimise_lbfgs(objective, np.zeros(n_features + len(grades) - 1))
    weights = (best_params[:n_features] * scales).astype(np.float32)
    return OrdinalModel(grades, weights, unpack_thresholds(best_params)[0])


def ordinal_loss(
    latent: np.ndarray, thresholds: np.ndarray, ranks: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients w.r.t. latent scores and thresholds."""
    edges = np.r_[-np.inf, thresholds, np.inf]
    lower_margin = latent - edges[ranks]
    upper_margin = edges[ranks + 1] - latent
    gap_factor = -np.expm1(edges[ranks] - edges[ranks + 1])
    loss = (
        np.logaddexp(0, -lower_margin)
        + np.logaddexp(0, -upper_margin)
        - np.log(gap_factor)
    )
    grad_lower = sigmoid(-lower_margin) + 1 / gap_factor - 1
    grad_upper = -sigmoid(-upper_margin) - 1 / gap_factor + 1
    grad_edges = np.bincount(
        np.r_[ranks, ranks + 1], np.r_[grad_lower, grad_upper], len(edges)
    )
    return loss.sum(), -grad_lower - grad_upper, grad_edges[1:-1]


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (of `min_grade` or higher) and `kept`.

    A document is kept if that probability is at least `min_probability`. Texts are not truncated,
    and identical texts get identical results. Null or blank text has no features, so it is graded
    by the thresholds alone, and is never kept. If `model` is None, the predictions are null and all
    non-blank texts are kept. Empty input gives empty output. Existing columns with the output names
    are overwritten; all others pass through.
    """
    passthrough = PassthroughColumns(docs, "text")
    schema = "struct<expected_grade:double,tail_probability:double>"
    if model is None:
        prediction = lit(None).cast(schema)
    else:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
        prediction = per_text(
            lambda texts: broadcast_model.value.predict(texts, min_grade), schema
        )
    df = passthrough.rows.withColumn("graded", prediction).select("*", "graded.*")
    meets_threshold = coalesce(col("tail_probability") >= min_probability, lit(True))
    should_keep = meets_threshold & coalesce(col("text").rlike(r"\S"), lit(False))
    return passthrough.restore(
        df.withColumn("kept", should_keep), "expected_grade", "tail_probability", "kept"
    )
