"""Gradient-boosted trees for binary classification.

The trees are oblivious (Kohavi and Li 1995): all nodes at a level share the same split. The split
outcomes form the bits of the leaf index, so a whole batch is predicted with a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from notevigil.llm.fitting import sigmoid

N_BINS = 32

# Examples with an absolute residual at or below this threshold are excluded from split finding.
INFLUENCE_TRIM_THRESHOLD = 0.02


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble: (tree, level) splits "feature > threshold" and (tree, leaf) leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """Return the positive class log odds for each column of a (feature, example) array."""
        total = np.zeros(values.shape[1])
        bit_weights = 1 << np.arange(self.features.shape[1])[::-1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            total += leaves[bit_weights @ (values[features] > thresholds[:, None])]
        return total


def fit_boosted_trees(
    values: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 100,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2_reg: float = 3.0,
    feature_fraction: float = 0.3,
) -> BoostedTrees:
    """Fit by Newton boosting of log loss on quantile bins, with influence trimming (Friedman 2001).

    Each level samples a random `feature_fraction` of the features, so the ensemble learns several
    independent signals and stays robust when one is missing.
    """
    quantiles = np.linspace(0, 1, N_BINS - 1, endpoint=False)
    bin_edges = [
        np.unique(np.quantile(row, quantiles, method="lower")) for row in values
    ]
    binned = [
        np.searchsorted(edges, row).astype(np.uint8)
        for edges, row in zip(bin_edges, values)
    ]
    model = BoostedTrees(
        np.zeros((n_trees, depth), int),
        np.zeros((n_trees, depth), values.dtype),
        np.zeros((n_trees, 1 << depth)),
    )
    rng = np.random.default_rng(0)
    log_odds = np.zeros(len(labels))
    for tree in range(n_trees):
        predicted = sigmoid(log_odds)
        grad_stats = labels - predicted, predicted * (1 - predicted)
        leaf, active = np.zeros(len(labels), int), np.flatnonzero(
            np.abs(grad_stats[0]) > INFLUENCE_TRIM_THRESHOLD
        )
        active_stats = [stat[active] for stat in grad_stats]
        for level in range(depth):
            sampled_features = rng.permutation(len(values))[
                : max(1, round(feature_fraction * len(values)))
            ]
            hist_offsets = leaf[active] * N_BINS
            splits = [
                _find_best_split(
                    hist_offsets + binned[f][active],
                    len(bin_edges[f]),
                    active_stats,
                    level,
                    l2_reg,
                )
                for f in sampled_features
            ]
            (_, split_bin), feature = max(zip(splits, sampled_features))
            model.features[tree, level], model.thresholds[tree, level] = (
                feature,
                bin_edges[feature][split_bin],
            )
            leaf = 2 * leaf + (binned[feature] > split_bin)
        gradient, hessian = (np.bincount(leaf, stat, 1 << depth) for stat in grad_stats)
        model.leaves[tree] = learning_rate * gradient / (hessian + l2_reg)
        log_odds += model.leaves[tree, leaf]
    return model


def _find_best_split(
    hist_indices, n_edges: int, grad_stats, level: int, l2_reg: float
) -> tuple[float, int]:
    """Return the best split's gain and bin. Ties go to the middle one, for the widest margin."""
    gradient, hessian = (
        np.bincount(hist_indices, stat, N_BINS << level)
        .reshape(-1, N_BINS)
        .cumsum(axis=1)
        for stat in grad_stats
    )
    right_gains = (gradient[:, -1:] - gradient) ** 2 / (
        hessian[:, -1:] - hessian + l2_reg
    )
    gains = (gradient**2 / (hessian + l2_reg) + right_gains).sum(axis=0)[:n_edges]
    best_bins = np.flatnonzero(gains == gains.max())
    return gains.max(), best_bins[len(best_bins) // 2]
