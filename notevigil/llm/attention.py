"""A small NumPy causal self-attention language model: one head, one block, hierarchical softmax."""

from __future__ import annotations

import heapq
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from notevigil.llm.fitting import Adagrad, put_rows
from notevigil.llm.words import concat_ranges

# Softmax skips max subtraction while the sums of exponentials stay within this factor of 1.
MAX_SAFE_EXP_SUM = 1e15

# Tall matrices are multiplied in blocks of this many rows, for which BLAS has faster kernels.
MATMUL_BLOCK_ROWS = 512


@dataclass(frozen=True)
class ModelConfig:
    """Model and sliding window dimensions.

    A window has `context + stride` inputs and predicts the next token at its last `stride`
    positions. Windows advance by `stride`, so each token is predicted once, from more than
    `context` preceding tokens.
    """

    embedding: int = 16
    hidden: int = 16
    context: int = 8
    stride: int = 16
    branching: int = 32

    def windows(self, sequences: list[np.ndarray], end: int) -> tuple[np.ndarray, ...]:
        """Return token id windows, a mask of non-padding targets, and each window's sequence index.

        The end-of-sequence id `end` is the last target of every sequence and also its left padding.
        """
        n_targets = np.array([len(ids) + 1 for ids in sequences])
        n_windows = -(-n_targets // self.stride)
        starts = np.r_[0, np.cumsum(n_windows * self.stride + self.context + 1)]
        stream = np.full(starts[-1], end, np.min_scalar_type(end))
        for start, ids in zip(starts + self.context + 1, sequences):
            stream[start : start + len(ids)] = ids
        seq_indices = np.repeat(np.arange(len(sequences)), n_windows)
        offsets = concat_ranges(np.zeros_like(n_windows), n_windows) * self.stride
        windows = sliding_window_view(stream, self.context + self.stride + 1)[
            starts[seq_indices] + offsets
        ]
        return (
            windows,
            np.arange(self.stride) < (n_targets[seq_indices] - offsets)[:, None],
            seq_indices,
        )


class TreePaths(NamedTuple):
    """The Huffman paths below the root for a batch of targets, ordered by level and then node."""

    rows: np.ndarray
    branches: np.ndarray
    nodes: np.ndarray
    """The distinct nodes visited; `runs` slices the path steps by node, and `levels` by depth."""
    runs: list[slice]
    levels: list[slice]


def build_huffman_paths(
    counts: np.ndarray, branching: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a Huffman tree over token ids, so frequent tokens need only a few small softmaxes.

    Returns (level, id) arrays of the node visited (padded with -1) and the branch taken, plus each
    branch's log prior within its node. Padding branches get near-zero weight. The root is last.
    """
    padding = [1e-100] * (-(len(counts) - 1) % (branching - 1))
    heap = [(count, [leaf]) for leaf, count in enumerate([*counts.tolist(), *padding])]
    heapq.heapify(heap)
    paths: list[list[tuple[int, int]]] = [[] for _ in heap]
    branch_counts = []
    while len(heap) > 1:
        sizes, groups = zip(*(heapq.heappop(heap) for _ in range(branching)))
        for branch, leaves in enumerate(groups):
            for leaf in leaves:
                paths[leaf].append((len(branch_counts), branch))
        branch_counts.append(sizes)
        heapq.heappush(
            heap, (sum(sizes), [leaf for leaves in groups for leaf in leaves])
        )
    depth = max(map(len, paths))
    steps = np.full(
        (len(paths), depth + 1, 2),
        -1,
        np.min_scalar_type(-len(branch_counts) - branching),
    )
    for padded, path in zip(steps, paths):
        padded[: len(path)] = path[::-1]
    nodes, branches = steps[: len(counts)].T.copy()
    return (
        nodes,
        branches,
        np.log(branch_counts / np.sum(branch_counts, axis=1, keepdims=True)),
    )


class AttentionModel:
    """Predicts the next token by attending over the preceding tokens in a window.

    With a single head, the key projection folds into the query matrix and the value projection into
    the feed-forward layer. Positions are encoded as a learned relative position bias. The model is
    initialised to the unigram distribution of `counts`, whose last id is the end-of-sequence token.
    """

    def __init__(
        self, counts: np.ndarray, config: ModelConfig = ModelConfig(), seed: int = 0
    ):
        self.shape, self.end = config, len(counts) - 1
        self.nodes, self.branches, log_priors = build_huffman_paths(
            counts + 0.1, config.branching
        )
        width = config.context + config.stride
        self.distance = np.arange(config.context, width)[:, None] - np.arange(width)
        normal = np.random.default_rng(seed).normal
        scale = config.embedding**-0.5
        weights = {
            "embeddings": normal(0, 0.3, (len(counts), config.embedding)),
            "query": normal(0, scale, (config.embedding, config.embedding)),
            "recency": -np.log1p(np.arange(width)) * 2,
            "from_token": normal(0, scale, (config.embedding, config.hidden)),
            "from_context": normal(0, scale, (config.embedding, config.hidden)),
            "choices": normal(
                0, 0.01, (len(log_priors), config.hidden, config.branching)
            ),
        }
        # The last hidden unit is fixed at 1, so its weights act as the output layer's biases.
        weights["choices"][:, -1] = log_priors
        self.weights = {
            name: array.astype(np.float32) for name, array in weights.items()
        }

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target as a (window, stride) array."""
        hidden = self._attend(windows)[-1]
        targets = self._targets(windows)
        paths = self._descend(targets, np.arange(len(targets)))
        states = hidden.take(paths.rows, axis=0)
        root_log_probs = _compute_log_probs(
            *self._root_odds(hidden), self.branches[0].take(targets)
        )
        path_log_probs = _compute_log_probs(
            *self._odds_below(states, paths), paths.branches
        )
        return (
            root_log_probs + np.bincount(paths.rows, path_log_probs, len(targets))
        ).reshape(len(windows), -1)

    def learn(
        self, windows: np.ndarray, target_mask: np.ndarray, optimiser: Adagrad
    ) -> None:
        """Run one gradient descent step on the negative log likelihood of non-padding targets."""
        weights, config = self.weights, self.shape
        inputs, keys, tokens, queries, attention, context, hidden = self._attend(
            windows
        )
        grad_hidden = self._learn_choices(
            hidden, self._targets(windows), target_mask.ravel(), optimiser
        )
        grad_hidden *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        grad_context = _blocked_matmul(grad_hidden, weights["from_context"].T)
        expected_grad = _row_sums(grad_context * context).reshape(len(windows), -1, 1)
        grad_context = grad_context.reshape(queries.shape)
        grad_scores = grad_context @ keys
        grad_scores -= expected_grad
        grad_scores *= attention
        grad_queries = (grad_scores @ inputs).reshape(tokens.shape)
        grad_inputs = attention.transpose(0, 2, 1) @ grad_context
        grad_inputs += grad_scores.transpose(0, 2, 1) @ queries
        grad_tokens = _blocked_matmul(grad_hidden, weights["from_token"].T)
        grad_tokens += _blocked_matmul(grad_queries, weights["query"].T)
        grad_inputs[:, config.context :] += grad_tokens.reshape(queries.shape)

        grad_position_bias = np.ones(
            len(windows), grad_scores.dtype
        ) @ grad_scores.reshape(len(windows), -1)
        optimiser.step(
            "recency", np.bincount(np.abs(self.distance).ravel(), grad_position_bias)
        )
        optimiser.step("query", _blocked_transpose_matmul(tokens, grad_queries))
        optimiser.step("from_token", _blocked_transpose_matmul(tokens, grad_hidden))
        optimiser.step("from_context", _blocked_transpose_matmul(context, grad_hidden))
        grad_embeddings = grad_inputs.reshape(-1, config.embedding)
        optimiser.step_lookups("embeddings", grad_embeddings, windows[:, :-1].ravel())

    def _targets(self, windows: np.ndarray) -> np.ndarray:
        return windows[:, self.shape.context + 1 :].astype(np.intp).ravel()

    def _attend(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the forward pass activations, ending with the hidden state for each target."""
        weights = self.weights
        inputs = weights["embeddings"].take(windows[:, :-1], axis=0)
        keys = inputs.transpose(0, 2, 1).copy()
        tokens = inputs[:, self.shape.context :].reshape(-1, self.shape.embedding)
        queries = _blocked_matmul(tokens, weights["query"]).reshape(
            len(windows), self.shape.stride, -1
        )
        causal_bias = np.where(
            self.distance >= 0, weights["recency"][self.distance], -np.inf
        )

        def compute_scores() -> np.ndarray:
            products = queries @ keys
            return np.add(products, causal_bias, out=products)

        attention, sums = _compute_softmax_terms(compute_scores)
        attention /= sums.reshape(len(windows), -1, 1)
        context = (attention @ inputs).reshape(tokens.shape)
        hidden = _blocked_matmul(tokens, weights["from_token"])
        hidden += _blocked_matmul(context, weights["from_context"])
        np.tanh(hidden, out=hidden)[:, -1] = 1
        return inputs, keys, tokens, queries, attention, context, hidden

    def _descend(self, targets: np.ndarray, rows: np.ndarray) -> TreePaths:
        steps, ids = [], targets.take(rows)
        for nodes, branches in zip(self.nodes[1:], self.branches[1:]):
            current_nodes = nodes.take(ids)
            (active,) = (current_nodes >= 0).nonzero()
            active = active.take(current_nodes.take(active).argsort(kind="stable"))
            rows, ids = rows.take(active), ids.take(active)
            steps.append((rows, branches.take(ids), current_nodes.take(active)))
            if not len(rows):
                break
        rows, branches, nodes = map(np.concatenate, zip(*steps))
        run_starts = np.flatnonzero(
            np.concatenate([nodes[:1] >= 0, nodes[1:] != nodes[:-1]])
        )
        level_edges = accumulate((len(step[0]) for step in steps), initial=0)
        runs = _edges_to_slices([*run_starts.tolist(), len(rows)])
        return TreePaths(
            rows,
            branches,
            nodes.take(run_starts),
            runs,
            _edges_to_slices(list(level_edges)),
        )

    def _root_odds(self, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _compute_softmax_terms(
            lambda: _blocked_matmul(hidden, self.weights["choices"][-1])
        )

    def _odds_below(
        self, states: np.ndarray, paths: TreePaths
    ) -> tuple[np.ndarray, np.ndarray]:
        def compute_logits() -> np.ndarray:
            logits = np.empty((len(states), self.shape.branching), states.dtype)
            node_weights = self.weights["choices"]
            for node, run in zip(paths.nodes.tolist(), paths.runs):
                states[run].dot(node_weights[node], logits[run])
            return logits

        return _compute_softmax_terms(compute_logits)

    def _learn_choices(
        self, hidden, targets, target_mask, optimiser: Adagrad
    ) -> np.ndarray:
        """Update the node weights on the targets' paths and return the hidden state gradient."""
        grad_logits = _compute_softmax_gradient(
            *self._root_odds(hidden), self.branches[0].take(targets)
        )
        grad_logits[np.flatnonzero(~target_mask)] = 0
        grad_hidden = _blocked_matmul(grad_logits, self.weights["choices"][-1].T)
        optimiser.step(
            "choices",
            _blocked_transpose_matmul(hidden, grad_logits)[None],
            slice(-1, None),
        )

        paths = self._descend(targets, np.flatnonzero(target_mask))
        states = hidden.take(paths.rows, axis=0)
        grad_logits = _compute_softmax_gradient(
            *self._odds_below(states, paths), paths.branches
        )
        grad_states = np.empty_like(states)
        # Starts as a copy of each node's weights, read once and then overwritten by their gradient.
        grad_nodes = self.weights["choices"].take(paths.nodes, axis=0)
        for matrix, run in zip(grad_nodes, paths.runs):
            node_grad_logits = grad_logits[run]
            node_grad_logits.dot(matrix.T, grad_states[run])
            states[run].T.dot(node_grad_logits, matrix)
        optimiser.step("choices", grad_nodes, paths.nodes)
        for level in paths.levels:
            summed = grad_hidden.take(paths.rows[level], axis=0)
            summed += grad_states[level]
            put_rows(grad_hidden, paths.rows[level], summed)
        return grad_hidden


def _compute_softmax_terms(
    compute_logits: Callable[[], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return exp(logits) and its row sums. For speed, subtract the max only for extreme logits."""
    with np.errstate(over="ignore", invalid="ignore"):
        terms = compute_logits()
        sums = _row_sums(np.exp(terms, out=terms))
    if (
        not 1 / MAX_SAFE_EXP_SUM
        < sums.min(initial=1)
        <= sums.max(initial=1)
        < MAX_SAFE_EXP_SUM
    ):
        terms = compute_logits()
        sums = _row_sums(np.exp(terms - terms.max(axis=-1, keepdims=True), out=terms))
    return terms, sums


def _get_flat_indices(exp_logits: np.ndarray, branches: np.ndarray) -> np.ndarray:
    return np.arange(0, exp_logits.size, exp_logits.shape[1]) + branches


def _compute_log_probs(
    exp_logits: np.ndarray, sums: np.ndarray, branches: np.ndarray
) -> np.ndarray:
    return np.log(
        np.maximum(
            exp_logits.take(_get_flat_indices(exp_logits, branches)) / sums,
            np.finfo(exp_logits.dtype).tiny,
        )
    )


def _compute_softmax_gradient(
    exp_logits: np.ndarray, sums: np.ndarray, branches: np.ndarray
) -> np.ndarray:
    """Return the cross-entropy gradient with respect to the logits, overwriting `exp_logits`."""
    exp_logits /= sums[:, None]
    np.subtract.at(
        exp_logits.ravel(),
        _get_flat_indices(exp_logits, branches),
        exp_logits.dtype.type(1),
    )
    return exp_logits


def _split_row_blocks(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    split_index = len(matrix) - len(matrix) % MATMUL_BLOCK_ROWS
    return (
        matrix[:split_index].reshape(-1, MATMUL_BLOCK_ROWS, matrix.shape[1]),
        matrix[split_index:],
    )


def _blocked_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = np.empty((len(left), right.shape[1]), left.dtype)
    right = right.copy()
    for rows, result in zip(_split_row_blocks(left), _split_row_blocks(product)):
        np.matmul(rows, right, out=result)
    return product


def _blocked_transpose_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    (left_blocks, left_rest), (right_blocks, right_rest) = _split_row_blocks(
        left
    ), _split_row_blocks(right)
    return (left_blocks.transpose(0, 2, 1) @ right_blocks).sum(
        axis=0
    ) + left_rest.T @ right_rest


def _row_sums(array: np.ndarray) -> np.ndarray:
    return array.reshape(-1, array.shape[-1]) @ np.ones(array.shape[-1], array.dtype)


def _edges_to_slices(edges: list[int]) -> list[slice]:
    return list(map(slice, edges, edges[1:]))
