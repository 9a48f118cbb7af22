"""Candidate dependency arcs for a batch of sentences: feature extraction and tree decoding."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from notevigil.functions.batches import flat_values, list_sizes, positions

# A token can attach to a neighbour within the window, attach to the sentence root at any distance,
# or be the root itself. This keeps the cost linear in sentence length.
WINDOW = 20
OFFSETS = np.array([*sorted(range(-WINDOW, WINDOW + 1), key=abs)[1:], 0, 0])
FAR, ROOT = 2 * WINDOW, 2 * WINDOW + 1

# Each template lists attributes of the dependent, head and arc (after McDonald et al. 2005).
# `pos+1` is the next token's tag. Among runs of equal tags, `lead` is the word before the token's
# run, and `lead2` is the word before the previous run. `nth` and `more` count the sentence's
# earlier and later tokens with the same tag.
FEATURE_TEMPLATES = (
    ("pos", "pos", "length"),
    ("pos", "pos", "side"),
    ("word", "pos", "side"),
    ("pos", "word", "side"),
    ("word", "word", "side"),
    ("pos pos+1", "pos pos-1", "side"),
    ("pos pos-1", "pos pos+1", "side"),
    ("pos pos+1", "pos pos+1", "length"),
    ("pos pos-1", "pos pos-1", "length"),
    ("pos word-1", "pos", "side"),
    ("pos word+1", "pos", "side"),
    ("pos", "pos word-1", "side"),
    ("pos", "pos word+1", "side"),
    ("word", "pos pos+1", "side"),
    ("pos lead pos+1", "pos pos+1", "side"),
    ("pos lead2 pos+1", "pos", "side"),
    ("pos nth more", "pos nth more", "side"),
)

_ARC_DIRECTIONS = np.r_[OFFSETS[:FAR] > 0, 2, 3].astype(np.uint64)
_LENGTH_BUCKETS = np.searchsorted([1, 2, 3, 4, 6, 10], np.abs(OFFSETS)).astype(
    np.uint64
)
_OPTION_FEATURES = {
    "side": _ARC_DIRECTIONS,
    "length": _ARC_DIRECTIONS + 4 * _LENGTH_BUCKETS,
}


@cache
def _compute_salt(*names: str) -> np.uint64:
    digest = hashlib.blake2b("/".join(names).encode(), digest_size=8).digest()
    return np.uint64(int.from_bytes(digest) | 1)


class CandidateArcs:
    """Candidate (`dependent`, `option`) pairs for sentences given as hashed word and tag lists."""

    def __init__(self, words: pa.Array, tags: pa.Array):
        sizes = list_sizes(words)
        self._sizes = sizes[sizes > 0]
        self.position = positions(sizes)
        self._length = np.repeat(sizes, sizes)
        self._words, self._tags = (
            flat_values(column).view(np.uint64) for column in (words, tags)
        )
        head_position = self.position[:, None] + OFFSETS
        is_valid = (head_position >= 0) & (head_position < self._length[:, None])
        is_valid[:, FAR] = (
            np.maximum(self.position, self._length - 1 - self.position) > WINDOW
        )
        self.dependent, self.option = np.nonzero(is_valid)

    def features(self) -> Iterator[tuple[np.ndarray | slice, np.ndarray]]:
        """For each feature, yield the indices of the arcs it applies to and their 64-bit keys."""
        dependent = self.dependent
        head = self.dependent + OFFSETS[self.option]
        attrs = self._facts()

        def hash_template(*template: str) -> np.ndarray:
            dependent_hash, head_hash = (
                sum(
                    attrs[attr] * _compute_salt(*template, role, attr)
                    for attr in spec.split()
                )
                for role, spec in zip(("dependent", "head"), template)
            )
            option_hash = (_OPTION_FEATURES[template[2]] + 1) * _compute_salt(*template)
            return (
                dependent_hash[dependent] + head_hash[head] + option_hash[self.option]
            )

        for template in FEATURE_TEMPLATES:
            yield slice(None), hash_template(*template).view(np.int64)

        # Features for the tags between an arc's endpoints; FAR and ROOT use the whole sentence.
        sent_start = dependent - self.position[dependent]
        is_near = self.option < FAR
        low = np.where(is_near, np.minimum(dependent, head) + 1, sent_start)
        high = np.where(
            is_near, np.maximum(dependent, head), sent_start + self._length[dependent]
        )
        endpoint_hash = hash_template("pos", "pos", "side", "passing")
        for tag in np.unique(self._tags):
            prefix_counts = np.r_[0, np.cumsum(self._tags == tag)]
            count = np.minimum(prefix_counts[high] - prefix_counts[low], 2).astype(
                np.uint64
            )
            arc_idx = np.flatnonzero(count)
            yield arc_idx, (endpoint_hash[arc_idx] + count[arc_idx] * tag).view(
                np.int64
            )

    def _facts(self) -> dict[str, np.ndarray]:
        token = np.arange(len(self.position))
        sent_start = token - self.position

        def gather_in_sentence(values: np.ndarray, idx: np.ndarray) -> np.ndarray:
            return values.take(idx, mode="clip") * (
                (sent_start <= idx) & (idx < sent_start + self._length)
            )

        attrs = {"word": self._words, "pos": self._tags}
        for name, offset in (("word", -1), ("word", 1), ("pos", -1), ("pos", 1)):
            attrs[f"{name}{offset:+}"] = gather_in_sentence(attrs[name], token + offset)
        is_run_start = (self.position == 0) | (self._tags != attrs["pos-1"])
        run_starts = np.r_[0, np.flatnonzero(is_run_start)]
        run_id = np.cumsum(is_run_start)
        attrs["lead"], attrs["lead2"] = (
            gather_in_sentence(self._words, run_starts[run_id - n] - 1) for n in (0, 1)
        )

        group_key = self._tags + sent_start.astype(np.uint64)
        order = np.argsort(group_key, kind="stable")
        sizes = np.unique(group_key, return_counts=True)[1]
        attrs["nth"], attrs["more"] = np.zeros((2, len(token)), np.uint64)
        attrs["nth"][order] = np.minimum(positions(sizes), 2)
        attrs["more"][order] = np.minimum(
            np.repeat(sizes, sizes) - 1 - positions(sizes), 2
        )
        return attrs

    def taken(self, heads: np.ndarray) -> np.ndarray:
        """Return a mask of the arcs in the given trees. A non-candidate head matches no arc."""
        head = heads[self.dependent]
        offset = head - self.position[self.dependent]
        is_far = (np.abs(offset) > WINDOW) & (heads[self.dependent + offset] < 0)
        matches_head = np.where(
            self.option == FAR, is_far, offset == OFFSETS[self.option]
        )
        return np.where(head < 0, self.option == ROOT, matches_head)

    def trees(self, scores: np.ndarray) -> np.ndarray:
        """Decode one tree per sentence and return each token's head position (-1 for the root).

        The root is the token with the largest margin of root score over best head score. All other
        tokens take their highest-scoring head. Each cycle is then broken by reassigning the head
        that loses the least score, until no cycles remain.
        """
        token = np.arange(len(self.position))
        arc_scores = np.full((len(token), len(OFFSETS)), -np.inf)
        arc_scores[self.dependent, self.option] = scores
        arc_scores, root_scores = arc_scores[:, :ROOT], arc_scores[:, ROOT]
        roots = _argmin_by_group(
            token - self.position, arc_scores.max(axis=1) - root_scores
        )
        root = np.repeat(roots, self._sizes)
        candidates = np.column_stack([token[:, None] + OFFSETS[:FAR], root])
        selected = arc_scores.argmax(axis=1)
        while True:
            heads = np.where(token == root, root, candidates[token, selected])
            # Pointer jumping ends at the root or on a cycle, identified by its lowest token index.
            ancestor, min_token = heads, token
            for _ in range(int(self._sizes.max(initial=0)).bit_length()):
                ancestor, min_token = ancestor[ancestor], np.minimum(
                    min_token, min_token[ancestor]
                )
            cycle_nodes = np.unique(ancestor[ancestor != root])
            component = min_token[ancestor]
            if not len(cycle_nodes):
                return np.where(
                    token == root, -1, heads - token + self.position
                ).astype(np.int32)
            exits_component = (
                component.take(candidates[cycle_nodes], mode="clip")
                != component[cycle_nodes, None]
            )
            exit_scores = np.where(exits_component, arc_scores[cycle_nodes], -np.inf)
            cost = arc_scores[cycle_nodes, selected[cycle_nodes]] - exit_scores.max(
                axis=1
            )
            reattach_idx = _argmin_by_group(component[cycle_nodes], cost)
            selected[cycle_nodes[reattach_idx]] = exit_scores[reattach_idx].argmax(
                axis=1
            )


def _argmin_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum in each group, ordered by group."""
    order = np.lexsort((values, groups))
    return order[np.unique(groups[order], return_index=True)[1]]
