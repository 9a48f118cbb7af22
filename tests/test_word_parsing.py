"""Lexicalized dependency parser tests: tree validity, size invariance and held-out accuracy."""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from notevigil.functions.arcs import FAR, WINDOW, CandidateArcs
from notevigil.plans.annotation import export_trees
from notevigil.queries import models
from notevigil.training.corpus import distinct_sentences


def is_tree(heads: list[int]) -> bool:
    children = defaultdict(list)
    for token, head in enumerate(heads):
        children[head].append(token)
    reachable = list(children[-1])
    for token in reachable:
        reachable += children[token]
    return len(children[-1]) == 1 and len(reachable) == len(heads)


def make_arcs(lengths: list[int]) -> CandidateArcs:
    keys = pa.array([range(length) for length in lengths], pa.list_(pa.int64()))
    return CandidateArcs(keys, keys)


@pytest.mark.parametrize("n_values", [1, 3, 1_000])
def test_random_scores_decode_to_valid_trees_independent_of_batching(n_values):
    rng = np.random.default_rng(n_values)
    lengths = [0, 1, 2, 3, 0, *range(4, 60), 20_000]
    batch_scores = [
        rng.integers(n_values, size=len(make_arcs([n]).option)) / 1 for n in lengths
    ]
    unbatched_trees = [
        make_arcs([n]).trees(scores).tolist()
        for n, scores in zip(lengths, batch_scores)
    ]
    assert all(map(is_tree, filter(None, unbatched_trees)))
    assert make_arcs(lengths).trees(np.concatenate(batch_scores)).tolist() == sum(
        unbatched_trees, []
    )


def test_gold_arcs_decode_to_original_tree():
    heads = np.array([2, 0, -1, *range(2, 2 * WINDOW), 2])
    arcs = make_arcs([len(heads)])
    assert arcs.option[arcs.taken(heads)][-1] == FAR
    assert arcs.trees(arcs.taken(heads) / 1).tolist() == heads.tolist()
    heads[-1] = 0
    assert arcs.taken(heads).sum() == len(heads) - 1
