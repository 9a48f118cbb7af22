"""Detect maximal periodic runs (tandem repeats) in text, as seen in looping model output and spam.

In a run of period q, many consecutive words equal the word q positions later. Each period is
therefore probed only at a stride that grows with q, for O(n log n) probes in total. A probe is
extended to its full run with two O(1) longest common extension (LCE) queries, forward and backward.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from notevigil.functions.batches import to_lists
from notevigil.llm.extensions import LongestCommonExtensionIndex
from notevigil.llm.tables import PassthroughColumns
from notevigil.llm.words import per_text, concat_ranges

# Approximate number of probes a task evaluates per batch.
PROBES_AT_ONCE = 1 << 19

RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"

# The run with the most repeats, compared exactly. Ties go to the first; null if there are no runs.
MOST_REPEATED_RUN_SQL = """aggregate(runs, get(runs, 0),
    (best, run) -> if(run.length * best.period > best.length * run.period, run, best))"""


@dataclass(frozen=True)
class RunRule:
    """Minimum size of a run: `min_words` words and `min_repeats` repetitions of its period."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("a run goes through its period at least twice")

    def spacing(self, periods: np.ndarray) -> np.ndarray:
        """Return the minimum number of consecutive words that must match one period later."""
        return np.maximum(self.min_words, self.min_repeats * periods) - periods


def find_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Add `n_words`, `runs` and `collapsed` (the text with each run reduced to one period).

    A run is a maximal periodic span of words, with a zero-based `start`, a `length` and its
    smallest `period`. Word comparison is exact and case-sensitive. Runs may overlap or nest, and
    are sorted by start, then period. `collapsed` drops every word that falls after the first period
    of any run containing it, and joins the rest with single spaces.

    Null or blank text has no words or runs and collapses to an empty string. Texts are processed
    without truncation or a shuffle, in O(n log n) time. Duplicate rows get identical results, and
    empty input gives empty output. Existing columns with the output names are overwritten; all
    others pass through.
    """
    passthrough = PassthroughColumns(docs, "text")
    result_col = per_text(
        lambda texts: _find_and_collapse_runs(texts, rule), _RESULT_SCHEMA
    )
    df = passthrough.rows.withColumn("found", result_col).select("*", "found.*")
    return passthrough.restore(df, "n_words", "runs", "collapsed")


def _find_and_collapse_runs(texts: pa.Array, rule: RunRule) -> pa.Array:
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    text_ids = np.asarray(pc.list_parent_indices(tokens).filter(is_word))
    counts = np.bincount(text_ids, minlength=len(texts))

    # Concatenate the texts with a unique sentinel before each, so runs cannot cross text boundaries.
    positions = np.arange(len(words)) + text_ids + 1
    offsets = np.cumsum(counts + 1) - counts
    symbols = len(words) + np.arange(len(words) + len(texts))
    symbols[positions] = words.dictionary_encode().indices
    start, length, period = find_maximal_runs(symbols + 1, offsets, counts, rule)

    coverage_deltas = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(coverage_deltas, start + period, 1)
    np.add.at(coverage_deltas, start + length, -1)
    keep_mask = np.cumsum(coverage_deltas)[positions] == 0
    collapsed_words = to_lists(
        words.filter(keep_mask), np.bincount(text_ids[keep_mask], minlength=len(texts))
    )

    run_text_ids = np.searchsorted(offsets, start, "right") - 1
    runs = pa.StructArray.from_arrays(
        [start - offsets[run_text_ids], length, period], RUN_FIELDS
    )
    columns = [counts, to_lists(runs, np.bincount(run_text_ids, minlength=len(texts)))]
    return pa.StructArray.from_arrays(
        [*columns, pc.binary_join(collapsed_words, " ")],
        ["n_words", "runs", "collapsed"],
    )


def find_maximal_runs(
    symbols: np.ndarray, offsets: np.ndarray, counts: np.ndarray, rule: RunRule
) -> np.ndarray:
    """Return rows of run starts, lengths and periods for texts of `counts` symbols at `offsets`."""
    forward_lce = LongestCommonExtensionIndex(symbols)
    backward_lce = LongestCommonExtensionIndex(symbols[::-1])
    run_batches = [np.empty((3, 0), np.int64)]
    for probes, periods in _generate_probe_batches(offsets, counts, rule):
        is_match = symbols[probes] == symbols[probes + periods]
        probes = probes[is_match]
        periods = periods[is_match]
        backward_len = backward_lce.lengths(
            len(symbols) - probes, len(symbols) - probes - periods
        )
        match_len = backward_len + forward_lce.lengths(probes, probes + periods)
        spacing = rule.spacing(periods)
        # Emit each run only from the first probe inside it.
        emit_mask = (backward_len < spacing) & (match_len >= spacing)
        run_batches.append(
            np.stack([probes - backward_len, match_len + periods, periods])[
                :, emit_mask
            ]
        )
    runs = np.hstack(run_batches)
    # Deduplicate, keeping the first: a run also matches multiples of its period, probed later.
    runs = runs[:, np.unique(runs[0] * len(symbols) + runs[1], return_index=True)[1]]
    return np.ascontiguousarray(runs[:, np.lexsort((runs[2], runs[0]))])


def _generate_probe_batches(
    offsets: np.ndarray, counts: np.ndarray, rule: RunRule
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (positions, periods) that probe every run at least once."""
    n_periods = np.where(counts >= rule.min_words, counts // rule.min_repeats, 0)
    text_ids = np.repeat(np.arange(len(counts)), n_periods)
    periods = concat_ranges(np.ones_like(n_periods), n_periods)
    spacing = rule.spacing(periods)
    n_probes = (counts[text_ids] - periods) // spacing
    split_points = np.flatnonzero(np.diff(np.cumsum(n_probes) // PROBES_AT_ONCE)) + 1
    for batch in np.split(np.arange(len(periods)), split_points):
        period_idx = np.repeat(batch, n_probes[batch])
        probe_num = concat_ranges(np.ones_like(batch), n_probes[batch])
        yield offsets[text_ids[period_idx]] + probe_num * spacing[
            period_idx
        ] - 1, periods[period_idx]
