"""Detect benchmark contamination in documents using approximate matching with a q-gram filter.

By the q-gram lemma, a passage of m characters that matches a text with at most k edits shares at
least m + 1 - (k + 1) q of its q-grams with that text, on k + 1 adjacent diagonals (Jokinen and
Ukkonen 1991). Shared q-grams are counted in overlapping diagonal bands (Rasmussen et al. 2006), and
only bands that reach this threshold are aligned. The filter has no false negatives within the edit
budget. Items too short for the lemma to allow any edits are matched exactly.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from notevigil.functions.batches import to_lists
from notevigil.llm.tables import PassthroughColumns
from notevigil.llm.words import per_text, concat_ranges
from notevigil.operators.frames import aggregate_by
from notevigil.operators.joins import LookupTable
from notevigil.sources.scratch import stage

# Maximum benchmark characters per broadcast index. Larger benchmarks are searched block by block.
BLOCK_CHARS = 2_000_000

# Per-task batch sizes: q-gram hits to sort (approximate) and bands to align.
HITS_AT_ONCE, BANDS_AT_ONCE = 1 << 20, 4096

LEAKS_SCHEMA = "array<struct<item_id:bigint,begin:int,end:int,edits:int>>"

_SPACE = ord(" ")

# Start of the Thai Unicode block. Scripts below this code point separate words with spaces.
_UNSPACED_SCRIPTS_START = 0x0E00


@dataclass(frozen=True)
class MatchRule:
    """Matching thresholds for leak detection.

    Items are split into passages of `passage_chars` with 50% overlap, so partial copies are also
    detected. A shorter item is a single passage. Each passage allows `error_rate` edits per
    character, rounded down and capped so that at least one q-gram stays intact. An item shorter
    than 2 * `q` characters must therefore match exactly, and must also lie on word boundaries.
    """

    passage_chars: int = 72
    error_rate: float = 0.09
    q: int = 9

    def __post_init__(self):
        if not (1 < self.q <= self.passage_chars // 2 and self.error_rate >= 0):
            raise ValueError("expected 1 < q <= passage_chars / 2, and error_rate >= 0")
        if self.max_edits(self.passage_chars) < int(
            self.passage_chars * self.error_rate
        ):
            raise ValueError(
                "so many edits could destroy every q-gram; lower q or error_rate"
            )

    def max_edits(self, lengths):
        """Return the maximum edit distance allowed for each passage length."""
        return np.minimum(lengths * self.error_rate, lengths // self.q - 1).astype(
            np.int64
        )

    def least_shared(self, lengths):
        """Return the q-gram lemma's minimum number of shared q-grams for each passage length."""
        return lengths + 1 - (self.max_edits(lengths) + 1) * self.q


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add `leaks` and `contaminated` columns by matching a benchmark of (`item_id`, `text`).

    Before matching, texts are lowercased and each run of non-alphanumeric characters is collapsed
    to one space. A leak is a document span covered by matching passages of one item. `begin` and
    `end` are code point offsets in the original document, and `edits` is the minimum edit distance
    among those passages. Documents are scanned in full once per `block_chars` of benchmark text and
    are never copied: only the leaks from each block are materialised.

    Documents and items with no alphanumeric characters never match. A null `item_id` is reported as
    null. Duplicate documents get identical results, and duplicate items produce one leak. An empty
    benchmark marks every document as clean, and empty input returns no rows. Existing `leaks` and
    `contaminated` columns are overwritten, and all other columns pass through.
    """
    items = benchmark.select(col("item_id").cast("long"), "text").dropna(subset="text")
    n_blocks = (
        items.selectExpr("coalesce(sum(length(text)), 0)").first()[0] // block_chars + 1
    )
    passthrough = PassthroughColumns(docs, "text")
    if n_blocks == 1:
        df = passthrough.rows.withColumn(
            "leaks", _build_leaks_column(items.distinct(), rule)
        )
    else:
        df = _search_in_blocks(passthrough.rows, items, rule, n_blocks)
    df = df.withColumn("leaks", expr("sort_array(nvl(leaks, array()))"))
    df = df.withColumn("contaminated", F.size("leaks") > 0)
    return passthrough.restore(df, "contaminated", "leaks")


def _search_in_blocks(
    docs: DataFrame, items: DataFrame, rule: MatchRule, n_blocks: int
) -> DataFrame:
    """Run one job per benchmark block, so each Python worker holds only one index at a time."""
    digest = expr("unhex(sha2(text, 256)) AS digest")
    leak_dfs = []
    for block in range(n_blocks):
        block_items = items.filter(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block}"
        ).distinct()
        leaks = docs.select(
            "text", _build_leaks_column(block_items, rule).alias("leaks")
        )
        leak_dfs.append(
            stage(leaks.filter("size(leaks) > 0").select(digest, "leaks").distinct())
        )
    agg_expr = "flatten(collect_list(leaks)) AS leaks"
    leaks_by_digest = stage(
        aggregate_by(reduce(DataFrame.union, leak_dfs), ["digest"], agg_expr)
    )
    return LookupTable(leaks_by_digest, "digest").join(docs.select("*", digest))


def _build_leaks_column(items: DataFrame, rule: MatchRule) -> Column:
    index = items.sparkSession.sparkContext.broadcast(
        PassageIndex(items.toArrow(), rule)
    )
    return per_text(lambda texts: index.value.search(texts), LEAKS_SCHEMA)


@cache
def _build_normalisation_table() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    is_alnum = np.strings.isalnum(characters)
    table = np.full(len(characters), _SPACE, np.uint32)
    table[is_alnum] = np.strings.lower(characters[is_alnum]).astype("<U1").view("<u4")
    return table


class NormalisedTexts:
    """Concatenated normalised texts, padded with `gap` zeros so no match spans two texts."""

    def __init__(self, texts: list[str], gap: int):
        joined = (" " * gap).join(["", *texts, ""])
        codes = _build_normalisation_table().take(
            np.frombuffer(joined.encode("utf-32-le"), "<u4")
        )
        self.text_starts = np.cumsum([gap, *(len(text) + gap for text in texts)])
        codes[concat_ranges(self.text_starts - gap, np.full(len(texts) + 1, gap))] = 0
        self.origins = np.flatnonzero(
            (codes != _SPACE) | np.r_[False, codes[:-1] > _SPACE]
        )
        self.codes = codes[self.origins]

    def gram_hashes(self) -> Iterator[np.ndarray]:
        """Yield the q-gram hash at each position for q = 1, 2, ..., overwriting the same buffer."""
        hashes = np.zeros(len(self.codes), np.uint32)
        for offset in count():
            hashes = hashes[: max(len(self.codes) - offset, 0)]
            hashes += self.codes[offset:]
            hashes *= np.uint32(0x9E3779B1)
            yield hashes

    def gram_buckets(self, q: int, bits: int) -> np.ndarray:
        """Return the hash bucket of each q-gram. Collisions can only cause false positives."""
        return next(islice(self.gram_hashes(), q - 1, None)) >> np.uint32(32 - bits)

    def is_inside_word(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the characters just before and at each position are in the same word."""
        pair = self.codes.take([positions - 1, positions], mode="clip")
        return ((pair > _SPACE) & (pair < _UNSPACED_SCRIPTS_START)).all(axis=0)


class PassageIndex:
    """Inverted index from q-grams to their positions in benchmark passages."""

    def __init__(self, items: pa.Table, rule: MatchRule):
        self.rule = rule
        self.item_ids = items["item_id"].combine_chunks()
        self.width = int(rule.max_edits(rule.passage_chars)) + 1
        corpus = NormalisedTexts(items["text"].to_pylist(), self.width)
        self.codes = corpus.codes
        passages = np.array(list(self._passages(corpus)), np.int64).reshape(-1, 3)
        short = passages[passages[:, 2] < 2 * rule.q]
        passages = passages[passages[:, 2] >= 2 * rule.q]
        self.short_items = []
        for length, hashes in zip(
            range(1, short[:, 2].max(initial=0) + 1), corpus.gram_hashes()
        ):
            item, start, _ = short[short[:, 2] == length].T
            order = np.argsort(hashes[start])
            self.short_items.append(
                (length, hashes[start][order], item[order], start[order])
            )
        self.item, self.start, self.length = passages.T
        self.least_shared = rule.least_shared(self.length)

        n_grams = self.length - rule.q + 1
        positions = concat_ranges(self.start, n_grams)
        self.bits = min(len(positions).bit_length() + 5, 24)
        buckets = corpus.gram_buckets(rule.q, self.bits)[positions]
        order = np.argsort(buckets)
        self.hit_passage = np.repeat(np.arange(len(passages), dtype=np.int32), n_grams)[
            order
        ]
        self.hit_offset = (positions[order] - self.start[self.hit_passage]).astype(
            np.int32
        )
        self.first_hit = np.zeros((1 << self.bits) + 1, np.int32)
        np.add.at(self.first_hit, buckets + 1, 1)
        self.occurs = self.first_hit[1:] > 0
        np.cumsum(self.first_hit, out=self.first_hit)

    def _passages(self, corpus: NormalisedTexts) -> Iterator[tuple[int, int, int]]:
        size = self.rule.passage_chars
        starts = np.searchsorted(corpus.origins, corpus.text_starts)
        ends = starts[1:] - self.width
        ends -= corpus.codes[ends - 1] == _SPACE
        for item, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
            if end > start:
                for begin in [
                    *range(start, end - size, size // 2),
                    max(start, end - size),
                ]:
                    yield item, begin, min(size, end - start)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks found in each text."""
        corpus = NormalisedTexts(texts.to_pylist(), self.width)
        matches = [np.empty((4, 0), np.int64), *self._exact_matches(corpus)]
        for passages, diagonals in self._dense_bands(corpus):
            for start in range(0, len(passages), BANDS_AT_ONCE):
                batch = slice(start, start + BANDS_AT_ONCE)
                matches.append(
                    self._align(corpus.codes, passages[batch], diagonals[batch])
                )
        return self._merge(corpus, *np.hstack(matches))

    def _exact_matches(self, corpus: NormalisedTexts) -> Iterator[np.ndarray]:
        """Yield exact matches of short items as one (item, begin, end, edits) array per length."""
        for (length, keys, item, start), hashes in zip(
            self.short_items, corpus.gram_hashes()
        ):
            begin = np.flatnonzero(np.isin(hashes, keys))
            begin = begin[
                ~corpus.is_inside_word(begin) & ~corpus.is_inside_word(begin + length)
            ]
            low, high = (
                np.searchsorted(keys, hashes[begin], side) for side in ("left", "right")
            )
            begin, hits = np.repeat(begin, high - low), concat_ranges(low, high - low)
            steps = np.arange(length)[:, None]
            is_equal = (
                corpus.codes[begin + steps] == self.codes[start[hits] + steps]
            ).all(axis=0)
            yield np.stack([item[hits], begin, begin + length - 1, 0 * begin])[
                :, is_equal
            ]

    def _dense_bands(
        self, corpus: NormalisedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage and first diagonal of each band that meets the q-gram threshold.

        Diagonals are grouped into bins of `width`, and a band is two adjacent bins, so any k + 1
        adjacent diagonals are fully contained in one band.
        """
        buckets = corpus.gram_buckets(self.rule.q, self.bits)
        positions = np.flatnonzero(self.occurs.take(buckets))
        buckets = buckets[positions]
        hit_starts = self.first_hit[buckets]
        n_hits = self.first_hit[buckets + 1] - hit_starts
        max_span = self.rule.passage_chars + self.width
        starts = np.flatnonzero(
            np.diff(np.cumsum(n_hits) // HITS_AT_ONCE, prepend=-1)
        ).tolist()
        for start, stop in zip(starts, [*starts[1:], len(positions)]):
            batch = slice(start, stop + max_span)
            hits = concat_ranges(hit_starts[batch], n_hits[batch])
            diagonals = (
                np.repeat(positions[batch] + max_span, n_hits[batch])
                - self.hit_offset[hits]
            )
            bins = np.sort(
                self.hit_passage[hits].astype(np.int64) << 32 | diagonals // self.width
            )
            padded = np.r_[bins, np.full(max_span, np.iinfo(np.int64).max)]
            threshold_bins = padded[
                np.arange(len(bins)) + self.least_shared[bins >> 32] - 1
            ]
            candidates = np.unique(bins[threshold_bins <= bins + 1])
            yield candidates >> 32, (candidates & 0xFFFFFFFF) * self.width - max_span

    def _align(
        self, codes: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return an (item, begin, end, edits) array of band alignments within the edit budget.

        Computes banded edit distance for all bands at once, one passage character at a time, with
        one extra bin below each band. Each cell packs edits * `edit_cost` plus the lane (diagonal
        offset) where its alignment started.
        """
        edit_cost = 3 * self.width
        lanes = np.arange(edit_cost, dtype=np.int32)[:, None]
        starts = diagonals - self.width
        lengths = self.length[passages]
        window = codes.take(
            starts + np.arange(lengths.max() + edit_cost)[:, None], mode="clip"
        )
        cells = np.repeat(lanes, len(passages), axis=1)
        final_cells = cells.copy()
        for step in range(lengths.max()):
            passage_codes = self.codes.take(self.start[passages] + step, mode="clip")
            costs = cells + (
                window[step : step + edit_cost] != passage_codes
            ) * np.int32(edit_cost)
            np.minimum(costs[:-1], cells[1:] + edit_cost, out=costs[:-1])
            cells = np.minimum.accumulate(costs - lanes * edit_cost) + lanes * edit_cost
            np.copyto(final_cells, cells, where=lengths == step + 1)
        edits, start_lane = np.divmod(final_cells.min(axis=0), edit_cost)
        ends = starts + final_cells.argmin(axis=0) + lengths - 1
        alignments = np.stack([self.item[passages], starts + start_lane, ends, edits])
        return alignments[:, edits <= self.rule.max_edits(lengths)]

    def _merge(self, corpus: NormalisedTexts, item, begin, end, edits) -> pa.Array:
        """Merge each item's overlapping matches and group them by text, using original offsets."""
        midpoints = corpus.origins[(begin + end) // 2]
        doc = np.searchsorted(corpus.text_starts, midpoints, "right") - 1
        first = corpus.text_starts[doc]
        last = corpus.text_starts[doc + 1] - self.width - 1
        begin, end = (
            corpus.origins.take(i, mode="clip").clip(first, last) for i in (begin, end)
        )
        leaks: list[list[int]] = []
        for match in sorted(
            np.stack([doc, item, begin - first, end - first, edits], 1).tolist()
        ):
            if leaks and leaks[-1][:2] == match[:2] and match[2] <= leaks[-1][3] + 1:
                leaks[-1][3:] = max(leaks[-1][3], match[3]), min(leaks[-1][4], match[4])
            else:
                leaks.append(match)
        doc, item, *span_fields = np.array(leaks, np.int32).reshape(-1, 5).T
        names = ["item_id", "begin", "end", "edits"]
        structs = pa.StructArray.from_arrays(
            [self.item_ids.take(item), *span_fields], names
        )
        return to_lists(
            structs, np.bincount(doc, minlength=len(corpus.text_starts) - 1)
        )
