"""Dependency parsing by head selection (Zhang, Cheng and Lapata 2017), with ranked POS tags."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, arrow_udf, expr, posexplode_outer

from notevigil.functions.batches import flat_values, list_sizes, list_starts, to_lists
from notevigil.functions.text import trim_leading_whitespace
from notevigil.operators.frames import collect_bounded, scalar_columns
from notevigil.operators.tagging import MAX_TAGS

# Number of positions on each side of a token to search for its head.
HEAD_WINDOW = 8


class Parser(ABC):
    """Base class for parsers that build a dependency tree from each sentence's `context` layer."""

    READS: tuple[str, ...] = ("pos",)
    """Token fields that the parser requires in the `context` layer."""

    @abstractmethod
    def parse(self, sentences: DataFrame) -> DataFrame:
        """Add the `heads` layer with each token's head position, or -1 for the root."""

    def trace(
        self, sentences: DataFrame, spans: str, max_depth: int | None
    ) -> DataFrame:
        """Add `lineages`: each span's anchor and up to `max_depth` ancestors, nearest first.

        A `max_depth` of None includes all ancestors. The anchor is the leftmost token whose head
        lies outside the span. Parsing is skipped if the `heads` column already exists.
        """
        parsed = sentences if "heads" in sentences.columns else self.parse(sentences)
        return parsed.withColumn(
            "lineages", _ancestor_paths(flat_values, "heads", spans, max_depth)
        )


class HeadParser(Parser):
    """A parser that assigns every token a head so that each sentence forms exactly one tree.

    Tokens are ordered by POS rank, with unranked tags last, then by position. The first is the
    root. Every other token attaches to the highest-weighted token in its window that precedes it
    in this order, falling back to the root. Ties go to the nearest token, then the leftmost.
    """

    def __init__(
        self, pos_ranks: DataFrame, arc_weights: DataFrame, window: int = HEAD_WINDOW
    ):
        ranks = dict(
            collect_bounded(
                pos_ranks.select("pos", "pos_rank"), MAX_TAGS, "ranked tags"
            )
        )
        arcs_in_window = arc_weights.filter(
            f"head_offset BETWEEN {-window} AND {window}"
        )
        arcs = collect_bounded(
            arcs_in_window.select("dep_pos", "head_pos", "head_offset", "weight"),
            MAX_TAGS * MAX_TAGS,
            "arc weights within the window",
        )
        self._tags = sorted({*ranks, *(tag for arc in arcs for tag in arc[:2])})
        if len(self._tags) > MAX_TAGS:
            raise ValueError(f"more than {MAX_TAGS} tags in the arc weights")

        # One index per tag, plus a final index for nulls and tags missing from both tables.
        tag_index = {tag: i for i, tag in enumerate(self._tags)}
        tag_ranks = [ranks.get(tag, np.inf) for tag in self._tags] + [np.inf]
        self._rank = np.unique(tag_ranks, return_inverse=True)[1]
        self._weight = np.zeros((2 * window + 1, len(tag_ranks), len(tag_ranks)))
        for dependent, head, offset, weight in arcs:
            self._weight[offset + window, tag_index[dependent], tag_index[head]] = (
                weight
            )

    def _parser(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a picklable function that maps tag lists to a flat array of heads on executors."""
        tags = pa.array(self._tags, pa.string())
        ranks = self._rank
        weights = self._weight

        def parse(pos_tags: pa.Array) -> np.ndarray:
            tag_ids = (
                pc.index_in(pos_tags.flatten(), tags).fill_null(len(tags)).to_numpy()
            )
            return _choose_heads(tag_ids, list_sizes(pos_tags), ranks, weights)

        return parse

    def heads(self, pos_expr: str) -> Column:
        """Compute each token's head position from a sentence's POS tags, using -1 for the root."""
        parse = self._parser()

        @arrow_udf("array<int>")
        def predict_heads(pos_tags: pa.Array) -> pa.Array:
            return to_lists(parse(pos_tags), list_sizes(pos_tags))

        return predict_heads(expr(pos_expr))

    def parse(self, sentences: DataFrame) -> DataFrame:
        return sentences.withColumn("heads", self.heads("context.pos"))

    def trace(
        self, sentences: DataFrame, spans: str, max_depth: int | None
    ) -> DataFrame:
        """Add `lineages`, computing missing heads in the same UDF to avoid materializing them."""
        if "heads" in sentences.columns:
            return super().trace(sentences, spans, max_depth)
        paths = _ancestor_paths(self._parser(), "context.pos", spans, max_depth)
        return sentences.withColumn("lineages", paths)


def explode_arcs(parsed: DataFrame, *layers: str) -> DataFrame:
    """Return one row per token with `tok_id`, `token`, `pos`, `head_id` and its `layers` values."""
    arrays = map(expr, ["pieces", "context.pos AS pos", "heads AS head_id", *layers])
    arcs = posexplode_outer(arrays_zip(*arrays)).alias("tok_id", "arc")
    tokens = parsed.select(*scalar_columns(parsed), arcs)
    return tokens.selectExpr(
        "*", f"{trim_leading_whitespace('arc.pieces')} AS token", "arc.*"
    ).drop("arc", "pieces")


def _ancestor_paths(
    get_heads: Callable[[pa.Array], np.ndarray],
    layer: str,
    spans: str,
    max_depth: int | None,
) -> Column:
    @arrow_udf("array<array<int>>")
    def compute_paths(tokens: pa.Array, begins: pa.Array, ends: pa.Array) -> pa.Array:
        offsets = np.repeat(list_starts(tokens), list_sizes(begins))
        paths = _trace_ancestors(
            get_heads(tokens),
            offsets,
            flat_values(begins),
            flat_values(ends),
            max_depth,
        )
        return to_lists(paths, list_sizes(begins))

    return compute_paths(
        expr(layer), expr(f"{spans}.tok_begin"), expr(f"{spans}.tok_end")
    )


def _trace_ancestors(
    heads: np.ndarray,
    offsets: np.ndarray,
    begins: np.ndarray,
    ends: np.ndarray,
    max_depth: int | None,
) -> pa.Array:
    """Return each span's ancestor path. `offsets` holds the start of its sentence in `heads`."""
    anchors = begins
    while (
        head_in_span := (begins <= heads[offsets + anchors])
        & (heads[offsets + anchors] <= ends)
    ).any():
        anchors = anchors + head_in_span
    spans = [np.arange(len(anchors))]
    nodes = [anchors]
    while len(spans[-1]) and (max_depth is None or len(nodes) <= max_depth):
        parents = heads[offsets[spans[-1]] + nodes[-1]]
        spans.append(spans[-1][parents >= 0])
        nodes.append(parents[parents >= 0])
    span_ids = np.concatenate(spans)
    node_ids = np.concatenate(nodes).astype(np.int32)
    return to_lists(
        node_ids[np.argsort(span_ids, kind="stable")], np.bincount(span_ids)
    )


def _choose_heads(
    tag_ids: np.ndarray, sizes: np.ndarray, ranks: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Select heads for a flattened batch of sentences, in one vectorized pass per offset."""
    sizes = sizes[sizes > 0]
    starts = np.cumsum(sizes) - sizes
    position = np.arange(len(tag_ids)) - np.repeat(starts, sizes)
    length = np.repeat(sizes, sizes)
    sort_key = ranks[tag_ids] << 32 | position
    root = np.repeat(np.minimum.reduceat(sort_key, starts) & 0xFFFFFFFF, sizes)

    heads = np.where(position == root, -1, root)
    best_score = np.full(len(tag_ids), -np.inf)
    window = len(weights) // 2
    for offset in sorted(range(-window, window + 1), key=abs)[1:]:
        candidate = position + offset
        score = weights[offset + window, tag_ids, np.roll(tag_ids, -offset)]
        is_eligible = (
            (candidate >= 0)
            & (candidate < length)
            & (np.roll(sort_key, -offset) < sort_key)
        )
        is_better = is_eligible & (score > best_score)
        heads = np.where(is_better, candidate, heads)
        best_score = np.where(is_better, score, best_score)
    return heads.astype(np.int32)
