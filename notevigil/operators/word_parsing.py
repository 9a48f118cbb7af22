"""A lexicalized dependency parser that scores arcs using word and POS tag feature weights."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, monotonically_increasing_id

from notevigil.functions.arcs import CandidateArcs
from notevigil.functions.batches import ArrowColumn, list_sizes, to_lists
from notevigil.operators.joins import get_broadcast_limit
from notevigil.operators.parsing import Parser
from notevigil.sources.scratch import stage

# Approximate number of tokens parsed per batch. A longer sentence gets its own batch.
TOKENS_PER_BATCH = 8_192

# Weights are broadcast as two flat arrays: 64-bit feature keys and double values.
BYTES_PER_WEIGHT = 16


def get_pos_tagger_name(parser_name: str) -> str:
    """Return the name of the part-of-speech tagger that a parser was trained with."""
    return f"{parser_name}_pos"


class WordParser(Parser):
    """Assigns each token its highest-scoring head, subject to the arcs forming a single tree.

    Weights are broadcast if they fit within the broadcast limit. Otherwise each block of sentences
    is joined to the weights of the features it uses, with identical results.
    """

    READS = ("pos", "xxhash64(word) AS word_key", "xxhash64(pos) AS pos_key")

    def __init__(self, parser_weights: DataFrame):
        self._table = parser_weights.select("feature", "weight")
        self._shared = None
        if self._table.count() * BYTES_PER_WEIGHT <= get_broadcast_limit(
            self._table.sparkSession
        ):
            sc = self._table.sparkSession.sparkContext
            self._shared = sc.broadcast(_FeatureWeights(self._table.toArrow()))

    def parse(self, sentences: DataFrame) -> DataFrame:
        if (broadcast_weights := self._shared) is None:
            return self._parse_in_blocks(sentences)

        @arrow_udf("array<int>")
        def predict_heads(words: pa.Array, tags: pa.Array) -> pa.Array:
            return broadcast_weights.value.heads(words, tags)

        return sentences.withColumn(
            "heads", predict_heads("context.word_key", "context.pos_key")
        )

    def _parse_in_blocks(self, sentences: DataFrame) -> DataFrame:
        sentences = stage(
            sentences.withColumn("sentence_no", monotonically_increasing_id())
        )
        n_tokens = sentences.selectExpr("coalesce(sum(size(context)), 0)").first()[0]
        block_expr = (
            f"pmod(xxhash64(sentence_no), {n_tokens // TOKENS_PER_BATCH + 1}) AS block"
        )
        blocks = sentences.selectExpr(
            block_expr, "sentence_no", "context.word_key", "context.pos_key"
        )

        def extract_feature_keys(block: pa.Table) -> pa.Table:
            batches = _iter_arc_batches(block["word_key"], block["pos_key"])
            keys = np.concatenate(
                [pd.unique(k) for arcs in batches for _, k in arcs.features()]
            )
            return pa.table(
                {"asker": pa.repeat(block["block"][0], len(keys)), "feature": keys}
            )

        def parse_block(block: pa.Table, weights: pa.Table) -> pa.Table:
            heads = _FeatureWeights(weights).heads(block["word_key"], block["pos_key"])
            return pa.table({"sentence_no": block["sentence_no"], "heads": heads})

        block_features = blocks.groupBy("block").applyInArrow(
            extract_feature_keys, "asker long, feature long"
        )
        block_weights = stage(block_features.join(self._table, "feature")).groupBy(
            "asker"
        )
        cogrouped = blocks.groupBy("block").cogroup(block_weights)
        heads = cogrouped.applyInArrow(
            parse_block, "sentence_no long, heads array<int>"
        )
        return sentences.join(heads, "sentence_no").drop("sentence_no")


class _FeatureWeights:
    """Executor-side lookup of weights by feature. Unknown features have weight 0."""

    def __init__(self, table: pa.Table):
        self._features = pd.Index(np.asarray(table["feature"]))
        self._weights = np.r_[np.asarray(table["weight"]), 0]

    def heads(self, words: ArrowColumn, tags: ArrowColumn) -> pa.Array:
        heads = []
        for arcs in _iter_arc_batches(words, tags):
            scores = np.zeros(len(arcs.option))
            for arc_indices, keys in arcs.features():
                scores[arc_indices] += self._weights[self._features.get_indexer(keys)]
            heads.append(arcs.trees(scores))
        return to_lists(np.concatenate(heads), list_sizes(words))


def _iter_arc_batches(words: ArrowColumn, tags: ArrowColumn) -> Iterator[CandidateArcs]:
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(list_sizes(words)) // TOKENS_PER_BATCH)) + 1
    )
    for start, stop in pairwise([0, *boundaries.tolist(), len(words)]):
        yield CandidateArcs(words[start:stop], tags[start:stop])
