"""A word unigram model with exact counts, used as a baseline for evaluating language models.

A bounded number of the most frequent words are broadcast and looked up within each task. The rest
are joined, and none of them is frequent enough to be a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2, xxhash64

from notevigil.functions.batches import to_lists
from notevigil.functions.sql import literal
from notevigil.llm.words import WordSpans, per_text, iter_text_slices
from notevigil.operators.frames import aggregate_by
from notevigil.operators.joins import join_skewed
from notevigil.session import prepare_session
from notevigil.sources.scratch import stage

MAX_FREQUENT_WORDS = 1 << 19

# Approximate number of words a task buffers before emitting partial counts.
WORDS_PER_BATCH = 1 << 22


def count_words(docs: DataFrame) -> DataFrame:
    """Return the `count` of each `word`, represented as a 64-bit hash after lowercasing A-Z."""

    def count_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        words = np.concatenate(buffer).view(np.int64)
        return pa.record_batch(
            list(np.unique(words, return_counts=True)), ["word", "count"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[np.ndarray] = []
        for batch in batches:
            buffer += [
                WordSpans(texts).hashes() for texts in iter_text_slices(batch[0])
            ]
            if sum(map(len, buffer)) >= WORDS_PER_BATCH:
                yield count_buffer(buffer)
                buffer = []
        if buffer:
            yield count_buffer(buffer)

    prepare_session(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word long, count long"
    )
    return aggregate_by(partial_counts, ["word"], "sum(count) AS count")


def compute_unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    smoothing: float = 0.1,
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Score each distinct (`doc_id`, `text_hash`) in `docs` using word counts from `train_docs`.

    A text's tokens are its words plus an end-of-sequence (EOS) token. With c a token's count, N the
    total and V the distinct training tokens, `base_score` sums
    log10((c + smoothing) / (N + smoothing * (V + 1))). The other columns are `n_tokens`, `n_known`
    (c > 0) and `train_tokens` (N); `text_hash` is the text's xxhash64. Null text is treated as
    empty, and training rows are not deduplicated.
    """
    counts = stage(count_words(train_docs))
    n_eos = train_docs.count()
    histogram = counts.groupBy(floor(log2("count"))).agg(count("*"), F.sum("count"))
    vocab_size, n_tokens, rare_threshold = 0, n_eos, 0
    for log2_count, n_distinct, occurrences in sorted(
        histogram.collect(), reverse=True
    ):
        vocab_size = vocab_size + n_distinct
        n_tokens = n_tokens + occurrences
        rare_threshold = max(
            rare_threshold, 2 << log2_count if vocab_size > frequent_words else 0
        )
    is_rare = col("count") < rare_threshold

    partial_scores = stage(
        _score_frequent(docs, counts.where(~is_rare).toArrow(), smoothing)
    )
    unmatched_words = partial_scores.selectExpr("row", "explode(others) AS word")
    rare_scores = aggregate_by(
        join_skewed(unmatched_words, counts.where(is_rare), ["word"], "row"),
        ["row"],
        "count(*) AS n_rare",
        f"sum(log10(count / {literal(smoothing)} + 1)) AS rare_gain",
    )
    oov_log_prob = float(
        np.log10(smoothing / (n_tokens + smoothing * (vocab_size + (n_eos > 0) + 1)))
    )
    eos_gain = float(np.log10(n_eos / smoothing + 1))
    score_expr = f"n_tokens * {literal(oov_log_prob)} + gain + coalesce(rare_gain, 0) + {literal(eos_gain)}"
    scores = partial_scores.join(rare_scores, "row", "left").selectExpr(
        "doc_id",
        "text_hash",
        "n_tokens",
        f"n_frequent + coalesce(n_rare, 0) + {int(n_eos > 0)} AS n_known",
        f"{n_tokens}L AS train_tokens",
        f"{score_expr} AS base_score",
    )
    return scores.dropDuplicates(["doc_id", "text_hash"])


def _score_frequent(
    docs: DataFrame, frequent_counts: pa.Table, smoothing: float
) -> DataFrame:
    """Score each row's frequent words with a broadcast lookup.

    `gain` is their total log-probability gain over out-of-vocabulary words, and `others` lists the
    unmatched words.
    """
    gains = np.log10(np.asarray(frequent_counts["count"]) / smoothing + 1)
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(np.asarray(frequent_counts["word"])), gains)
    )

    def score_texts(texts: pa.Array) -> pa.Array:
        word_index, word_gains = broadcast_lookup.value
        words = WordSpans(texts)
        hashes = words.hashes().view(np.int64)
        text_indices = words.owners()
        positions = word_index.get_indexer(hashes)
        is_frequent = positions >= 0
        n_frequent = np.bincount(text_indices[is_frequent], minlength=len(texts))
        columns = {
            "n_tokens": words.counts + 1,
            "n_frequent": n_frequent,
            "gain": np.bincount(
                text_indices[is_frequent],
                word_gains[positions[is_frequent]],
                len(texts),
            ).astype(float),
            "others": to_lists(hashes[~is_frequent], words.counts - n_frequent),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    score_col = per_text(
        score_texts, "n_tokens long, n_frequent long, gain double, others array<long>"
    )
    scored = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), score_col.alias("scored")
    )
    return scored.selectExpr(
        "doc_id", "text_hash", "scored.*", "monotonically_increasing_id() AS row"
    )
