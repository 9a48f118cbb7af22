"""Sentence-level sequence tagging with tag transition weights."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, flatten, rint

from notevigil.functions.batches import (
    group_indices_by_position,
    flat_values,
    list_sizes,
    positions,
    to_lists,
)
from notevigil.functions.sql import literal
from notevigil.functions.text import shape, trim_leading_whitespace
from notevigil.operators.frames import collect_bounded
from notevigil.operators.segmentation import collect_token_layer
from notevigil.operators.tagging import (
    AFTER,
    MAX_TAGS,
    SHAPES,
    START,
    LinearTagger,
    extract_token_features,
)

# Weights are scaled by this factor and rounded to integers so that their sums are exact.
SCORE_SCALE = 1e6

# Number of tag pairs a task scores per batch, small enough to fit in the CPU cache.
TAG_PAIRS_AT_ONCE = 1 << 16


def transition_features(tags: Sequence[str]) -> list[str]:
    """Return the feature names for transitions from the sentence start and from each tag."""
    return [AFTER + prev_tag for prev_tag in (START, *tags)]


def is_valid_transition(before: str, tag: str) -> bool:
    """Check that a transition is valid BIO: 'I-X' may only follow 'B-X' or 'I-X'."""
    return not tag.startswith("I-") or before in (tag, f"B-{tag[2:]}")


class SequenceTagger(LinearTagger):
    """Predicts the highest-scoring valid tag sequence for each sentence using Viterbi decoding.

    A sequence's score is the sum of its token weights, as in `LinearTagger`, plus one transition
    weight per token. Weights are rounded to six decimals and summed exactly, and ties go to the
    lexicographically smallest sequence. Tags are null if no valid sequence exists.
    """

    def __init__(
        self,
        weights: DataFrame,
        outputs: Mapping[str, str],
        word_vectors: DataFrame | None = None,
    ):
        weights = weights.withColumn("weight", rint(col("weight") * SCORE_SCALE))
        super().__init__(weights, outputs, word_vectors)
        transitions = weights.filter(
            col("model").isin(list(outputs)) & col("feature").startswith(AFTER)
        )
        projected = transitions.select("model", "feature", "tag", "weight")
        rows = collect_bounded(
            projected, MAX_TAGS * (MAX_TAGS + 1), "transition weights"
        )
        self._transitions = {row[:3]: row.weight for row in rows}

    def score_sentences(self, sentences: DataFrame, only: str = "true") -> DataFrame:
        """Add a `scored` layer of tag scores per token and output, scaled by `SCORE_SCALE`."""
        tokens, weight_columns = self._join_weights(
            extract_token_features(sentences, only=only)
        )
        score_exprs = [
            f"{self._scores(model, weight_columns, 1.0)} AS {name}"
            for model, name in self.outputs.items()
        ]
        scored = tokens.selectExpr("*", *score_exprs)
        return collect_token_layer(
            scored, sentences, "scored", ["tok_id", *self.outputs.values()]
        )

    def decode(
        self,
        sentences: DataFrame,
        columns: Mapping[str, str],
        decoder: Callable[[str, Column], Column],
        only: str = "true",
    ) -> DataFrame:
        """Add one column per model by applying `decoder` to each sentence's flattened token scores.

        Weights within the broadcast limit are looked up in the decoding task, which avoids
        exploding the sentence. Larger tables are joined to the token rows, with identical results.
        """
        if all(lookup.is_broadcast for lookup in self.lookups):
            tokens_expr = f"transform(if({only}, pieces, NULL), piece -> {trim_leading_whitespace('piece')})"
            sentences = sentences.withColumn("scored", F.expr(tokens_expr))
            scores = {model: self._look_up_scores(model, "scored") for model in columns}
        else:
            sentences = self.score_sentences(sentences, only)
            scores = {
                model: flatten(f"scored.{self.outputs[model]}") for model in columns
            }
        decoded = {
            name: decoder(model, scores[model]) for model, name in columns.items()
        }
        return sentences.withColumns(decoded).drop("scored")

    def moves(self, model: str) -> np.ndarray:
        """Return the transition matrix scaled by `SCORE_SCALE`: a start row, then one per tag."""
        tags = self.tags(model)

        def get_transition_weight(before: str, tag: str) -> float:
            weight = self._transitions.get((model, AFTER + before, tag), 0.0)
            return weight if is_valid_transition(before, tag) else -np.inf

        return np.array(
            [
                [get_transition_weight(prev_tag, tag) for tag in tags]
                for prev_tag in (START, *tags)
            ]
        )

    def tag_sentences(
        self, sentences: DataFrame, *extra_exprs: str, only: str = "true"
    ) -> DataFrame:
        path_columns = {model: f"{name}_path" for model, name in self.outputs.items()}
        tag_exprs = (
            f"get({literal(self.tags(model))}, {name}_path[tok_id]) AS {name}"
            for model, name in self.outputs.items()
        )
        decoded = self.decode(sentences, path_columns, self._best_path, only)
        return extract_token_features(
            decoded, *extra_exprs, *tag_exprs, only=only
        ).drop(*path_columns.values())

    @cached_property
    def _shared(self) -> Broadcast:
        tables = [lookup.table for lookup in self.lookups]
        shape_weights = np.array(list(self._shape_weights().values()))
        weights = _TokenWeights(shape_weights, *(table.toArrow() for table in tables))
        return tables[0].sparkSession.sparkContext.broadcast(weights)

    def _look_up_scores(self, model: str, tokens_column: str) -> Column:
        broadcast_weights = self._shared
        tag_mask = np.array([tag_model == model for tag_model, _ in self._dense])

        @arrow_udf("array<double>")
        def token_scores(words: pa.Array, shapes: pa.Array) -> pa.Array:
            scores = broadcast_weights.value.scores(words, shapes, tag_mask)
            return to_lists(scores.ravel(), list_sizes(words) * scores.shape[1])

        feature_exprs = ("lower(token)", shape("token"))
        return token_scores(
            *(
                F.expr(f"transform({tokens_column}, token -> {expr})")
                for expr in feature_exprs
            )
        )

    def _best_path(self, model: str, scores: Column) -> Column:
        tags = self.tags(model)
        transitions = self.moves(model)

        @arrow_udf("array<int>")
        def best_path(emissions: pa.Array) -> pa.Array:
            sizes = list_sizes(emissions) // len(tags)
            path = viterbi_decode(
                flat_values(emissions).reshape(-1, len(tags)), sizes, transitions
            )
            return to_lists(path, sizes)

        return best_path(scores)


class _TokenWeights:
    """Executor-side lookup of a tagger's shape, lexical and optional word vector weights."""

    def __init__(self, shape_weights: np.ndarray, *tables: pa.Table):
        self._by_shape, self._tables = shape_weights, []
        for table in tables:
            feature_index = {
                feature: i for i, feature in enumerate(table["feature"].to_pylist())
            }
            weights = flat_values(table["weights"]).reshape(-1, shape_weights.shape[1])
            self._tables.append((feature_index, np.pad(weights, [(0, 1), (0, 0)])))

    def scores(
        self, words: pa.Array, shapes: pa.Array, tag_mask: np.ndarray
    ) -> np.ndarray:
        """Score a batch of sentences: one row per token, one column per tag in `tag_mask`."""
        encoded = pc.list_flatten(words).dictionary_encode()
        vocab = encoded.dictionary.to_pylist()
        word_ids = np.asarray(encoded.indices.fill_null(-1))
        is_first_token = positions(list_sizes(words)) == 0
        prev_ids = np.where(is_first_token, -1, np.roll(word_ids, 1))
        next_ids = np.roll(np.where(is_first_token, -1, word_ids), -1)

        # Each lookup lists one feature per vocabulary word, then a sentinel for a missing word.
        lexical_table, *vector_tables = self._tables
        lookups = [
            (lexical_table, [*(f"word={word}" for word in vocab), None], word_ids),
            (
                lexical_table,
                [*(f"suffix={word[-3:]}" for word in vocab), None],
                word_ids,
            ),
            (lexical_table, [f"prev={word}" for word in (*vocab, "<s>")], prev_ids),
            (lexical_table, [f"next={word}" for word in (*vocab, "</s>")], next_ids),
            *((table, [*vocab, None], word_ids) for table in vector_tables),
        ]
        total = sum(
            weights[[feature_index.get(feature, -1) for feature in features]][
                :, tag_mask
            ].take(ids, axis=0)
            for (feature_index, weights), features, ids in lookups
        )
        shape_ids = np.asarray(pc.index_in(pc.list_flatten(shapes), pa.array(SHAPES)))
        return np.rint(total + self._by_shape[:, tag_mask].take(shape_ids, axis=0))


def load_tagger(weights: DataFrame, outputs: Mapping[str, str]) -> LinearTagger:
    """Return a `SequenceTagger` if the weights include transitions, otherwise a `LinearTagger`."""
    token_tagger = LinearTagger(weights, outputs)
    return (
        SequenceTagger(weights, outputs)
        if token_tagger.has_transitions()
        else token_tagger
    )


def split_steps_into_batches(
    steps: list[np.ndarray], transitions: np.ndarray
) -> list[np.ndarray]:
    """Split each position's token indices into batches of about `TAG_PAIRS_AT_ONCE` tag pairs."""
    batch_size = max(TAG_PAIRS_AT_ONCE // transitions.size, 1)
    return [
        step[start : start + batch_size]
        for step in steps
        for start in range(0, len(step), batch_size)
    ]


def viterbi_decode(
    scores: np.ndarray, sizes: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the best tag indices for concatenated sentences, or -1 where no valid path exists.

    `transitions` has a start row followed by one row per tag. A backward pass computes the best
    suffix scores, so that the forward pass breaks ties at the first differing tag.
    """
    backward, (starts, *steps) = scores.copy(), group_indices_by_position(sizes)
    # Put tokens on the last axis, since NumPy is slow to reduce over a short last axis.
    transitions_t = transitions[1:].T.copy()[:, :, None]
    for indices in reversed(split_steps_into_batches(steps, transitions)):
        backward[indices - 1] += (
            (backward[indices].T.copy()[:, None] + transitions_t).max(axis=0).T
        )
    path = np.zeros(len(scores), np.int32)
    path[starts] = (backward[starts] + transitions[0]).argmax(axis=1)
    for indices in steps:
        path[indices] = (backward[indices] + transitions[path[indices - 1] + 1]).argmax(
            axis=1
        )
    has_valid_path = np.isfinite(backward[starts] + transitions[0]).any(axis=1)
    return np.where(np.repeat(has_valid_path, sizes[sizes > 0]), path, -1)
