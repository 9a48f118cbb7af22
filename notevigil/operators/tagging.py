"""Token embeddings, token features and linear taggers."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from notevigil.functions.arrays import dot
from notevigil.functions.sql import let, literal
from notevigil.functions.text import shape, trim_leading_whitespace
from notevigil.operators.frames import collect_bounded, aggregate_by
from notevigil.operators.joins import LookupTable
from notevigil.operators.segmentation import (
    passthrough_columns,
    explode_tokens,
    token_end_expr,
)
from notevigil.sources.model_store import UnknownModelError

# A feature is 'bias' or 'kind=value', where each kind is a column from `extract_token_features`.
# Lexical kinds have vocabulary-sized cardinality; shape has only four values.
LEXICAL_KINDS = ("word", "suffix", "prev", "next")
SHAPES = ("digit", "upper", "lower", "punct")
TOKEN_FEATURES = "array({})".format(
    ", ".join(f"'{kind}=' || {kind}" for kind in ("shape", *LEXICAL_KINDS))
)

# 'after=X' is the feature for a transition from tag X. Only sequence taggers use it.
AFTER, START = "after=", "<s>"

# Maximum tag set size, and the maximum for which score expressions are unrolled. Unrolling is
# faster than a lambda, but only while the generated method is small enough to be JIT-compiled.
MAX_TAGS = 512
UNROLLED_TAGS = 12

# Default word vector dimension.
DEFAULT_DIMENSIONS = 32


def vector_size(word_vectors: DataFrame) -> int:
    """Return the word vector dimension, or the default if there are no vectors."""
    first_row = word_vectors.selectExpr("size(vector)").first()
    return first_row[0] if first_row else DEFAULT_DIMENSIONS


def embed_tokens(tokens: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Add each lowercased token's `vector`; out-of-vocabulary words get zeros and `is_oov`."""
    zero_vector = f"array_repeat(0F, {vector_size(word_vectors)})"
    vector_lookup = LookupTable(
        word_vectors.selectExpr("token AS lowered", "vector"), "lowered"
    )
    return vector_lookup.join(
        tokens.selectExpr("*", "lower(token) AS lowered")
    ).selectExpr(
        "* EXCEPT (lowered, vector)",
        f"coalesce(vector, {zero_vector}) AS vector",
        "vector IS NULL AS is_oov",
    )


def extract_token_features(
    sentences: DataFrame, *extra_exprs: str, only: str = "true"
) -> DataFrame:
    """Return one row per token with its offsets, feature values and any `extra_exprs`.

    The rows can be aggregated back into `sentences`. See `explode_tokens` for `only`.
    """
    prev_token, next_token = (
        trim_leading_whitespace(f"get(pieces, tok_id + {offset})") for offset in (-1, 1)
    )
    return (
        explode_tokens(sentences, only)
        .selectExpr(
            *extra_exprs,
            *passthrough_columns(sentences),
            "tok_id",
            "piece",
            "token",
            f"{token_end_expr('tok_id')} AS end",
            "lower(token) AS word",
            f"coalesce(lower({prev_token}), '<s>') AS prev",
            f"coalesce(lower({next_token}), '</s>') AS next",
        )
        .selectExpr("*", "right(word, 3) AS suffix", f"{shape('token')} AS shape")
    )


def vector_component_predicate(kind: str, n_components: int) -> str:
    """Return a SQL predicate checking that `feature` is `kind=i` with `i < n_components`."""
    # Non-matching features yield ''; nullif avoids the per-row exception cost of a failed cast.
    return f"try_cast(nullif(regexp_extract(feature, '^{kind}=([0-9]+)$'), '') AS bigint) < {n_components}"


def vector_weights(weights: Mapping[str, float], kind: str) -> list[float]:
    """Return the weights of features `kind=0`, `kind=1`, ... as a list, filling gaps with 0."""
    indices = [
        int(match[1])
        for name in weights
        if (match := re.fullmatch(rf"{kind}=(\d+)", name))
    ]
    return [weights.get(f"{kind}={i}", 0.0) for i in range(max(indices, default=0) + 1)]


class LinearTagger:
    """Predicts each token's highest-scoring tag for one or more models in a weights table.

    Each feature's weights are packed into one array over all tags, so the joins keep one row per
    token and need no aggregation. Scores are compared to nine decimals, and ties go to the
    smallest tag. With `word_vectors`, the `vec=i` weights apply to the token's vector.
    """

    def __init__(
        self,
        weights: DataFrame,
        outputs: Mapping[str, str],
        word_vectors: DataFrame | None = None,
    ):
        """`outputs` maps each model name to its output tag column."""
        self.outputs = dict(outputs)
        weights = weights.filter(col("model").isin(list(outputs)))
        n_components = 0 if word_vectors is None else vector_size(word_vectors)
        self._dense = self._dense_weights(weights, n_components)
        if missing := set(outputs) - {model for model, _ in self._dense}:
            raise UnknownModelError(f"no tagger weights for {sorted(missing)}")

        # Each score term is defined by a join key expression and a lookup table.
        lexical = self._pack_lexical(weights)
        self.lookups = [lexical]
        self._parts = {
            f"by_{kind}": (f"'{kind}=' || {kind}", lexical) for kind in LEXICAL_KINDS
        }
        if word_vectors is not None:
            self.lookups.append(self._score_vectors(word_vectors))
            self._parts["by_vector"] = ("word", self.lookups[-1])

    def tags(self, model: str) -> list[str]:
        """Return a model's tags in sorted order."""
        return [tag for tag_model, tag in self._dense if tag_model == model]

    def has_transitions(self) -> bool:
        """Check whether any model has start transition weights, as sequence models do."""
        return any(AFTER + START in tag_weights for tag_weights in self._dense.values())

    def tag(self, tokens: DataFrame) -> DataFrame:
        """Add each model's tag to `extract_token_features` rows, scoring tokens independently."""
        tokens, weight_columns = self._join_weights(tokens)
        tag_exprs = [
            f"{self._best_tag(model, weight_columns)} AS {name}"
            for model, name in self.outputs.items()
        ]
        return tokens.selectExpr(f"* EXCEPT ({', '.join(weight_columns)})", *tag_exprs)

    def tag_sentences(
        self, sentences: DataFrame, *extra_exprs: str, only: str = "true"
    ) -> DataFrame:
        """Extract token features from a sentence frame and add each model's tag."""
        return self.tag(extract_token_features(sentences, *extra_exprs, only=only))

    def _join_weights(self, tokens: DataFrame) -> tuple[DataFrame, list[str]]:
        """Add the weight arrays that sum to tag scores; return the tokens and new column names."""
        weights_or_zeros = f"nvl(weights, {literal([0.0] * len(self._dense))})"
        for column, (feature_expr, lookup) in self._parts.items():
            joined = lookup.join(tokens.selectExpr("*", f"{feature_expr} AS feature"))
            tokens = joined.selectExpr(
                "* EXCEPT (feature, weights)", f"{weights_or_zeros} AS {column}"
            )
        tokens = tokens.selectExpr(
            "*", f"{literal(self._shape_weights())}[shape] AS by_shape"
        )
        return tokens, [*self._parts, "by_shape"]

    @staticmethod
    def _dense_weights(
        weights: DataFrame, n_components: int
    ) -> dict[tuple[str, str], dict[str, float]]:
        """Collect the bias, start, shape and vector weights per (model, tag), in sorted order."""
        features = ["bias", AFTER + START, *(f"shape={name}" for name in SHAPES)]
        is_dense = f"array_contains({literal(features)}, feature) OR {vector_component_predicate('vec', n_components)}"
        map_expr = f"map_from_entries(collect_set(if({is_dense}, struct(feature, weight), NULL)))"
        rows = collect_bounded(
            aggregate_by(weights, ["model", "tag"], map_expr), MAX_TAGS, "tags"
        )
        return {
            (model, tag): tag_weights
            for model, tag, tag_weights in sorted(rows, key=lambda row: row[:2])
        }

    def _shape_weights(self) -> dict[str, list[float]]:
        """Return each shape's per-tag weights, with the bias added."""
        dense_weights = self._dense.values()
        return {
            name: [
                weights.get("bias", 0.0) + weights.get(f"shape={name}", 0.0)
                for weights in dense_weights
            ]
            for name in SHAPES
        }

    def _pack_lexical(self, weights: DataFrame) -> LookupTable:
        """Build a lookup table mapping each feature to its array of per-tag weights."""
        per_tag_sums = ", ".join(
            f"sum(if(model = {literal(model)} AND tag = {literal(tag)}, weight, 0D))"
            for model, tag in self._dense
        )
        packed = aggregate_by(weights, ["feature"], f"array({per_tag_sums}) AS weights")
        return LookupTable(packed, "feature", widening=len(self._dense))

    def _score_vectors(self, word_vectors: DataFrame) -> LookupTable:
        """Precompute each word vector's per-tag scores, once per word rather than per token."""
        matrix = literal(
            [vector_weights(tag_weights, "vec") for tag_weights in self._dense.values()]
        )
        scores = f"transform({matrix}, row -> {dot('vector', 'row')}) AS weights"
        scored = word_vectors.selectExpr("token AS feature", scores)
        return LookupTable(scored, "feature", widening=len(self._dense))

    def _scores(self, model: str, weight_columns: list[str], scale: float) -> str:
        """Return SQL for a model's score array, multiplied by `scale` and rounded to integers."""

        def score_expr(tag_index: int | str) -> str:
            sum_expr = " + ".join(
                f"get({column}, {tag_index})" for column in weight_columns
            )
            return f"rint(({sum_expr}) * {literal(scale)})"

        tag_indices = [
            i for i, (tag_model, _) in enumerate(self._dense) if tag_model == model
        ]
        if len(self._dense) <= UNROLLED_TAGS:
            return f"array({', '.join(map(score_expr, tag_indices))})"
        return f"transform({literal(tag_indices)}, slot -> {score_expr('slot')})"

    def _best_tag(self, model: str, weight_columns: list[str]) -> str:
        def argmax_expr(scores: str) -> str:
            return f"int(array_position({scores}, array_max({scores}))) - 1"

        scores = self._scores(model, weight_columns, 1e9)
        is_unrolled = len(self._dense) <= UNROLLED_TAGS
        best_index = (
            argmax_expr(scores)
            if is_unrolled
            else let("scores", scores, argmax_expr("scores"))
        )
        return f"get({literal(self.tags(model))}, {best_index})"
