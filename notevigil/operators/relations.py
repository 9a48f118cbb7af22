"""Generate drug-event pairs within each sentence and classify their relations.

Distance and score features are precomputed once per mention, so the cost per pair is independent
of the number of tokens between its mentions. A pair row contains the sentence's scalar columns and
the two mentions as the structs `drug` and `event`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, StructType

from notevigil.functions.arrays import dot
from notevigil.functions.batches import (
    flat_values,
    list_sizes,
    list_starts,
    list_totals,
    to_lists,
)
from notevigil.functions.sql import literal
from notevigil.functions.trees import lowest_common_ancestor, tree_distance
from notevigil.labels import DRUG_LABELS, EVENT_LABELS, NOT_RELATED, RELATED
from notevigil.operators.frames import (
    collect_bounded,
    with_pushdown_barrier,
    scalar_columns,
    aggregate_by,
)
from notevigil.operators.joins import LookupTable
from notevigil.operators.parsing import Parser
from notevigil.operators.segmentation import collect_token_layer
from notevigil.operators.tagging import (
    LinearTagger,
    vector_component_predicate,
    vector_size,
    vector_weights,
)

# Number of tokens before the first mention that are used as features.
WORDS_BEFORE = 3

# Sentences with more mentions than this are split into blocks that are paired in separate tasks.
MENTIONS_PER_BLOCK = 32

# Maximum number of non-lexical weights, such as those for POS tags and vector components.
MAX_DENSE_WEIGHTS = 50_000

SPAN_FIELDS = ("begin", "end", "chunk", "entity")

# One weight field for each role that a token can have relative to a pair.
ROLE_WEIGHT_FIELDS = ("if_between", "if_before", "if_in_first", "if_in_second")


def _has_label_expr(mention: str, labels: Sequence[str]) -> str:
    return f"array_contains({literal(labels)}, lower({mention}.entity))"


# SQL expressions over a sentence DataFrame.
DRUG_MENTIONS_EXPR = f"filter(mentions, m -> {_has_label_expr('m', DRUG_LABELS)})"
EVENT_MENTIONS_EXPR = f"filter(mentions, m -> {_has_label_expr('m', EVENT_LABELS)})"
HAS_PAIRS = f"""(size(mentions) > 1
    AND exists(mentions, m -> {_has_label_expr("m", DRUG_LABELS)})
    AND exists(mentions, m -> {_has_label_expr("m", EVENT_LABELS)}))"""


class RelationWeights:
    """A linear classifier for mention pairs, built from relation weights and word vectors."""

    def __init__(self, weights: DataFrame, word_vectors: DataFrame):
        is_structural = (
            f"feature RLIKE {literal('^(bias$|distance$|order=|between_pos=)')}"
        )
        is_dense = f"{is_structural} OR {vector_component_predicate('vec[12]', vector_size(word_vectors))}"
        dense_weights = weights.filter(is_dense).select("feature", "weight")
        self._dense = dict(
            collect_bounded(
                dense_weights, MAX_DENSE_WEIGHTS, "weights that name no word"
            )
        )

        lexical_weights = weights.filter(
            "feature RLIKE '^(between|before)='"
        ).selectExpr(
            "substring(feature, instr(feature, '=') + 1) AS word",
            "if(startswith(feature, 'between='), weight, 0D) AS if_between",
            "if(startswith(feature, 'before='), weight, 0D) AS if_before",
        )
        embedding_weights = word_vectors.selectExpr(
            "token AS word",
            f"{dot('vector', literal(vector_weights(self._dense, 'vec1')))} AS if_in_first",
            f"{dot('vector', literal(vector_weights(self._dense, 'vec2')))} AS if_in_second",
        )
        word_weights = lexical_weights.unionByName(
            embedding_weights, allowMissingColumns=True
        )
        agg_exprs = [f"sum({role}) AS {role}" for role in ROLE_WEIGHT_FIELDS]
        self.words = LookupTable(
            aggregate_by(word_weights, ["word"], *agg_exprs), "word"
        )
        self.lookups = [self.words]

    def token_weights(self) -> list[str]:
        """Build SQL for a token's weight in each role. `words` must be joined first."""
        pos_weights = {
            feature.removeprefix("between_pos="): weight
            for feature, weight in self._dense.items()
            if feature.startswith("between_pos=")
        }
        pos_weight_expr = (
            f"try_element_at({literal(pos_weights)}::map<string, double>, pos)"
        )
        return [
            f"coalesce(if_between, 0D) + coalesce({pos_weight_expr}, 0D) AS if_between",
            "coalesce(if_before, 0D) AS if_before",
            "coalesce(if_in_first, 0D) AS if_in_first",
            "coalesce(if_in_second, 0D) AS if_in_second",
        ]

    def score(self) -> str:
        """Build SQL for a pair's score, rounded to nine decimals. Requires a `distance` column."""
        bias, distance_weight, drug_first, event_first = (
            literal(self._dense.get(feature, 0.0))
            for feature in ("bias", "distance", "order=drug_first", "order=ade_first")
        )
        raw_score = f"""{bias} + {distance_weight} * distance + if(drug.begin < event.begin,
            {drug_first} + drug.as_first + event.as_second,
            {event_first} + event.as_first + drug.as_second)"""
        return f"rint(({raw_score}) * 1e9D) / 1e9D + 0D"


@arrow_udf(
    ArrayType(StructType().add("as_first", DoubleType()).add("as_second", DoubleType()))
)
def _compute_partial_scores(
    between: pa.Array,
    before: pa.Array,
    in_first: pa.Array,
    in_second: pa.Array,
    firsts: pa.Array,
    lasts: pa.Array,
) -> pa.Array:
    """Compute each mention's partial score as the first and as the second mention of a pair.

    The total weight between two mentions is a difference of prefix sums, so one term can be
    assigned to each mention.
    """
    offsets = np.repeat(list_starts(between), list_sizes(firsts))
    start = offsets + flat_values(firsts)
    stop = offsets + flat_values(lasts) + 1
    between, before, in_first, in_second = map(
        list_totals, (between, before, in_first, in_second)
    )

    def sum_range(
        prefix_sums: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        return np.where(high > offsets, prefix_sums[high - 1], 0) - np.where(
            low > offsets, prefix_sums[low - 1], 0
        )

    as_first = sum_range(in_first, start, stop) / (stop - start) - sum_range(
        between, offsets, stop
    )
    as_first += sum_range(before, np.maximum(start - WORDS_BEFORE, offsets), start)
    as_second = sum_range(in_second, start, stop) / (stop - start) + sum_range(
        between, offsets, start
    )
    partial_scores = pa.StructArray.from_arrays(
        [as_first, as_second], ["as_first", "as_second"]
    )
    return to_lists(partial_scores, list_sizes(firsts))


def add_context_layer(
    sentences: DataFrame,
    pos_tagger: LinearTagger,
    weights: RelationWeights | None = None,
    only: str = "true",
    parser_fields: Sequence[str] = Parser.READS,
) -> DataFrame:
    """Add the `context` layer with each token's `parser_fields` and optional relation `weights`.

    Sentences that do not match the `only` predicate skip tagging and get an empty layer.
    """
    tokens = pos_tagger.tag_sentences(sentences, only=only)
    fields = ["tok_id", *parser_fields]
    if weights is not None:
        tokens = weights.words.join(tokens)
        fields = fields + weights.token_weights()
    return collect_token_layer(tokens, sentences, "context", fields)


def add_mention_features(
    sentences: DataFrame, parser: Parser, max_distance: int | None, scores: bool = True
) -> DataFrame:
    """Add features derived from the `context` layer to `mentions`.

    Each mention keeps its `SPAN_FIELDS` and gains `lineage`, its ancestor path in the dependency
    tree. If `scores` is true, it also gains the partial scores `as_first` and `as_second`. These
    features are null where the context is empty. Paths have at most `max_distance` edges, or
    extend to the root if it is None.
    """
    spans = "if(size(context) > 0, mentions, NULL)"
    enriched = parser.trace(sentences, spans, max_distance)
    fields = [f"mentions.{name} AS {name}" for name in SPAN_FIELDS] + [
        "lineages AS lineage"
    ]
    if scores:
        inputs = [f"context.{role}" for role in ROLE_WEIGHT_FIELDS] + [
            f"{spans}.tok_begin",
            f"{spans}.tok_end",
        ]
        enriched = enriched.withColumn(
            "shares", _compute_partial_scores(*map(F.expr, inputs))
        )
        fields += ["shares.as_first AS as_first", "shares.as_second AS as_second"]
    mentions = arrays_zip(*map(F.expr, fields))
    return enriched.withColumn("mentions", mentions).drop("lineages", "shares")


def in_blocks(
    sentences: DataFrame, own: str, only: str = "true", **others: str
) -> DataFrame:
    """Split the `own` mentions into blocks, replicate `others` to each block and repartition.

    A sentence produces one pair per drug and event, so a long list without a full stop can skew
    its partition. Only the mentions are shuffled, never the pairs.
    """
    scalars = scalar_columns(sentences)
    aliased_exprs = [
        f"{expr} AS {name}" for name, expr in {"own": own, **others}.items()
    ]
    block_starts = f"if(size(own) > 0 AND {only}, sequence(1, size(own), {MENTIONS_PER_BLOCK}), NULL)"
    return (
        sentences.selectExpr(*scalars, *aliased_exprs)
        .selectExpr("*", f"explode({block_starts}) AS block")
        .selectExpr("* EXCEPT (own)", f"slice(own, block, {MENTIONS_PER_BLOCK}) AS own")
        .repartition(*scalars, "block")
    )


def candidate_pairs(sentences: DataFrame) -> DataFrame:
    """Return one row for every drug-event pair in each sentence's `mentions`."""
    return (
        in_blocks(
            sentences,
            DRUG_MENTIONS_EXPR,
            only="size(events) > 0",
            events=EVENT_MENTIONS_EXPR,
        )
        .selectExpr("* EXCEPT (own, block)", "explode_outer(own) AS drug")
        .selectExpr("* EXCEPT (events)", "explode_outer(events) AS event")
    )


def allowed_pair_predicate(
    label_pairs: Sequence[str] | None, case_sensitive: bool = False
) -> str:
    """Build a predicate for `label_pairs` (labels in text order joined by "-"); None allows all."""
    if label_pairs is None:
        return "true"
    pair_label = """if(drug.begin < event.begin,
        drug.entity || '-' || event.entity, event.entity || '-' || drug.entity)"""
    if not case_sensitive:
        label_pairs, pair_label = [
            pair.lower() for pair in label_pairs
        ], f"lower({pair_label})"
    return f"array_contains({literal(label_pairs)}::array<string>, {pair_label})"


def filter_label_pairs(
    pairs: DataFrame, label_pairs: Sequence[str] | None, case_sensitive: bool = False
) -> DataFrame:
    """Keep pairs matching `label_pairs`, such as "Drug_BrandName-ADE" when the drug comes first."""
    return pairs.filter(allowed_pair_predicate(label_pairs, case_sensitive))


def with_syntactic_distance(pairs: DataFrame) -> DataFrame:
    """Add `distance`, the edge count between anchors, or null if ancestor paths are disjoint."""
    paths = ("drug.lineage", "event.lineage")
    with_ancestor = with_pushdown_barrier(
        pairs, "meeting", lowest_common_ancestor(*paths)
    )
    return with_ancestor.selectExpr(
        "* EXCEPT (meeting)", f"{tree_distance(*paths, 'meeting')} AS distance"
    )


def filter_by_syntactic_distance(pairs: DataFrame, max_distance: int) -> DataFrame:
    """Add `distance` and keep pairs within `max_distance` edges. Requires mention features."""
    return with_syntactic_distance(pairs).filter(f"distance <= {max_distance}")


def score_pairs(pairs: DataFrame, weights: RelationWeights) -> DataFrame:
    """Add `score` to each pair. Requires a `distance` column."""
    return pairs.withColumn("score", F.expr(weights.score()))


def label_relations(
    scored: DataFrame, positive: str = RELATED, negative: str = NOT_RELATED
) -> DataFrame:
    """Add a `relation` label: `positive` if the score is above 0, otherwise `negative`."""
    return scored.withColumn(
        "relation", F.expr(f"if(score > 0, {literal(positive)}, {literal(negative)})")
    )


def drop_mention_features(pairs: DataFrame) -> DataFrame:
    """Prune `drug` and `event` to their `SPAN_FIELDS` so that scored pairs are cheap to store."""
    spans = {
        side: F.expr(f"struct({', '.join(f'{side}.{name}' for name in SPAN_FIELDS)})")
        for side in ("drug", "event")
    }
    return pairs.withColumns(spans)


def to_text_order(pairs: DataFrame) -> DataFrame:
    """Flatten `drug` and `event` into span columns suffixed 1 (earlier mention) and 2 (later)."""
    span_exprs = [
        f"if(drug.begin < event.begin, {if_drug_first}.{name}, {if_event_first}.{name}) AS {name}{suffix}"
        for suffix, if_drug_first, if_event_first in (
            (1, "drug", "event"),
            (2, "event", "drug"),
        )
        for name in SPAN_FIELDS
    ]
    return pairs.selectExpr("* EXCEPT (drug, event)", *span_exprs)


def collect_related_mentions(
    sentences: DataFrame,
    weights: RelationWeights,
    max_distance: int,
    of: str = "mentions",
    pair_predicate: str = "true",
    class_names: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per mention in `of`, with the `begin` and `chunk` of its related `partners`.

    Requires mention features. Only pairs matching `pair_predicate` are included. If `class_names`
    gives the related and unrelated labels, `partners` includes both classes with their `relation`.

    Each pair is scored once from each side. This is cheaper than shuffling pairs and lets each
    mention's partners be aggregated within a single task. Blocks reference their own mentions by
    index, so each mention is shuffled only once per block.
    """
    is_drug = _has_label_expr("mention", DRUG_LABELS)
    is_event = _has_label_expr("mention", EVENT_LABELS)
    candidates = f"CASE WHEN {is_drug} THEN events WHEN {is_event} THEN drugs END"
    positions = f"transform({of}, (m, nth) -> nth)"
    pairs = (
        in_blocks(
            sentences, positions, mentions="mentions", is_parsed="size(context) > 0"
        )
        .selectExpr(
            "* EXCEPT (own, mentions, is_parsed)",
            f"slice({of}, block, size(own)) AS own",
            f"if(is_parsed, {DRUG_MENTIONS_EXPR}, NULL) AS drugs",
            f"if(is_parsed, {EVENT_MENTIONS_EXPR}, NULL) AS events",
        )
        .selectExpr("* EXCEPT (own)", "explode_outer(own) AS mention")
        .selectExpr(
            "* EXCEPT (drugs, events)",
            f"posexplode_outer({candidates}) AS (nth, other)",
        )
        .selectExpr(
            "*",
            f"if({is_drug}, mention, other) AS drug",
            f"if({is_drug}, other, mention) AS event",
        )
    )
    is_partner = f"distance <= {max_distance} AND {pair_predicate}"
    scored = score_pairs(with_syntactic_distance(pairs), weights)
    fields = "other.begin, other.chunk"
    if class_names:
        scored = label_relations(scored, *class_names)
        fields = f"{fields}, relation"
    else:
        is_partner += " AND score > 0"
    return (
        scored.filter(f"coalesce(nth, 0) = 0 OR {is_partner}")
        .selectExpr(
            *scalar_columns(sentences),
            "block",
            *(f"mention.{name}" for name in SPAN_FIELDS),
            f"if({is_partner}, struct({fields}), NULL) AS partner",
        )
        .groupBy(*scalar_columns(sentences), "block", *SPAN_FIELDS)
        .agg(F.expr("sort_array(collect_list(partner)) AS partners"))
        .drop("block")
    )
