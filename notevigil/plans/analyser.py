"""End-to-end analysis from notes to report, with a method for each intermediate result."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, expr
from pyspark.sql.types import ArrayType

from notevigil.functions.encoders import encode_trigrams
from notevigil.functions.sql import literal
from notevigil.labels import (
    ADE,
    AUTOMATIC,
    DEFAULT_DRUG_MODELS,
    DRUG,
    EVENT_MODEL,
    MAX_SYNTACTIC_DISTANCE,
    NOT_RELATED,
    RELATED,
)
from notevigil.operators.chunks import (
    LabelProfiles,
    explode_chunks,
    chunks_from_tags,
    filter_chunks_by_profile,
    merge_chunks,
    read_profiles,
)
from notevigil.operators.coding import (
    AnyIndex,
    CodeResolver,
    index_terminology,
    get_index_fingerprint,
)
from notevigil.operators.encoding import AnyEncoder, validate_encoder
from notevigil.operators.frames import collect_bounded, with_pushdown_barrier
from notevigil.operators.lexicon import TermMatcher
from notevigil.operators.parsing import HeadParser, Parser
from notevigil.operators.relations import (
    DRUG_MENTIONS_EXPR,
    HAS_PAIRS,
    RelationWeights,
    candidate_pairs,
    add_mention_features,
    allowed_pair_predicate,
    filter_label_pairs,
    collect_related_mentions,
    label_relations,
    add_context_layer,
    score_pairs,
    filter_by_syntactic_distance,
    drop_mention_features,
)
from notevigil.operators.reports import (
    build_entity_report,
    explode_related_mentions,
    build_pairs_report,
)
from notevigil.operators.segmentation import build_sentence_frame
from notevigil.operators.sequences import SequenceTagger, load_tagger
from notevigil.operators.tagging import MAX_TAGS, LinearTagger
from notevigil.operators.word_parsing import WordParser, get_pos_tagger_name
from notevigil.session import run_concurrently, prepare_session
from notevigil.sources.model_store import UnknownModelError
from notevigil.sources.tables import Tables

TAGGERS = tuple(DEFAULT_DRUG_MODELS)

# Names of the `Analyser` attributes that cache its initialised models.
COMPONENT_NAMES = ("entity_finder", "pos_tagger", "parser", "relation_weights", "coder")

# Default label mappings for the statistical taggers, used when no label profile is set.
EVENT_TAGGER_PROFILE = {"ADE": ADE}
DRUG_TAGGER_PROFILE = {"DRUG": DRUG, "Drug_BrandName": DRUG, "Drug_Ingredient": DRUG}


class Analyser:
    """Extracts drugs, adverse events and their relations from notes, and resolves their codes.

    Input notes must have a `text` column. The remaining columns must identify the note and are
    passed through to the result, so select only those you need. Models are lazily initialised
    and cached, and only the tables that a result depends on are read.

    Args:
        models: The model tables, keyed by name.
        drug_model: The lexicon or tagger for drugs. If None, each note's `drug_model` is used.
            That column may be an array: the note is tokenized once and analysed with each model.
        tagger: The entity recognition method: "lexicon" for term matching, "weighted" for
            per-token statistical tagging, or "sequence" for sentence-level sequence tagging.
        encoder: Embeds mention texts and terms for code resolution.
        code_index: A saved index built with the same encoder, used instead of the terminology.
        max_distance: The maximum number of dependency edges between a drug and a related event.
        label_pairs: The allowed label pairs, in text order, such as "Drug_BrandName-ADE".
            By default a drug and an event are paired in either order.
        case_sensitive: Whether `label_pairs` matching is case-sensitive.
        relation_names: The output labels for related and unrelated pairs.
        event_tagger: The statistical tagger for events.
        label_profile: The profile in `label_profiles` that filters and renames the labels of the
            statistical drug tagger. If set, the event tagger uses the "ade" profile.
        parser: The name of a fitted lexicalised parser, used with its own part-of-speech tagger
            instead of the "pos" tagger and the arc weights.
    """

    def __init__(
        self,
        models: Tables,
        drug_model: str | None = AUTOMATIC,
        tagger: Literal["lexicon", "weighted", "sequence"] = "lexicon",
        encoder: AnyEncoder = encode_trigrams,
        code_index: AnyIndex | None = None,
        max_distance: int = MAX_SYNTACTIC_DISTANCE,
        label_pairs: Sequence[str] | None = None,
        case_sensitive: bool = False,
        relation_names: Sequence[str] = (RELATED, NOT_RELATED),
        event_tagger: str = EVENT_MODEL,
        label_profile: str | None = None,
        parser: str | None = None,
    ):
        if tagger not in TAGGERS:
            raise ValueError(f"unknown tagger {tagger!r}; choose from {TAGGERS}")
        if tagger == "lexicon" and (event_tagger, label_profile) != (EVENT_MODEL, None):
            raise ValueError(
                "event_tagger and label_profile only apply to statistical taggers"
            )
        self.models = models
        self.default_drug_model = DEFAULT_DRUG_MODELS[tagger]
        self.drug_model = (
            self.default_drug_model if drug_model == AUTOMATIC else drug_model
        )
        self.event_model = event_tagger
        self.label_profile = label_profile
        self.tagger = tagger
        self.parser_name = parser
        self.encoder = encoder
        self.code_index = code_index
        self.max_distance = max_distance
        self.label_pairs = label_pairs
        self.case_sensitive = case_sensitive
        self.relation_names = relation_names

    def model_kinds(self) -> list[str]:
        """Return the model tables this configuration reads, excluding the terminology."""
        parser_kinds = (
            ["pos_ranks", "arc_weights"]
            if self.parser_name is None
            else ["parser_weights"]
        )
        kinds = ["word_vectors", "tagger_weights", *parser_kinds, "relation_weights"]
        if self.tagger == "lexicon":
            return [*kinds, "lexicon", "label_profiles"]
        return kinds if self.label_profile is None else [*kinds, "label_profiles"]

    @cached_property
    def profiles(self) -> LabelProfiles:
        return read_profiles(self.models["label_profiles"])

    @cached_property
    def drug_models(self) -> list[str]:
        """The valid values for `drug_model`."""
        if self.tagger == "lexicon":
            return sorted(set(self.profiles) - {EVENT_MODEL})
        is_drug_tag = expr("substring(tag, 3)").isin(list(self._drug_tagger_profile()))
        models_df = (
            self.models["tagger_weights"].filter(is_drug_tag).select("model").distinct()
        )
        model_names = {
            row.model for row in collect_bounded(models_df, MAX_TAGS, "taggers")
        }
        return sorted(model_names - {self.event_model})

    @cached_property
    def entity_finder(self) -> TermMatcher | LinearTagger:
        selected = self.drug_models if self.drug_model is None else [self.drug_model]
        if unknown := set(selected) - set(self.drug_models):
            self._refuse_unless_blank(*unknown)
        if self.tagger == "lexicon":
            lexicon = self.models["lexicon"].filter(
                col("model").isin(EVENT_MODEL, *selected)
            )
            return TermMatcher(lexicon, self.profiles)
        tag_columns = {model: f"drug_tag{i or ''}" for i, model in enumerate(selected)}
        weights = self.models["tagger_weights"]
        vectors = self.models["word_vectors"]
        tagger_type = LinearTagger if self.tagger == "weighted" else SequenceTagger
        return tagger_type(
            weights, {self.event_model: "ade_tag", **tag_columns}, vectors
        )

    def _refuse_unless_blank(self, model: str) -> None:
        """Raise unless `model` only has the "O" tag and so intentionally finds no entities."""
        if self.tagger != "lexicon":
            model_weights = self.models["tagger_weights"].filter(col("model") == model)
            if model_weights.selectExpr("every(tag = 'O')").first()[0]:
                return
        raise UnknownModelError(
            f"no drug model {model!r} with a label that its profile keeps; "
            f"choose from {self.drug_models}"
        )

    def _drug_tagger_profile(self) -> dict[str, str]:
        if self.label_profile is None:
            return DRUG_TAGGER_PROFILE
        if self.label_profile not in self.profiles:
            raise UnknownModelError(
                f"unknown label profile {self.label_profile!r}; choose from {list(self.profiles)}"
            )
        return dict(self.profiles[self.label_profile])

    def _tagger_profiles(self) -> LabelProfiles:
        has_profile = self.label_profile is not None
        event_profile = (
            self.profiles.get(EVENT_MODEL, {}) if has_profile else EVENT_TAGGER_PROFILE
        )
        drug_profiles = dict.fromkeys(
            self.entity_finder.outputs, self._drug_tagger_profile()
        )
        return drug_profiles | {self.event_model: event_profile}

    @cached_property
    def pos_tagger(self) -> LinearTagger:
        model = (
            "pos" if self.parser_name is None else get_pos_tagger_name(self.parser_name)
        )
        return load_tagger(self.models["tagger_weights"], {model: "pos"})

    @cached_property
    def parser(self) -> Parser:
        if self.parser_name is None:
            return HeadParser(self.models["pos_ranks"], self.models["arc_weights"])
        weights = self.models["parser_weights"].filter(col("model") == self.parser_name)
        if weights.isEmpty():
            raise UnknownModelError(f"no parser weights for {self.parser_name!r}")
        return WordParser(weights)

    @cached_property
    def relation_weights(self) -> RelationWeights:
        weights = self.models["relation_weights"]
        vectors = self.models["word_vectors"]
        return RelationWeights(weights, vectors)

    def index(self) -> AnyIndex:
        """Return `code_index` after validating its encoder, or index the terminology if unset."""
        if self.code_index is None:
            return index_terminology(self.models["terminology"], self.encoder)
        validate_encoder(
            SparkSession.active(), get_index_fingerprint(self.code_index), self.encoder
        )
        return self.code_index

    @cached_property
    def coder(self) -> CodeResolver:
        return CodeResolver(self.index(), self.encoder)

    def prepare(self, spark: SparkSession, *components: str) -> Analyser:
        """Eagerly initialise `components` in parallel. Defaults to all of `COMPONENT_NAMES`."""
        prepare_session(spark)
        run_concurrently(
            spark,
            *(partial(getattr, self, name) for name in components or COMPONENT_NAMES),
        )
        return self

    def pin(self, spark: SparkSession, *components: str) -> Analyser:
        """Run `prepare` and preload the lookup tables so they are read only once across batches."""
        self.prepare(spark, *components)
        instances = [getattr(self, name) for name in components or COMPONENT_NAMES]
        lookups = [
            lookup
            for instance in instances
            for lookup in getattr(instance, "lookups", [])
        ]
        run_concurrently(spark, *(lookup.pin for lookup in lookups))
        return self

    def found(self, notes: DataFrame, keep_all: bool = False) -> DataFrame:
        """Return a sentence frame with all detected `chunks`, regardless of label.

        Sentences without a match may be dropped unless `keep_all` is set.
        """
        if notes.columns == ["text"]:
            raise ValueError("notes need a column that identifies them, such as doc_id")
        sentences = build_sentence_frame(notes)
        if self.drug_model is not None:
            return self._find(sentences, keep_all)
        if _has_drug_model_array(notes):
            sentences = sentences.withColumn("drug_model", explode_outer("drug_model"))
        if self.tagger == "lexicon":
            return self.entity_finder.find(
                sentences, self._is_chosen("model"), keep_all
            )
        return self._of_chosen_models(self._find(sentences, keep_all))

    def _find(self, sentences: DataFrame, keep_all: bool = False) -> DataFrame:
        finder = self.entity_finder
        if self.tagger == "lexicon":
            return finder.find(sentences, keep_all=keep_all)
        tagged = finder.tag_sentences(sentences)
        profiles = self._tagger_profiles()
        return chunks_from_tags(tagged, sentences, finder.outputs, profiles, keep_all)

    def _is_chosen(self, model_col: str) -> str:
        return f"{model_col} IN ({literal(self.event_model)}, drug_model)"

    def _of_chosen_models(self, sentences: DataFrame) -> DataFrame:
        filter_expr = f"filter(chunks, c -> {self._is_chosen('c.model')})"
        return sentences.withColumn("chunks", expr(filter_expr))

    def sentences(self, notes: DataFrame, keep_all: bool = False) -> DataFrame:
        """Run `found`, filter its `chunks` by label profile and merge them into `mentions`."""
        return merge_chunks(filter_chunks_by_profile(self.found(notes, keep_all)))

    def mentions(self, notes: DataFrame) -> DataFrame:
        """Return one row per mention."""
        return explode_chunks(self.sentences(notes), "mentions")

    def coded_mentions(self, notes: DataFrame, keep: str = "true") -> DataFrame:
        """Return the mentions matching the `keep` predicate, with `code`, `term` and `distance`."""
        self.prepare(notes.sparkSession, "entity_finder", "coder")
        return self.coder.attach_codes(self.mentions(notes).filter(keep))

    def with_context(
        self,
        sentences: DataFrame,
        weights: RelationWeights | None = None,
        only: str = "true",
    ) -> DataFrame:
        """Apply `add_context_layer` with this analyser's POS tagger and its parser's inputs."""
        return add_context_layer(
            sentences, self.pos_tagger, weights, only, self.parser.READS
        )

    def trees(self, sentences: DataFrame) -> DataFrame:
        """Return a sentence frame with POS tags in `context` and dependency heads in `heads`."""
        self.prepare(sentences.sparkSession, "pos_tagger", "parser")
        return self.parser.parse(self.with_context(sentences))

    def parsed(
        self, notes: DataFrame, keep: str = "true", scores: bool = True
    ) -> DataFrame:
        """Return the sentences matching `keep`, with the mention features needed for pairing.

        Only sentences that contain both a drug and an event are tagged and parsed.
        """
        scorer = ["relation_weights"] if scores else []
        self.prepare(
            notes.sparkSession, "entity_finder", "pos_tagger", "parser", *scorer
        )
        weights = self.relation_weights if scores else None
        tagged = self.with_context(
            self.sentences(notes).filter(keep), weights, HAS_PAIRS
        )
        return add_mention_features(tagged, self.parser, self.max_distance, scores)

    def parsed_for_every_model(self, notes: DataFrame) -> DataFrame:
        """Return the `parsed` sentences that have mentions, once per loaded `drug_model`.

        Each text is tokenized, matched, tagged and parsed once; only the merge runs per model.
        """
        self.prepare(
            notes.sparkSession, *(name for name in COMPONENT_NAMES if name != "coder")
        )
        sentences = filter_chunks_by_profile(self._find(build_sentence_frame(notes)))
        tagged = self.with_context(
            sentences, self.relation_weights, only="size(chunks) > 1"
        )
        models_expr = literal(
            self.drug_models if self.drug_model is None else [self.drug_model]
        )
        per_model = self.parser.parse(tagged).selectExpr(
            "*", f"explode({models_expr}::array<string>) AS drug_model"
        )
        merged = merge_chunks(self._of_chosen_models(per_model)).filter(
            "size(mentions) > 0"
        )
        return add_mention_features(merged, self.parser, self.max_distance)

    def nearby_pairs(self, parsed: DataFrame) -> DataFrame:
        """Return the allowed candidate pairs within `max_distance`, with their `distance`."""
        allowed = filter_label_pairs(
            candidate_pairs(parsed), self.label_pairs, self.case_sensitive
        )
        return filter_by_syntactic_distance(allowed, self.max_distance)

    def classify(self, parsed: DataFrame) -> DataFrame:
        """Classify the `nearby_pairs` of parsed sentences, adding `score` and `relation`."""
        scored = score_pairs(self.nearby_pairs(parsed), self.relation_weights)
        return label_relations(scored, *self.relation_names)

    def relations(self, notes: DataFrame) -> DataFrame:
        """Return one row per nearby drug-event pair, with `distance`, `score` and `relation`."""
        return self.classify(self.parsed(notes, HAS_PAIRS))

    def coded_pairs(self, notes: DataFrame, related_only: bool = True) -> DataFrame:
        """Return the classified pairs that have both a `drug_code` and an `event_code`."""
        pairs = drop_mention_features(self.prepare(notes.sparkSession).relations(notes))
        coded = self.coder.attach_pair_codes(
            pairs.filter("score > 0") if related_only else pairs
        )
        flagged = with_pushdown_barrier(
            coded, "is_coded", "isnotnull(drug_code) AND isnotnull(event_code)"
        )
        return flagged.filter("is_coded").drop("is_coded")

    def partners(
        self, notes: DataFrame, of: str = "mentions", unrelated: bool = False
    ) -> DataFrame:
        """Return one row per mention, with its related mentions in `partners`.

        Set `of` to `DRUG_MENTIONS_EXPR` or `EVENT_MENTIONS_EXPR` to return only drugs or events.
        If `unrelated` is set, `partners` includes unrelated mentions too, and each entry has its
        `relation`.
        """
        parsed = self.parsed(notes, f"size({of}) > 0")
        is_allowed = allowed_pair_predicate(self.label_pairs, self.case_sensitive)
        labels = self.relation_names if unrelated else None
        return collect_related_mentions(
            parsed, self.relation_weights, self.max_distance, of, is_allowed, labels
        )

    def drug_links(self, notes: DataFrame) -> DataFrame:
        """Pair each drug mention's `drug_code` with each related `event_code`, or null if none."""
        links = explode_related_mentions(
            self.prepare(notes.sparkSession).partners(notes, DRUG_MENTIONS_EXPR)
        )
        pairs = links.selectExpr(
            "*",
            "struct(entity, chunk) AS drug",
            f"struct({literal(ADE)} AS entity, partner AS chunk) AS event",
        )
        coded = self.coder.attach_pair_codes(pairs)
        return coded.select(*notes.drop("text").columns, "drug_code", "event_code")

    def report(self, notes: DataFrame) -> DataFrame:
        """Return one row per mention, with its code and the texts of its related mentions."""
        mentions = self.prepare(notes.sparkSession).partners(notes)
        return build_entity_report(
            self.coder.attach_codes(mentions), notes.drop("text").columns
        )

    def pairs_report(self, notes: DataFrame) -> DataFrame:
        """Return one row per mention, with its code and all classified `pairs`, related or not."""
        mentions = self.prepare(notes.sparkSession).partners(notes, unrelated=True)
        return build_pairs_report(
            self.coder.attach_codes(mentions), notes.drop("text").columns
        )


def _has_drug_model_array(notes: DataFrame) -> bool:
    column_types = {field.name: field.dataType for field in notes.schema}
    return isinstance(column_types.get("drug_model"), ArrayType)
