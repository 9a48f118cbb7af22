"""Queries that resolve mentions to codes and assess match quality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from notevigil.analytics import codes
from notevigil.functions.encoders import Encoder, encode_subwords
from notevigil.functions.sql import literal
from notevigil.labels import ADE, DRUG
from notevigil.operators import coding
from notevigil.operators.notes import attach_sentences, join_cohort_notes
from notevigil.plans.analyser import Analyser
from notevigil.plans.upkeep import CodedMentions
from notevigil.queries.inputs import load_analyser_and_notes, load_notes, open_store
from notevigil.sources.files import save_table
from notevigil.sources.scratch import new_scratch_path, stage
from notevigil.sources.tables import DataFolder

MENTION_COLUMNS = ("doc_id", "begin", "end", "chunk")
MATCH_COLUMNS = ("code", "term", "distance")


def _resolve(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    coded = analyser.coded_mentions(notes, keep=f"entity = {literal(entity)}")
    return coded.select(*MENTION_COLUMNS, *MATCH_COLUMNS)


def embed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mention with its embedding and target code system."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    return coding.embed_chunks(
        analyser.mentions(notes).select(*MENTION_COLUMNS, "entity")
    )


def resolve_icd10cm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each adverse event mention to the nearest ICD-10-CM code."""
    return _resolve(spark, data_dir, ADE)


def resolve_rxnorm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each drug mention to the nearest RxNorm code."""
    return _resolve(spark, data_dir, DRUG)


def resolve_with_user_encoder(
    spark: SparkSession, data_dir: str, encoder: Encoder = encode_subwords
) -> DataFrame:
    """Resolve each mention to the nearest code using the given encoder."""
    data, notes = load_notes(spark, data_dir)
    coded = Analyser(data, encoder=encoder).coded_mentions(notes)
    return coded.select(*MENTION_COLUMNS, "entity", *MATCH_COLUMNS)


def code_candidates(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the `k` nearest codes and the mention count for each surface form."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    nearest = analyser.coder.nearest(
        coding.count_surface_forms(analyser.mentions(notes)), k
    )
    return nearest.select("entity", "text", "rank", *MATCH_COLUMNS, "n_mentions")


def resolve_codes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each surface form to a code using approximate nearest neighbour search."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    resolver = coding.CodeResolver(
        coding.index_terminology(analyser.models["terminology"]), approximate=True
    )
    surface_forms = stage(coding.count_surface_forms(analyser.mentions(notes)))
    nearest = resolver.nearest(surface_forms.select("entity", "text")).drop("rank")
    return surface_forms.join(nearest, ["entity", "text"], "left")


def resolve_given_vectors(
    spark: SparkSession, data_dir: str, dimensions: int = 64
) -> DataFrame:
    """Find each precomputed embedding's nearest labelled neighbour to assess class separation."""
    return codes.find_nearest_labelled_neighbours(
        DataFolder(spark, data_dir)["embeddings"], dimensions
    )


def terminology_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes whose term embeddings are close enough to be confused."""
    terminology = DataFolder(spark, data_dir)["terminology"]
    return codes.find_terminology_collisions(coding.index_terminology(terminology))


def recode_after_update(
    spark: SparkSession, data_dir: str, released_on: date = date(2024, 1, 1)
) -> DataFrame:
    """Code all mentions with terms that predate `released_on`, then apply the rest as a new release."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    terminology = analyser.models["terminology"]
    is_new = f"coalesce(added_on >= DATE '{released_on}', false)"
    initial_resolver = coding.CodeResolver(
        coding.index_terminology(terminology.filter(f"NOT {is_new}"))
    )
    coded_mentions = CodedMentions(spark, new_scratch_path(spark, "coded-mentions"))
    coded_mentions.create(initial_resolver.attach_codes(analyser.mentions(notes)))
    coded_mentions.apply_release(terminology.filter(is_new))
    return coded_mentions.read().drop("term", "distance")


def mention_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster mention surface forms by spelling similarity."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    return codes.cluster_text_variants(
        coding.count_surface_forms(analyser.mentions(notes))
    )


def cohort_code_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each code's prevalence in each review cohort with its prevalence across all notes."""
    data, notes = load_notes(spark, data_dir)
    cohort_notes = join_cohort_notes(notes.select("doc_id"), data["review_requests"])
    return codes.compute_cohort_prevalence(
        Analyser(data).coded_mentions(notes), cohort_notes, notes.count()
    )


def review_sample(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Deterministically sample coded mentions and their sentences, stratified by entity and note type."""
    data, notes = load_notes(spark, data_dir, "note_type")
    analyser = Analyser(data)
    strata = ["entity", "note_type"]
    mentions = analyser.mentions(notes).select(
        *strata, "doc_id", "sent_id", "begin", "chunk"
    )
    sample = analyser.coder.attach_codes(
        codes.stratified_sample(mentions, strata, size)
    )
    return attach_sentences(sample, data["notes"]).select(
        *strata, "draw", "n_stratum", "doc_id", "begin", "chunk", "code", "sentence"
    )


def patients_per_code_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per code, by quarter and overall, from saved sketches."""
    analyser, notes = load_analyser_and_notes(
        spark, data_dir, "patient_id", "received_at"
    )
    sketches = codes.build_patient_sketches(analyser.coded_mentions(notes))
    return codes.estimate_patients_per_code(
        save_table(sketches, new_scratch_path(spark, "patient-sketches"))
    )


def match_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the distance between mentions and their matched terms, by entity and site."""
    analyser, notes = load_analyser_and_notes(spark, data_dir, "site")
    return codes.compute_match_distance_quantiles(
        analyser.coded_mentions(notes), by=["entity", "site"]
    )
