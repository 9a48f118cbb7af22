"""Queries for drug-event relation extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notevigil.analytics import cooccurrence
from notevigil.operators import relations, reports
from notevigil.queries.inputs import load_analyser_and_notes
from notevigil.sources.tables import DataFolder
from notevigil.training.corpus import (
    distinct_sentences,
    count_dependency_paths,
    filter_valid_trees,
)


def _flatten_pairs(pairs: DataFrame, *extra_columns: str) -> DataFrame:
    span_columns = [
        f"{field}{side}" for side in (1, 2) for field in relations.SPAN_FIELDS
    ]
    return relations.to_text_order(pairs).select(
        "doc_id", "sent_id", *span_columns, *extra_columns
    )


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all drug-event pairs that occur in the same sentence."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    return _flatten_pairs(relations.candidate_pairs(analyser.sentences(notes)))


def within_syntactic_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs that are at most ten edges apart in their sentence's dependency tree."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    parsed = analyser.parsed(notes, relations.HAS_PAIRS, scores=False)
    return _flatten_pairs(analyser.nearby_pairs(parsed), "distance")


def classify_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pair within the syntactic distance limit and classify it as related or unrelated."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    return _flatten_pairs(analyser.relations(notes), "distance", "score", "relation")


def relation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each note's relation graph as drug-to-event edges."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    return reports.relation_edges(analyser.relations(notes))


def link_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per mention and related mention; mentions with no relations appear once."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    links = reports.explode_related_mentions(analyser.partners(notes))
    return links.select(
        "doc_id", "begin", "chunk", "entity", "partner_begin", "partner"
    )


def events_per_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drug mention with the list of events attributed to it."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    drugs = analyser.partners(notes, of=relations.DRUG_MENTIONS_EXPR)
    return drugs.selectExpr(
        "doc_id", "begin", "chunk AS drug", "partners.chunk AS events"
    )


def drugs_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event mention with the list of drugs it is attributed to."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    events = analyser.partners(notes, of=relations.EVENT_MENTIONS_EXPR)
    return events.selectExpr(
        "doc_id", "begin", "chunk AS ade", "partners.chunk AS drugs"
    )


def cross_sentence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a candidate drug for each event whose sentence has no drug mention."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    return cooccurrence.find_cross_sentence_pairs(analyser.sentences(notes))


def drug_event_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentence-level co-occurrences of drug and event surface forms."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    return cooccurrence.count_cooccurrences(analyser.sentences(notes))


def frequent_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent drug-event surface form pairs (0.1% minimum support) in bounded memory."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    return cooccurrence.find_frequent_pairs(analyser.sentences(notes), min_share=0.001)


def relation_path_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dependency paths of related and unrelated pairs in the labelled trees."""
    data = DataFolder(spark, data_dir)
    trees = filter_valid_trees(distinct_sentences(data["labelled_sentences"]))
    return count_dependency_paths(data["labelled_pairs"], trees)
