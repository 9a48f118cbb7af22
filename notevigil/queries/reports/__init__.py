"""Queries that produce the report, annotated notes and derived views."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from notevigil.operators import markup, reports
from notevigil.operators.encoding import WordVectorEncoder
from notevigil.plans import annotation
from notevigil.plans.analyser import Analyser
from notevigil.plans.reviews import ReviewDesk
from notevigil.plans.transformer import EntityReporter
from notevigil.plans.upkeep import IncrementalReport
from notevigil.queries.inputs import load_analyser_and_notes, load_notes
from notevigil.sources.scratch import new_scratch_path
from notevigil.sources.tables import DataFolder


def run_saved_analyser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an analysis with custom settings as an ML pipeline, then reload and run it.

    Codes are resolved using mean word vectors. A drug is paired only with later events at most six
    dependency edges away.
    """
    data = DataFolder(spark, data_dir)
    path = new_scratch_path(spark, "pipeline")
    reporter = EntityReporter(
        data,
        encoder=WordVectorEncoder(data["word_vectors"]),
        drug_model="broad_enriched",
        label_pairs=["Drug_BrandName-ADE", "ade-drug_brandname"],
        case_sensitive=True,
        max_distance=6,
        relation_names=["linked", "unlinked"],
        layout="pairs",
    )
    Pipeline(stages=[reporter]).fit(data["notes"]).save(path)
    return PipelineModel.load(path).transform(data["notes"])


def update_report(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = (date(2024, 7, 1), date(2024, 10, 1)),
) -> DataFrame:
    """Build a report incrementally, starting a new batch at each `received_at` cutoff."""
    data = DataFolder(spark, data_dir, check=True)
    analyser = Analyser(data).pin(spark)
    report = IncrementalReport(spark, new_scratch_path(spark, "live-report"))
    cutoff_filters = [
        f"received_at >= TIMESTAMP_NTZ '{cutoff}'" for cutoff in sorted(cutoffs)
    ]
    for batch_id, (start_filter, end_filter) in enumerate(
        pairwise(["true", *cutoff_filters, "false"])
    ):
        report.apply(
            analyser,
            data["notes"].filter(f"{start_filter} AND NOT {end_filter}"),
            batch_id,
        )
    report.compact()
    return report.read()


def answer_review_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the response or rejection reason for each review request."""
    data = DataFolder(spark, data_dir, check=True)
    handler = ReviewDesk(data["notes"], data)
    return handler.save_answers(
        data["review_requests"], new_scratch_path(spark, "answers")
    )


def annotate_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per note with all its annotation layers."""
    return annotation.annotate(*load_analyser_and_notes(spark, data_dir))


def export_annotations(
    spark: SparkSession, data_dir: str, drug_model: str = "drugs_greedy"
) -> DataFrame:
    """Export all eighteen annotation layers, including tags, trees and embeddings, to a table."""
    data, notes = load_notes(spark, data_dir)
    output_path = new_scratch_path(spark, "annotations")
    return annotation.export_annotations(Analyser(data, drug_model), notes, output_path)


def flatten_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the chunk layers of the annotated notes into rows."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    annotated = annotation.annotate(analyser, notes, annotation.CHUNK_LAYERS)
    return annotation.flatten_mentions(annotated)


def count_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the drug mentions and event mentions in each note."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    return reports.count_entities(analyser.mentions(notes), by=["doc_id"])


def entity_count_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corpus-wide mention counts as a matrix for a bar chart."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    return reports.entity_count_matrix(reports.count_entities(analyser.mentions(notes)))


def mark_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each note's text with its mentions marked inline."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    return markup.mark_entities(notes, analyser.mentions(notes))


def highlight_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each note as HTML, highlighting each mention with its code and related mentions."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    return markup.highlight_notes(notes, analyser.report(notes))
