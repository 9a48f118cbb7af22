"""Drug safety queries over the coded drug-event relations in the full corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notevigil.analytics import profiles, safety
from notevigil.labels import CODE_PAIR
from notevigil.operators.notes import attach_sentences
from notevigil.plans.analyser import Analyser
from notevigil.queries.inputs import load_analyser_and_notes, load_notes
from notevigil.session import run_concurrently


def _related_pairs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    analyser, notes = load_analyser_and_notes(spark, data_dir, *columns)
    return analyser.coded_pairs(notes)


def drug_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return note counts, patient counts and reporting dates for each drug-event code pair."""
    return safety.count_code_pairs(
        _related_pairs(spark, data_dir, "patient_id", "written_at")
    )


def top_partners(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the `k` most frequently related events per drug and drugs per event."""
    return safety.find_top_partners(_related_pairs(spark, data_dir), k)


def drug_event_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each code pair's reporting odds ratio and flag those significantly above 1."""
    return safety.compute_disproportionality_signals(_related_pairs(spark, data_dir))


def drug_event_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly trends for each code pair relative to the drug's mention frequency."""
    analyser, notes = load_analyser_and_notes(spark, data_dir, "written_at")
    return safety.compute_quarterly_trends(analyser.drug_links(notes))


def event_onset_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time to onset from a drug's first mention in a patient's notes to a related event."""
    analyser, notes = load_analyser_and_notes(
        spark, data_dir, "patient_id", "written_at"
    )
    return safety.compute_time_to_onset(analyser.drug_links(notes))


def drug_event_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up related pair counts to every level of both code hierarchies."""
    data, notes = load_notes(spark, data_dir)
    pairs, ancestor_groups = run_concurrently(
        spark,
        lambda: Analyser(data).coded_pairs(notes),
        lambda: safety.find_ancestor_groups(data["terminology"]),
    )
    return safety.roll_up_pairs(pairs, ancestor_groups)


def drug_combination_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events that a note attributes to two drugs, to identify potential drug interactions."""
    return safety.count_drug_combination_events(
        _related_pairs(spark, data_dir, "patient_id")
    )


def similar_drug_profiles(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each drug, find the `k` drugs with the most similar adverse event profiles."""
    return profiles.find_similar_profiles(_related_pairs(spark, data_dir), k)


def site_reporting_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's adverse event reporting rate with the rate expected from its note type mix."""
    analyser, notes = load_analyser_and_notes(spark, data_dir, "site", "note_type")
    return safety.compute_site_reporting_rates(
        notes, analyser.relations(notes).filter("score > 0")
    )


def relation_evidence(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the `k` highest-scoring supporting sentences for each code pair."""
    data, notes = load_notes(spark, data_dir)
    top_evidence = safety.select_top_evidence(Analyser(data).coded_pairs(notes), k)
    return attach_sentences(top_evidence, data["notes"]).select(
        *CODE_PAIR, "rank", "doc_id", "sent_id", "score", "sentence"
    )


def conflicting_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients whose notes both affirm and deny that a drug caused an event."""
    analyser, notes = load_analyser_and_notes(
        spark, data_dir, "patient_id", "written_at"
    )
    return safety.find_conflicting_relations(
        analyser.coded_pairs(notes, related_only=False)
    )
