"""Queries for drug and adverse event recognition and lexicon maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notevigil.analytics import term_lists
from notevigil.functions.sql import literal
from notevigil.labels import ADE, DEFAULT_DRUG_MODEL, DRUG, EVENT_MODEL
from notevigil.operators.chunks import (
    LabelProfiles,
    explode_chunks,
    explode_chunk_tokens,
    filter_chunks_by_profile,
    assign_bio_tags,
)
from notevigil.operators.frames import aggregate_by
from notevigil.operators.lexicon import TermMatcher
from notevigil.operators.segmentation import extract_words, build_sentence_frame
from notevigil.operators.tagging import extract_token_features
from notevigil.plans.analyser import Analyser
from notevigil.queries.inputs import load_analyser_and_notes, load_notes
from notevigil.sources.tables import DataFolder
from notevigil.training.corpus import distinct_sentences, extract_labelled_chunks

CHUNK_COLUMNS = (
    "doc_id",
    "sent_id",
    "begin",
    "end",
    "tok_begin",
    "tok_end",
    "chunk",
    "entity",
    "source_label",
)
IS_EVENT_MODEL = f"model = {literal(EVENT_MODEL)}"


def _unmerged_chunks(
    notes: DataFrame, lexicon: DataFrame, profiles: LabelProfiles
) -> DataFrame:
    matches = TermMatcher(lexicon, profiles).find(build_sentence_frame(notes))
    return explode_chunks(filter_chunks_by_profile(matches), "chunks")


def _drug_chunks(analyser: Analyser, notes: DataFrame) -> DataFrame:
    lexicon = analyser.models["lexicon"].filter(f"NOT {IS_EVENT_MODEL}")
    return _unmerged_chunks(notes, lexicon, analyser.profiles)


def tag_adverse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a BIO tag to each token using the adverse event lexicon."""
    data, notes = load_notes(spark, data_dir)
    matcher = TermMatcher(data["lexicon"].filter(IS_EVENT_MODEL))
    sentences = matcher.find(build_sentence_frame(notes), keep_all=True)
    return assign_bio_tags(sentences, "chunks").drop("sent_begin")


def tag_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens matched by each drug lexicon, without filtering by label."""
    data, notes = load_notes(spark, data_dir)
    matcher = TermMatcher(data["lexicon"].filter(f"NOT {IS_EVENT_MODEL}"))
    tagged = explode_chunk_tokens(matcher.find(build_sentence_frame(notes)))
    return tagged.select("model", "doc_id", "sent_id", "tok_id", "token", "tag")


def tag_entities_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each token using the statistical event and drug taggers."""
    data, notes = load_notes(spark, data_dir)
    tagger = Analyser(data, tagger="weighted").entity_finder
    tagged = tagger.tag(extract_token_features(build_sentence_frame(notes)))
    return tagged.select("doc_id", "sent_id", "tok_id", "token", "ade_tag", "drug_tag")


def chunk_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the corpus's manually annotated token tags to labelled spans."""
    return extract_labelled_chunks(
        distinct_sentences(DataFolder(spark, data_dir)["labelled_sentences"])
    )


def apply_label_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each model's chunks by its label profile and map them to the report labels."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    chunks = _unmerged_chunks(notes, analyser.models["lexicon"], analyser.profiles)
    return chunks.select("model", *CHUNK_COLUMNS)


def label_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches by model and label, showing whether the profile keeps or drops each label."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    matches = TermMatcher(analyser.models["lexicon"], analyser.profiles).find(
        build_sentence_frame(notes)
    )
    return term_lists.count_label_usage(explode_chunks(matches, "chunks"))


def merge_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each note's drug and event mentions with overlaps resolved."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    return analyser.mentions(notes).select(*CHUNK_COLUMNS)


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often one term overrides another when drug and event chunks are merged."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    return term_lists.count_merge_conflicts(analyser.sentences(notes))


def drug_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise agreement between drug models across all notes."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    return term_lists.compute_model_agreement(
        _drug_chunks(analyser, notes), analyser.drug_models
    )


def drug_model_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drug span with the models that detected it."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    return term_lists.compute_model_consensus(
        _drug_chunks(analyser, notes), len(analyser.drug_models)
    )


def misspelt_drug_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words missed by the default drug model that are likely misspellings of its drug terms."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    is_drug = f"model = {literal(DEFAULT_DRUG_MODEL)} AND label = 'DRUG'"
    drugs = analyser.models["lexicon"].filter(is_drug)
    return term_lists.find_misspelling_candidates(
        analyser.sentences(notes, keep_all=True), drugs
    )


def expand_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new terms by word vector similarity to known terms, with their corpus frequencies."""
    data, notes = load_notes(spark, data_dir)
    sources = [(DEFAULT_DRUG_MODEL, "DRUG", DRUG), (EVENT_MODEL, "ADE", ADE)]
    seeds = term_lists.select_seed_words(data["lexicon"], sources)
    candidates = term_lists.expand_lexicon(seeds, data["word_vectors"])
    word_counts = aggregate_by(extract_words(notes), ["word"], "count(*) AS n")
    return candidates.join(word_counts.hint("merge"), "word", "left").fillna({"n": 0})
