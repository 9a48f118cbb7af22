"""Text processing queries for notes, sentences, tokens and syntax."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notevigil.analytics import coverage
from notevigil.operators import segmentation, tagging
from notevigil.operators.notes import join_cohort_notes
from notevigil.operators.notes import select_notes as current_notes_of
from notevigil.operators.relations import add_context_layer
from notevigil.queries.inputs import load_analyser_and_notes, load_notes
from notevigil.sources.scratch import new_scratch_path
from notevigil.sources.tables import DataFolder


def select_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of the notes in each review cohort."""
    data = DataFolder(spark, data_dir)
    requests = data["review_requests"].dropna(subset="cohort")
    return join_cohort_notes(
        current_notes_of(data["notes"], requests, "revision", "text"), requests
    )


def assemble_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each note that has text as a single span with offsets."""
    return segmentation.assemble_documents(load_notes(spark, data_dir)[1])


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split notes into sentences with offsets."""
    return segmentation.split_sentences(load_notes(spark, data_dir)[1])


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split notes into tokens with offsets."""
    return segmentation.tokenize(load_notes(spark, data_dir)[1])


def embed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each token's word vector; out-of-vocabulary tokens are flagged and get a zero vector."""
    data, notes = load_notes(spark, data_dir)
    tokens = segmentation.tokenize(notes).drop("begin", "end")
    return tagging.embed_tokens(tokens, data["word_vectors"])


def tag_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each token with its part of speech."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    tagged = analyser.pos_tagger.tag_sentences(segmentation.build_sentence_frame(notes))
    return tagged.select("doc_id", "sent_id", "tok_id", "token", "pos")


def attach_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token with its head in the sentence's dependency tree."""
    analyser, notes = load_analyser_and_notes(spark, data_dir)
    tagged = add_context_layer(
        segmentation.build_sentence_frame(notes), analyser.pos_tagger
    )
    return (
        tagged.select(
            "*", "context.pos", analyser.parser.heads("context.pos").alias("head_id")
        )
        .selectExpr(
            "doc_id", "sent_id", "posexplode(arrays_zip(pos, head_id)) AS (tok_id, arc)"
        )
        .select("doc_id", "sent_id", "tok_id", "arc.*")
    )


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile text volume and word vector coverage by site and note type."""
    data, notes = load_notes(spark, data_dir, "site", "note_type")
    return coverage.profile_corpus(
        notes, data["word_vectors"], by=["site", "note_type"]
    )


def unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-vocabulary words with their frequencies and where they occur."""
    data, notes = load_notes(spark, data_dir)
    return coverage.count_oov_words(notes, data["word_vectors"])
