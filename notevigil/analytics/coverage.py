"""Corpus size statistics and word vector vocabulary coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from notevigil.functions.text import extract_tokens, split_sentence_pieces
from notevigil.operators.frames import aggregate_by
from notevigil.operators.joins import LookupTable
from notevigil.operators.segmentation import extract_words


def count_words(words: DataFrame) -> DataFrame:
    """Return the frequency `n`, note count `n_notes` and `first_doc_id` for each `word`.

    Pre-aggregating by note needs no shuffle, and turns the distinct count into a sum.
    """
    per_note = aggregate_by(words, ["doc_id", "word"], "count(*) AS n")
    return aggregate_by(
        per_note,
        ["word"],
        "sum(n) AS n",
        "count(*) AS n_notes",
        "min(doc_id) AS first_doc_id",
    )


def _build_vocabulary_lookup(word_vectors: DataFrame) -> LookupTable:
    return LookupTable(
        word_vectors.selectExpr("token AS word", "true AS is_known"), "word"
    )


def count_oov_words(notes: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Apply `count_words` to out-of-vocabulary words that contain at least one letter."""
    oov_words = _build_vocabulary_lookup(word_vectors).join(
        extract_words(notes), "left_anti"
    )
    return count_words(oov_words).filter(r"word RLIKE r'\p{L}'")


def profile_corpus(
    notes: DataFrame, word_vectors: DataFrame, by: list[str]
) -> DataFrame:
    """Compute note, sentence and token counts and the out-of-vocabulary rate per group.

    A note or sentence is counted on its first token, so one aggregation covers all three levels.
    """
    tokens = (
        notes.selectExpr(
            *by,
            f"posexplode_outer({split_sentence_pieces('text')}) AS (sent_id, sentence)",
        )
        .selectExpr(
            "*", f"posexplode_outer({extract_tokens('sentence')}) AS (tok_id, token)"
        )
        .selectExpr(*by, "sent_id", "tok_id", "lower(token) AS word")
    )
    return aggregate_by(
        _build_vocabulary_lookup(word_vectors).join(tokens),
        by,
        "count_if(coalesce(sent_id + tok_id, 0) = 0) AS n_notes",
        "count_if(sent_id IS NULL) AS n_empty",
        "count_if(tok_id = 0) AS n_sentences",
        "count(tok_id) AS n_tokens",
        "coalesce(max(tok_id) + 1, 0) AS longest_sentence",
        "try_divide(count(tok_id) - count(is_known), count(tok_id)) AS oov_share",
    )
