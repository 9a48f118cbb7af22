"""Sequence tagging tests against brute-force references. Tags and weights are synthetic."""

from __future__ import annotations

import math
from itertools import groupby, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from notevigil import Analyser, DataFolder
from notevigil.operators import sequences
from notevigil.operators.notes import get_latest_notes
from notevigil.operators.relations import add_context_layer
from notevigil.operators.segmentation import build_sentence_frame
from notevigil.operators.sequences import SequenceTagger, viterbi_decode, load_tagger
from notevigil.queries import models
from notevigil.sources.schemas import MODEL_SCHEMAS
from notevigil.training.corpus import distinct_sentences
from tests import clinic, scores


def is_valid_transition(prev_tag: str, tag: str) -> bool:
    return tag[:2] != "I-" or prev_tag[:2] in ("B-", "I-") and prev_tag[2:] == tag[2:]


def test_viterbi_returns_best_path_with_lexicographic_tie_break(monkeypatch):
    monkeypatch.setattr(sequences, "TAG_PAIRS_AT_ONCE", 20)
    rng = np.random.default_rng(0)
    for _ in range(100):
        lengths, transitions = rng.integers(0, 6, 5), rng.choice(
            [0, 1, -np.inf], (4, 3)
        )
        emissions = rng.integers(0, 2, (lengths.sum(), 3)).astype(float)
        expected = []
        for scores in np.split(emissions, np.cumsum(lengths)[:-1]):
            path_scores = {
                path: sum(
                    row[b] + transitions[a + 1, b]
                    for row, a, b in zip(scores, (-1, *path), path)
                )
                for path in product(range(3), repeat=len(scores))
            }
            best_path = max(path_scores, key=path_scores.get)
            expected += (
                best_path if path_scores[best_path] > -np.inf else [-1] * len(scores)
            )
        assert viterbi_decode(emissions, lengths, transitions).tolist() == expected


def reference_viterbi(
    features: list[list[str]], tags: list[str], weights: dict
) -> tuple[str, ...]:
    """Return the best tag sequence, tracking full paths so ties break lexicographically."""
    best_paths = [(0, ("<s>",))]
    for token_features in features:
        emissions = {
            tag: sum(weights[name, tag] for name in token_features if name != "bias")
            for tag in tags
        }
        candidates_per_tag = (
            [
                (cost - emission - weights[path[-1], tag], (*path, tag))
                for cost, path in best_paths
                if is_valid_transition(path[-1], tag)
            ]
            for tag, emission in emissions.items()
        )
        best_paths = [
            min(candidates) for candidates in candidates_per_tag if candidates
        ]
    return min(best_paths)[1][1:]


def test_tagger_handles_long_sentence_and_model_with_no_valid_sequence(spark):
    rows = [("good", "word=ha", "I-X", 2.0), ("good", "bias", "B-X", -1.0)]
    rows += [("good", "bias", "O", 0.5), ("stuck", "bias", "I-X", 1.0)]
    weights_df = spark.createDataFrame(rows, MODEL_SCHEMAS["tagger_weights"])
    notes_df = spark.sql("SELECT 1 AS doc_id, 'oh so' || repeat(' ha', 30000) AS text")
    tagger = SequenceTagger(weights_df, {"good": "good", "stuck": "stuck"})
    tokens_df = tagger.tag_sentences(build_sentence_frame(notes_df))
    tagged_rows = sorted(tokens_df.select("tok_id", "good", "stuck").collect())
    assert [row[1:] for row in tagged_rows] == [
        (tag, None) for tag in ["O", "B-X"] + ["I-X"] * 30_000
    ]


def test_transition_weights_change_extracted_mentions(spark, tmp_path):
    weights = [*clinic.ROWS["tagger_weights"], ("ade", "after=B-ADE", "I-ADE", 0.8)]
    weights.append(("drug", "word=zorvex", "B-DRUG", 1.0))
    notes = [clinic.make_note(1, "Zorvex caused rash everywhere today")]
    data = DataFolder(
        spark, clinic.write_folder(tmp_path, notes=notes, tagger_weights=weights)
    )
    for tagger, event in (("weighted", "rash"), ("sequence", "rash everywhere")):
        report_df = Analyser(data, tagger=tagger).report(
            get_latest_notes(data["notes"], "text")
        )
        relations_by_chunk = dict(report_df.select("chunks", "relations").collect())
        assert relations_by_chunk == {"Zorvex": [event], event: ["Zorvex"]}


def test_distant_word_determines_pos_tag_via_transitions(spark):
    rows = [
        ("word=she", "VERB", 9.0),
        ("word=the", "NOUN", 9.0),
        ("after=<s>", "NOUN", 0.0),
    ]
    rows += [(f"after={tag}", tag, 1.0) for tag in ("NOUN", "VERB")]
    weights_df = spark.createDataFrame(
        [("m", *row) for row in rows], MODEL_SCHEMAS["tagger_weights"]
    )
    texts = ["a b c she", "a b c the", "skipped"]
    sentences_df = build_sentence_frame(
        spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    )

    def predict_pos_tags(model_df):
        tagged_df = add_context_layer(
            sentences_df, load_tagger(model_df, {"m": "pos"}), only="size(pieces) > 1"
        )
        return [
            row.pos
            for row in sorted(tagged_df.select("doc_id", "context.pos").collect())
        ]

    assert predict_pos_tags(weights_df) == [["VERB"] * 4, ["NOUN"] * 4, []]
    assert predict_pos_tags(weights_df.filter("feature LIKE 'word=%'"))[0] == [
        "NOUN",
        "NOUN",
        "NOUN",
        "VERB",
    ]
