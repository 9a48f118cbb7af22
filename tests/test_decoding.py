"""Test decoding sentences without exploding them to token rows. Notes and weights are synthetic."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
from notevigil.operators.segmentation import build_sentence_frame
from notevigil.operators.sequences import SequenceTagger, viterbi_decode
from notevigil.sources.schemas import MODEL_SCHEMAS

TEXT = "Zorvex  caused RASH\tin 2 days. Rash. İtch 😀😀 after ΟΔΟΣ caused rash"
FEATURES = """bias shape=upper shape=digit shape=punct word=rash word=οδος suffix=sed suffix=in
    suffix=😀 prev=<s> prev=caused next=</s> next=rash vec=0 vec=1 after=<s> after=B-X""".split()


@pytest.fixture(scope="module")
def tagger(clinic_data):
    spark, rng = clinic_data.spark, random.Random(5)
    tags = [(model, tag) for model in ("one", "two") for tag in ("O", "B-X", "I-X")]
    weights = [
        (model, feature, tag, rng.gauss(0, 1))
        for model, tag in tags
        for feature in FEATURES
    ]
    vectors = [("rash", [0.3, -0.7]), ("days", [0.1, 0.9])]
    return SequenceTagger(
        spark.createDataFrame(weights, MODEL_SCHEMAS["tagger_weights"]),
        {"one": "one", "two": "two"},
        spark.createDataFrame(vectors, MODEL_SCHEMAS["word_vectors"]),
    )


@pytest.fixture
def sentences(spark):
    return build_sentence_frame(
        spark.createDataFrame([(1, TEXT)], "doc_id long, text string")
    )


@pytest.mark.parametrize("only", ["true", "sent_id != 1", "sent_id > 9"])
def test_lookup_scores_match_join_scores_without_aggregation(
    tagger, sentences, capsys, only
):
    lookup_scores_df = tagger.decode(
        sentences, tagger.outputs, lambda _, scores: scores, only
    )
    lookup_scores_df.explain()
    assert "Aggregate" not in capsys.readouterr().out
    join_scores_df = tagger.score_sentences(sentences, only)
    expected = join_scores_df.selectExpr(
        "sent_id", "flatten(scored.one)", "flatten(scored.two)"
    ).collect()
    assert sorted(lookup_scores_df.select("sent_id", "one", "two").collect()) == sorted(
        expected
    )


def test_viterbi_peak_memory_is_bounded_for_many_sentences():
    scores = np.random.default_rng(0).normal(size=(4_000, 30))
    tracemalloc.start()
    path = viterbi_decode(scores, np.full(2_000, 2), np.zeros((31, 30)))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (path == scores.argmax(axis=1)).all() and peak_bytes < 5 * scores.nbytes
