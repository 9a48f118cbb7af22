"""Test the quality and toxicity models on held-out texts. Junk text and insults are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from notevigil.llm import queries
from notevigil.llm.fitting import collect_bounded_sample
from notevigil.llm.quality_model import (
    FEATURE_BITS,
    OrdinalModel,
    fit_quality_model,
    grade_documents,
    ordinal_loss,
    extract_text_features,
)
from notevigil.llm.tables import read_table
from notevigil.llm.text_cnn import WIDTHS, Batch, TextCnn
from notevigil.llm.toxicity import calibrate_thresholds, flag_toxic
from tests.llm.corpus import make_documents_df, prose, table


def test_ordinal_gradients_match_finite_differences():
    point = np.array([0.3, -2.0, 4.0, 1.0, -1.0, 0.5, 2.0])
    ranks = np.array([0, 1, 2, 3])

    def loss(params):
        return ordinal_loss(params[:4], params[4:], ranks)

    slopes = [
        (loss(point + step)[0] - loss(point - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert np.concatenate(loss(point)[1:]) == pytest.approx(slopes, abs=1e-6)


def test_grades_match_reference_cumulative_link_model():
    weights = np.random.default_rng(0).normal(size=1 << FEATURE_BITS)
    model = OrdinalModel(np.array([1, 2, 5]), weights, np.array([-1, 1]))
    texts = ["", prose(1), "a a"]
    for text, prediction in zip(
        texts, model.predict(pa.array(texts), min_grade=2).to_pylist()
    ):
        entries = zip(*extract_text_features(pa.array([text])))
        latent = sum(weights[feature] * value for _, feature, value in entries)
        p_at_least_2, p_at_least_5 = (
            1 / (1 + np.exp(threshold - latent)) for threshold in (-1, 1)
        )
        expected = (
            1 * (1 - p_at_least_2)
            + 2 * (p_at_least_2 - p_at_least_5)
            + 5 * p_at_least_5
        )
        assert list(prediction.values()) == pytest.approx([expected, p_at_least_2])


def test_keeps_document_at_probability_threshold(spark):
    model = OrdinalModel(np.array([0, 1]), np.zeros(1 << FEATURE_BITS), np.zeros(1))
    assert grade_documents(make_documents_df(spark, ["a"]), model, min_grade=1).first()[
        -2:
    ] == (0.5, True)


def test_recovers_four_ordered_grades_on_held_out_texts(spark):
    rng, grades = random.Random(6), [1, 2, 3, 5]
    texts = [
        " ".join(word + "##" * (rng.random() > i % 4 / 3) for word in prose(i).split())
        for i in range(400)
    ]
    docs = make_documents_df(spark, texts)
    ratings = table(
        spark, [(i, grades[i % 4]) for i in range(300)], "doc_id long, grade int"
    )
    model = fit_quality_model(docs, ratings)
    assert list(model.grades) == grades and (np.diff(model.thresholds) > 0).all()
    held_out = grade_documents(
        docs.filter("doc_id >= 300"), model, min_grade=3
    ).collect()
    assert (
        np.mean([abs(row.expected_grade - grades[row.doc_id % 4]) for row in held_out])
        < 0.25
    )
    assert np.mean([row.kept == (row.doc_id % 4 >= 2) for row in held_out]) > 0.95


def test_quality_filter_is_accurate_on_held_out_documents(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(
        docs, labels.filter("doc_id % 3 > 0").selectExpr("doc_id", queries.GRADE_SQL)
    )
    held_out = docs.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    rows = grade_documents(held_out, model, queries.GOOD_GRADE).collect()
    assert np.mean([row.kept == row.quality for row in rows]) > 0.97


def test_sample_respects_row_and_byte_limits_and_is_independent_of_partitioning(spark):
    df = spark.range(500).selectExpr("id % 250 AS id", "repeat('x', 10) AS text")
    assert len(collect_bounded_sample(df, "text", max_rows=20, max_bytes=10_000)) == 20
    sample = collect_bounded_sample(df, "text", max_rows=400, max_bytes=305)
    assert len(sample) == 30
    assert sample == collect_bounded_sample(
        df.repartition(3), "text", max_rows=400, max_bytes=305
    )


def test_cnn_detects_unseen_inflection_anywhere_in_long_text():
    toxic = np.arange(400) % 5 == 0
    texts = [
        f"{prose(i, 30)} {f'Grumblox{i % 7},' * is_toxic} {prose(-i, 9)}"
        for i, is_toxic in enumerate(toxic.tolist())
    ]
    model = TextCnn().fit(pa.array(texts), toxic)
    long_text = prose(999, 20_000)
    scores = model.predict(
        pa.array([f"{long_text} GRUMBLOXY!", f"grumblox3 {long_text}", long_text, ""])
    )
    assert list(scores > 0.5) == [True, True, False, False]
    assert model.predict(pa.array([long_text])) == pytest.approx(scores[2], rel=1e-4)


def test_cnn_trains_on_every_text_equally_often(monkeypatch):
    seen_lengths, original_learn = [], TextCnn._learn

    def spy_learn(model, batch, *args):
        seen_lengths.extend(np.diff(batch.starts).tolist())
        return original_learn(model, batch, *args)

    monkeypatch.setattr(TextCnn, "_learn", spy_learn)
    TextCnn().fit(pa.array(prose(n, n) for n in range(150)), np.arange(150) % 2 == 0)
    lengths, counts = np.unique(seen_lengths, return_counts=True)
    assert len(lengths) == 150 and counts.min() == counts.max() > 1


def test_cnn_scores_match_reference_convolution():
    model = TextCnn()
    rng = np.random.default_rng(0)
    texts = ["", "One", prose(1, 9)]
    model.ratios = rng.normal(size=model.ratios.shape)
    weights = {
        name: rng.normal(0, 0.2, param.shape) for name, param in model.weights.items()
    }
    model.weights = weights
    model.ratios[-1] = weights["embeddings"][-1] = 0
    for text, score in zip(texts, model.predict(pa.array(texts))):
        rows = Batch.of(pa.array([text])).rows.T
        vectors = [
            [*model.ratios[ids], *weights["embeddings"][ids].sum(axis=0)]
            for ids in rows
        ]
        pooled = [
            max(
                (kernel * vectors[i : i + width]).sum()
                for i in range(len(vectors) - width + 1)
            )
            for width in WIDTHS
            for kernel in weights[f"filters{width}"].transpose(1, 0, 2)
        ]
        logit = (
            np.maximum(pooled + weights["offsets"], 0) @ weights["output"]
            + weights["bias"][0]
        )
        assert score == pytest.approx(1 / (1 + np.exp(-logit)), rel=1e-4)


def test_detects_held_out_toxicity_without_label_leakage(spark, medium_dir, tmp_path):
    labels = read_table(spark, medium_dir, "labels")
    scores = queries.toxicity_scores(spark, medium_dir)
    held_out = scores.filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([row.predicted for row in held_out if row.toxic]) >= 0.7
    assert np.mean([row.predicted for row in held_out if not row.toxic]) <= 0.05

    flip_expr = f"if({queries.TOXICITY_HOLDOUT_PREDICATE}, 1 - toxic, toxic) AS toxic"
    labels.selectExpr("doc_id", "quality", flip_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, medium_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rescored = queries.toxicity_scores(spark, str(tmp_path))
    before, after = (
        dict(df.select("doc_id", "score").collect()) for df in (scores, rescored)
    )
    assert after == pytest.approx(before, rel=1e-4)


def test_calibrates_thresholds_per_language(spark):
    cases = [("en", 0.9, 1), ("en", 0.5, 0), (None, 0.3, 1), (None, 0.1, 0)] * 5
    cases.append(("rare", 0.4, 1))
    schema = "doc_id long, lang string, score double, toxic int"
    scored = table(spark, [(i, *case) for i, case in enumerate(cases)], schema)
    flagged = flag_toxic(
        scored, calibrate_thresholds(scored, scored), default=0.4
    ).collect()
    thresholds = {row.lang: row.threshold for row in flagged}
    assert thresholds == pytest.approx({"en": 0.7, None: 0.2, "rare": 0.4}, abs=0.001)
    assert all(row.flagged == row.toxic for row in flagged)
