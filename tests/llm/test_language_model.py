"""Test attention model invariants and gradients, and the unigram baseline against pure Python."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from notevigil.llm import fitting, language_model, queries
from notevigil.llm.attention import AttentionModel, ModelConfig
from notevigil.llm.fitting import Adagrad
from notevigil.llm.subwords import CachingEncoder, SubwordTokenizer
from notevigil.llm.tables import read_table
from notevigil.llm.unigram import compute_unigram_scores
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose, words_of

SHAPE = ModelConfig(embedding=4, hidden=5, context=2, stride=3, branching=3)
N_IDS = 12


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    tiny_model = AttentionModel(rng.integers(0, 50, N_IDS), SHAPE)
    tiny_model.weights = {
        name: rng.normal(w, 0.6) for name, w in tiny_model.weights.items()
    }
    return tiny_model


def score_sequences(model, *sequences):
    windows, mask, _ = SHAPE.windows([np.array(ids) for ids in sequences], model.end)
    return model.log_probabilities(windows)[mask]


def reference_unigram_scores(texts, train_texts):
    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    total = counts.total()
    for text in texts:
        freqs = [counts[token] for token in [*words_of(text), None]]
        score = math.fsum(
            math.log10((c + 0.1) / (total + 0.1 * (len(counts) + 1))) for c in freqs
        )
        yield len(freqs), sum(c > 0 for c in freqs), total, pytest.approx(
            score, rel=1e-10
        )


def test_overlapping_windows_target_each_token_and_eos_once():
    sequences = [np.arange(length) for length in (0, 2, 3, 10)]
    windows, mask, sequence_ids = SHAPE.windows(sequences, end=99)
    for i, ids in enumerate(sequences):
        targets = windows[sequence_ids == i, SHAPE.context + 1 :][
            mask[sequence_ids == i]
        ]
        assert list(targets) == [*ids, 99]
    assert windows[-2].tolist() == [3, 4, 5, 6, 7, 8]


def test_predictions_are_normalized_and_causal(model):
    continuations = [
        score_sequences(model, [1, 2, 3, 4, last])[4] for last in range(N_IDS)
    ]
    assert np.exp(continuations).sum() == pytest.approx(1)
    base = score_sequences(model, [1, 2, 3, 4, 5])
    edited = score_sequences(model, [1, 9, 3, 4, 5])
    assert base[0] == pytest.approx(edited[0]) and base[3] != pytest.approx(edited[3])
    assert score_sequences(model, [7, 7], [1, 2, 3, 4, 5])[3:] == pytest.approx(base)


def test_predictions_are_numerically_stable_with_extreme_weights(model):
    model.weights = {
        name: np.float32(40) * w.astype("f4") for name, w in model.weights.items()
    }
    continuations = [score_sequences(model, [1, 2, last])[2] for last in range(N_IDS)]
    assert np.isfinite(continuations).all() and np.exp(
        continuations
    ).sum() == pytest.approx(1)


def test_gradients_match_finite_differences(model):
    sequences = [[1, 2, 3, 1, 0, 10, 4], [5]]
    gradients = {name: np.zeros_like(w) for name, w in model.weights.items()}

    class GradientRecorder(Adagrad):
        def step(self, name, gradient, rows=slice(None)):
            gradients[name][rows] += gradient

    windows, mask, _ = SHAPE.windows([np.array(ids) for ids in sequences], model.end)
    model.learn(windows, mask, GradientRecorder(model.weights, 0))
    for name, weights in model.weights.items():
        for index in np.ndindex(weights.shape):
            before = score_sequences(model, *sequences).sum()
            weights[index] += 1e-7
            slope = (before - score_sequences(model, *sequences).sum()) / 1e-7
            weights[index] -= 1e-7
            assert gradients[name][index] == pytest.approx(slope, abs=1e-4), (
                name,
                index,
            )


def test_scores_match_reference_attention(model):
    ids = [3, 1, 4, 1, 5, 9, 2, 6]
    weights = model.weights
    padded_ids = [model.end] * (SHAPE.context + 1) + ids + [model.end]
    expected = []
    for pos, target in enumerate([*ids, model.end]):
        start = pos - pos % SHAPE.stride
        history = weights["embeddings"][padded_ids[start : pos + SHAPE.context + 1]][
            ::-1
        ]
        attn = np.exp(
            history @ (history[0] @ weights["query"])
            + weights["recency"][: len(history)]
        )
        context = attn @ history / attn.sum()
        hidden = np.tanh(
            history[0] @ weights["from_token"] + context @ weights["from_context"]
        )
        exp_logits = np.exp([*hidden[:-1], 1] @ weights["choices"])
        path = zip(model.nodes[:, target], model.branches[:, target])
        expected.append(
            sum(
                np.log(exp_logits[n, b] / exp_logits[n].sum())
                for n, b in path
                if n >= 0
            )
        )
    assert score_sequences(model, ids) == pytest.approx(expected)


@pytest.mark.parametrize("n_tokens", [1, 5 << 20, 10**13])
def test_training_rounds_cover_every_row_once_with_bounded_group_size(n_tokens):
    lows, highs, n_groups = np.array(
        list(language_model.plan_training_rounds(n_tokens))
    ).T
    assert [*lows, 1] == [0, *highs] and len(lows) < 16
    assert (
        (highs - lows) * n_tokens / n_groups
    ).max() <= language_model.GROUP_TOKENS + 1


def test_fitted_model_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(fitting, "FAN_IN", 3)
    tokenizer = SubwordTokenizer()
    encoded = language_model.encode_texts(
        make_documents_df(spark, list(map(prose, range(60)))), tokenizer
    )
    model_a, model_b = (
        language_model.fit_language_model(
            encoded.repartition(n), tokenizer, first_tokens=3_000
        )
        for n in (1, 32)
    )
    assert all(
        (model_a.weights[name] == model_b.weights[name]).all()
        for name in model_a.weights
    )


def test_missing_tokenizer_dir_raises_clear_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        SubwordTokenizer()


def test_subword_ids_decode_to_normalized_words():
    tokenizer = SubwordTokenizer()
    texts = [row[1] or "" for row in EDGE_CASE_ROWS]
    for text, ids in zip(
        texts, tokenizer.unpack(tokenizer.encode(pa.array(texts))), strict=True
    ):
        assert tokenizer.encoding.decode(ids.tolist()) == "".join(
            f" {w}" for w in words_of(text)
        )


def test_task_caches_tokenized_words_across_batches(spark, monkeypatch):
    per_text = Mock(wraps=language_model.per_text)
    monkeypatch.setattr(language_model, "per_text", per_text)
    language_model.encode_texts(make_documents_df(spark, ["words"]), SubwordTokenizer())
    encode = per_text.call_args.args[0]
    original_encode = tiktoken.Encoding.encode_to_numpy
    tokenized_words = []

    def spy_encode(encoding, text, **kwargs):
        tokenized_words.extend(text.split())
        return original_encode(encoding, text, **kwargs)

    monkeypatch.setattr(tiktoken.Encoding, "encode_to_numpy", spy_encode)
    for text in ("the same words", "The same words again", "words again"):
        encode(pa.array([text]))
    assert tokenized_words == ["the", "same", "words", "again"]


@pytest.mark.parametrize(
    ("n_words", "n_ids"), [(1, 0), (7, 10**6), (4096, 300), (4096, 10**6)]
)
def test_token_ids_are_independent_of_encoder_cache(n_words, n_ids):
    tokenizer = SubwordTokenizer()
    encoder = CachingEncoder(tokenizer, n_words, n_ids)
    for text in [*(row[1] or "" for row in EDGE_CASE_ROWS), *map(prose, range(10))] * 2:
        (ids,) = tokenizer.unpack(encoder.encode(pa.array([text])))
        normalized = "".join(f" {word}" for word in words_of(text))
        assert ids.tolist() == tokenizer.encoding.encode_ordinary(normalized)


@pytest.mark.parametrize("frequent_words", [0, 200])
def test_unigram_scores_match_reference_for_any_frequent_word_cutoff(
    spark, frequent_words
):
    texts = [row[1] for row in EDGE_CASE_ROWS]
    docs = make_documents_df(spark, texts)
    scores = compute_unigram_scores(
        docs, docs.filter("doc_id <= 10"), frequent_words=frequent_words
    )
    assert [row[2:] for row in sorted(scores.collect())] == list(
        reference_unigram_scores(texts, texts[:11])
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    docs = sorted(read_table(spark, medium_dir, "documents").collect())
    held_out = [zlib.crc32(str(row.doc_id).encode()) % 10 == 0 for row in docs]
    train_texts = [
        row.text for row, is_held_out in zip(docs, held_out) if not is_held_out
    ]
    rows = sorted(queries.language_model_scores(spark, medium_dir).collect())
    assert [row.held_out for row in rows] == held_out
    assert [row[2:6] for row in rows] == list(
        reference_unigram_scores([row.text for row in docs], train_texts)
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
