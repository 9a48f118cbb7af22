"""Tests for fitted encoders, saved indexes and fingerprints. All terms and codes are synthetic."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from notevigil.functions.encoders import encode_trigrams
from notevigil.operators.coding import CodeResolver, index_terminology
from notevigil.operators.encoding import EncoderMismatchError, WordVectorEncoder
from notevigil.queries import models

ENTRY_SCHEMA = "code_system string, code string, term string"


def nearest(query_vector, entries: list, vectors: np.ndarray):
    """Return the nearest of the sorted entries by rounded squared distance; ties take the first."""
    return entries[((vectors - query_vector) ** 2).sum(axis=1).round(9).argmin()]


def make_encoder_factories():
    class WeightedEncoder:
        def __init__(self, weight):
            self.weight = weight

        def __call__(self, texts):
            return np.array(
                [[len(text), self.weight * text.count("a")] for text in texts]
            )

    def make_closure_encoder(weight):
        def encode(texts):
            return WeightedEncoder(weight)(texts)

        return encode

    def make_single_term_encoder(weight):
        return lambda texts: np.array([[weight * (text == "zorvex")] for text in texts])

    return {
        "instance": WeightedEncoder,
        "closure": make_closure_encoder,
        "lambda": make_single_term_encoder,
    }


def test_word_vector_encoder_fingerprint_covers_all_rows(clinic_data):
    vectors = clinic_data["word_vectors"]
    index = index_terminology(clinic_data["terminology"], WordVectorEncoder(vectors))
    CodeResolver(index, WordVectorEncoder(vectors.repartition(3)))
    for mismatched_encoder in (
        WordVectorEncoder(vectors.filter("token = 'rash'")),
        encode_trigrams,
    ):
        with pytest.raises(EncoderMismatchError):
            CodeResolver(index, mismatched_encoder)
