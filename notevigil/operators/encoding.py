"""Encode text as vectors and check encoder compatibility.

An encoder is either a function over a batch of texts or a table of token vectors applied by a join.
Vectors from different encoders are not comparable, so saved results store an encoder *fingerprint*.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from notevigil.functions.arrays import mean_vector, sort_by_fields
from notevigil.functions.batches import (
    flat_values,
    from_matrix,
    list_sizes,
    list_starts,
    positions,
)
from notevigil.functions.encoders import (
    Encoder,
    encode_subwords,
    encode_trigrams,
    encode_token_ngrams,
)
from notevigil.functions.sql import literal, quoted
from notevigil.functions.text import extract_tokens
from notevigil.operators.frames import aggregate_by
from notevigil.operators.joins import LookupTable
from notevigil.operators.tagging import embed_tokens

# Encoder functions are fingerprinted by their output on these texts.
PROBE_TEXTS = (
    "rash",
    "dry mouth",
    "severe pain of the left knee",
    "headache, nausea and vomiting",
    "aspirin 100 mg oral tablet",
    "β-blocker/5-fu",
    "the quick brown fox jumps over the lazy dog 0123456789",
)

# Tolerance for numerical differences between machines, relative to the vector norm.
TOLERANCE = 1e-3


class EncoderMismatchError(ValueError):
    """Raised on an attempt to compare vectors or distances from different encoders."""


class TableEncoder(ABC):
    """An encoder backed by a (`token`, `vector`) table of any size."""

    KIND: str

    def __init__(self, table: DataFrame):
        self.table = table

    @cached_property
    def digest(self) -> str:
        """The encoder kind and a content hash of its table."""
        return f"{self.KIND} {self.table.selectExpr('bit_xor(xxhash64(token, vector))').first()[0]}"

    @abstractmethod
    def embed(self, df: DataFrame, text: str) -> DataFrame:
        """Add the `vector` of a non-blank text expression. Input rows must be distinct."""


class WordVectorEncoder(TableEncoder):
    """Encodes text as the mean of its word vectors, using zeros for out-of-vocabulary tokens."""

    KIND = "word vectors"

    def embed(self, df: DataFrame, text: str) -> DataFrame:
        tokens = df.selectExpr(
            "*", f"posexplode({extract_tokens(text)}) AS (nth, token)"
        )
        vectors = sort_by_fields("collect_list(struct(nth, vector))", "nth") + ".vector"
        embedded = embed_tokens(tokens, self.table)
        return aggregate_by(
            embedded, list(map(quoted, df.columns)), f"{mean_vector(vectors)} AS vector"
        )


class TermEncoder(TableEncoder):
    """Computes semantic embeddings using a table from `training.terms.fit_term_encoder`.

    A token's embedding is its character n-gram vector plus a learned offset from the table. A
    text's embedding is the L2-normalised sum over its tokens, so word order is ignored and
    out-of-vocabulary tokens still get a vector.
    """

    KIND = "fitted terms"

    @cached_property
    def _known(self) -> LookupTable:
        return LookupTable(self.table.select("token", "vector"), "token")

    def embed(self, df: DataFrame, text: str, normalise: bool = True) -> DataFrame:
        """Add `vector`, the sum of the token embeddings, L2-normalised if `normalise` is set."""

        @arrow_udf("array<double>")
        def sum_vectors(tokens: pa.Array, offsets: pa.Array) -> pa.Array:
            encoded = tokens.flatten().dictionary_encode()
            vectors = encode_token_ngrams(encoded.dictionary.to_pylist())[
                np.asarray(encoded.indices)
            ]
            sizes = list_sizes(offsets.flatten())
            indices = (
                np.repeat(np.arange(len(vectors)), sizes),
                positions(sizes) % vectors.shape[1],
            )
            np.add.at(vectors, indices, flat_values(offsets.flatten()))
            sums = np.add.reduceat(vectors, list_starts(tokens))
            norms = (
                np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-12)
                if normalise
                else 1
            )
            return from_matrix(sums / norms)

        joined = self._known.join(
            df.selectExpr("*", f"explode({extract_tokens(text)}) AS token")
        )
        parts_expr = "sort_array(collect_list(struct(token, vector))) AS parts"
        texts = aggregate_by(joined, list(map(quoted, df.columns)), parts_expr)
        return texts.withColumn(
            "vector", sum_vectors("parts.token", "parts.vector")
        ).drop("parts")


AnyEncoder = Encoder | TableEncoder


def with_vectors(df: DataFrame, text: str, encoder: AnyEncoder) -> DataFrame:
    """Add the `vector` of a text expression. Input rows must be distinct."""
    if isinstance(encoder, TableEncoder):
        return encoder.embed(df, text)
    return df.withColumn("vector", encode_text(text, encoder))


def encode_text(text: str, encoder: Encoder = encode_trigrams) -> Column:
    """Encode a non-null text expression as a vector. Duplicates in a batch are encoded once."""

    @arrow_udf("array<double>")
    def encode(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        vectors = np.asarray(encoder(encoded.dictionary.to_pylist()), np.float64)
        return from_matrix(vectors[np.asarray(encoded.indices)])

    return encode(expr(text))


def compute_fingerprint(
    spark: SparkSession, encoder: AnyEncoder, texts: Sequence[str] = PROBE_TEXTS
) -> str:
    """Return a JSON fingerprint: a table encoder's digest, or a summary of each text's vector.

    Custom encoder functions run on an executor, where their models are meant to be loaded.
    """
    if isinstance(encoder, TableEncoder):
        return json.dumps(encoder.digest)
    if encoder in (encode_trigrams, encode_subwords):
        return extend_fingerprint("{}", list(zip(texts, encoder(texts))))
    probes = spark.range(1, numPartitions=1).selectExpr(
        f"explode({literal(texts)}) AS text"
    )
    return extend_fingerprint("{}", with_vectors(probes, "text", encoder).collect())


def extend_fingerprint(
    fingerprint: str | None, outputs: Sequence[tuple[str, Sequence]]
) -> str | None:
    """Extend an encoder function's fingerprint with additional (text, vector) pairs.

    User-supplied terms distinguish encoders whose vocabularies cover none of `PROBE_TEXTS`.
    """
    if not isinstance(summaries := json.loads(fingerprint or "null"), dict):
        return fingerprint
    for text, vector in outputs:
        projection = np.cos(np.outer([1, 2, 3], np.arange(len(vector)) ** 2))
        summaries[text] = [len(vector), np.linalg.norm(vector), *projection @ vector]
    return json.dumps(summaries)


def validate_encoder(
    spark: SparkSession, fingerprint: str | None, encoder: AnyEncoder
) -> None:
    """Raise if `encoder` does not match `fingerprint`. Skip the check if `fingerprint` is None."""
    if fingerprint is None:
        return
    saved = json.loads(fingerprint)
    current = json.loads(
        compute_fingerprint(
            spark, encoder, [*saved] if isinstance(saved, dict) else PROBE_TEXTS
        )
    )
    if isinstance(saved, dict) and isinstance(current, dict):
        expected, actual = (
            np.array([fp[text] for text in saved]).T for fp in (saved, current)
        )
        is_close = np.isclose(
            actual[1:], expected[1:], rtol=0, atol=TOLERANCE * expected[1]
        )
        is_match = (actual[0] == expected[0]).all() and (
            is_close | np.isnan(expected[1])
        ).all()
    else:
        is_match = current == saved
    if not is_match:
        raise EncoderMismatchError(
            "the saved vectors were not made by the encoder that is given"
        )
