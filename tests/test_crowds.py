"""Stress tests for entity-dense sentences and large models. Notes and models are synthetic."""

from __future__ import annotations

import random

import pytest

from notevigil.analytics.cooccurrence import find_frequent_pairs
from notevigil.functions.spans import resolve_overlaps
from notevigil.operators.segmentation import build_sentence_frame
from notevigil.operators.tagging import LinearTagger, extract_token_features
from notevigil.queries import entities, relations
from notevigil.sources.schemas import MODEL_SCHEMAS
from tests import clinic
from tests.clinic import make_note


def test_total_is_exact_for_sentence_with_two_billion_pairs(spark, tmp_path):
    data_dir = clinic.write_folder(
        tmp_path, notes=[make_note(1, "zorvex rash " * 47_000)]
    )
    actual = relations.frequent_pairs_approx(spark, data_dir).collect()
    assert actual == [("zorvex", "rash", 47_000**2, 47_000**2)]


def test_sketch_at_capacity_retains_frequent_pair_and_total(spark):
    sentences_df = spark.range(20_000).selectExpr(
        "id AS doc_id",
        """array(struct(if(id % 10 = 0, 'common', string(id)) AS chunk, 'drug' AS entity),
            struct('rash' AS chunk, 'ADE' AS entity)) AS mentions""",
    )
    [(drug, _, estimate, total)] = find_frequent_pairs(
        sentences_df, min_share=0.1
    ).collect()
    assert (drug, total) == ("common", 20_000) and 1_875 <= estimate < 2_000


def test_long_overlap_chain_is_resolved_left_to_right(spark, tmp_path):
    terms = [("ade", "skin rash", "ADE"), ("ade", "rash skin", "ADE")]
    data_dir = clinic.write_folder(
        tmp_path, notes=[make_note(1, "skin rash " * 8_000)], lexicon=terms
    )
    begin_offsets = sorted(
        row.begin for row in entities.merge_chunks(spark, data_dir).collect()
    )
    assert begin_offsets == list(range(0, 80_000, 10))


def test_blockwise_overlap_resolution_matches_sequential_reference(spark):
    rng = random.Random(8)
    spans = [
        (begin := rng.randrange(1500), begin + rng.randrange(4), rng.randrange(2))
        for _ in range(1500)
    ]
    expected = []
    for span in sorted(spans, key=lambda span: (span[0] - span[1], span)):
        if not any(
            other[2] == span[2] and other[0] <= span[1] and span[0] <= other[1]
            for other in expected
        ):
            expected.append(span)
    spans_df = spark.createDataFrame(
        [(spans,)], "spans array<struct<tok_begin:int,tok_end:int,model:int>>"
    )
    resolved_df = spans_df.selectExpr(
        resolve_overlaps("spans", "span.tok_begin - span.tok_end", within="model")
    )
    assert resolved_df.first()[0] == sorted(expected)


def test_vector_component_at_index_10000_contributes_to_score(spark):
    vectors_df = spark.createDataFrame(
        [("rash", [0.0] * 10_000 + [1.0])], MODEL_SCHEMAS["word_vectors"]
    )
    weights = [
        ("m", "bias", "O", 0.5),
        ("m", "vec=10000", "B", 1.0),
        ("m", f"vec={10**30}", "O", 9.0),
    ]
    tagger = LinearTagger(
        spark.createDataFrame(weights, MODEL_SCHEMAS["tagger_weights"]),
        {"m": "tag"},
        vectors_df,
    )
    tokens_df = extract_token_features(
        build_sentence_frame(spark.sql("SELECT 1 AS doc_id, 'a rash' AS text"))
    )
    assert dict(tagger.tag(tokens_df).select("token", "tag").collect()) == {
        "a": "O",
        "rash": "B",
    }


@pytest.mark.parametrize(
    ("n_features", "is_broadcast"), [(1_000, True), (1_000_000, False)]
)
def test_broadcast_of_sparse_weights_depends_on_packed_size_not_file_size(
    spark, tmp_path, n_features, is_broadcast
):
    spark.range(n_features).selectExpr(
        "'pos' AS model",
        "'word=' || id AS feature",
        "string(id % 45) AS tag",
        "1D AS weight",
    ).write.parquet(f"{tmp_path}/weights")
    tagger = LinearTagger(spark.read.parquet(f"{tmp_path}/weights"), {"pos": "pos"})
    assert tagger.lookups[0].is_broadcast == is_broadcast
