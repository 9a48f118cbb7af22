"""Tests that compare approximate and sampling queries with exact SQL results."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from notevigil.analytics.codes import (
    build_patient_sketches,
    estimate_patients_per_code,
    stratified_sample,
)
from notevigil.analytics.cooccurrence import find_frequent_pairs
from notevigil.functions.encoders import encode_subwords, encode_trigrams
from notevigil.queries import coding, relations


def index_by_key(table, *key_cols):
    return {tuple(row[name] for name in key_cols): row for row in table.to_pylist()}


def test_approximate_code_resolution_mostly_finds_nearest_term(
    spark, awkward_dir, awkward_db
):
    approx = index_by_key(
        coding.resolve_codes_approx(spark, awkward_dir).toArrow(), "entity", "text"
    )
    top_candidates = awkward_db.select(
        "FROM code_candidates WHERE rank = 1", "code_candidates"
    )
    exact = index_by_key(top_candidates, "entity", "text")
    assert approx.keys() == exact.keys()
    for key, row in approx.items():
        text_vector, term_vector = encode_trigrams([row["text"], row["term"]])
        assert row["distance"] == pytest.approx(
            np.linalg.norm(text_vector - term_vector), abs=1e-4
        )
        assert row["n_mentions"] == exact[key]["n_mentions"]
        assert row["distance"] == 0 or exact[key]["distance"] > 0
    misses = [
        row["distance"] > exact[key]["distance"] + 1e-4 for key, row in approx.items()
    ]
    assert np.mean(misses) <= 0.1


def test_custom_encoder_resolves_to_nearest_term(spark, awkward_dir, awkward_db):
    coded_mentions = coding.resolve_with_user_encoder(spark, awkward_dir).collect()
    assert len(coded_mentions) == len(awkward_db.result("merge_chunks"))
    terms = awkward_db.select(
        "FROM clean_terms WHERE code_system = 'rxnorm'", "clean_terms"
    )
    vectors = encode_subwords(terms["term"].to_pylist())
    drug_matches = {
        (row.chunk.lower(), row.distance)
        for row in coded_mentions
        if row.entity != "ADE"
    }
    for text, distance in drug_matches:
        min_distance = np.linalg.norm(vectors - encode_subwords([text]), axis=1).min()
        assert distance == pytest.approx(min_distance, abs=1e-4)


def assert_frequent_pairs(rows, true_counts):
    total = sum(true_counts.values())
    estimates = {(row.drug, row.ade): row.estimate for row in rows}
    assert {row.total for row in rows} == {total}
    assert {
        pair for pair, n in true_counts.items() if n >= 0.001 * total
    } <= estimates.keys()
    for pair, estimate in estimates.items():
        assert true_counts[pair] >= 0.0005 * total >= abs(estimate - true_counts[pair])


def test_frequent_pair_estimates_are_within_error_bounds(
    spark, awkward_dir, awkward_db
):
    exact = index_by_key(awkward_db.result("drug_event_cooccurrence"), "drug", "ade")
    approx = relations.frequent_pairs_approx(spark, awkward_dir).collect()
    assert_frequent_pairs(approx, {pair: row["n_pairs"] for pair, row in exact.items()})


def test_finds_frequent_pairs_when_cardinality_exceeds_sketch_capacity(spark):
    drug_expr = "string(if(id % 4 = 0, -int(sqrt(id) / 2), id))"
    mentions_expr = (
        f"array(struct({drug_expr}, 'Drug_BrandName'), struct('Dry\t Mouth', 'ADE'))"
    )
    sentences = spark.range(0, 200_000, 1, 4).selectExpr(
        "id AS doc_id",
        f"{mentions_expr}::array<struct<chunk: string, entity: string>> AS mentions",
    )
    drug_counts = Counter(
        str(n if n % 4 else -int(math.sqrt(n) / 2)) for n in range(200_000)
    )
    true_counts = {(name, "dry mouth"): n for name, n in drug_counts.items()}
    assert_frequent_pairs(find_frequent_pairs(sentences).collect(), true_counts)


def test_distinct_patient_estimates_are_within_tolerance(
    spark, awkward_dir, awkward_db
):
    key_cols = ("entity", "code", "period")
    exact = awkward_db.select(
        """SELECT entity, code, period, count(*) AS n, count(DISTINCT patient_id) AS patients
        FROM (SELECT *, unnest([year(received_at) || '-Q' || quarter(received_at), 'all']) AS period
              FROM coded_mentions WHERE patient_id IS NOT NULL) GROUP BY ALL""",
        "coded_mentions",
    )
    exact = index_by_key(exact, *key_cols)
    approx = index_by_key(
        coding.patients_per_code_approx(spark, awkward_dir).toArrow(), *key_cols
    )
    assert approx.keys() == exact.keys()
    for group, row in approx.items():
        assert row["n_mentions"] == exact[group]["n"]
        assert row["patients"] == pytest.approx(
            exact[group]["patients"], rel=0.05, abs=2
        )


def test_overall_estimate_deduplicates_patients_across_quarters(spark):
    mentions = spark.range(200_000).selectExpr(
        "'ADE' AS entity",
        "'E1' AS code",
        "id DIV 2 AS patient_id",
        "make_timestamp_ntz(2024, 3 + id % 2, 1, 0, 0, 0) AS received_at",
    )
    actual = (
        estimate_patients_per_code(build_patient_sketches(mentions))
        .select("period", "patients")
        .collect()
    )
    expected = dict.fromkeys(["2024-Q1", "2024-Q2", "all"], 100_000)
    assert dict(actual) == pytest.approx(expected, rel=0.05)


def test_distance_quantiles_are_within_rank_tolerance(spark, awkward_dir, awkward_db):
    distances_sql = (
        "SELECT entity, site, list(distance ORDER BY distance) AS d FROM coded_mentions"
    )
    exact = index_by_key(
        awkward_db.select(f"{distances_sql} GROUP BY ALL", "coded_mentions"),
        "entity",
        "site",
    )
    approx = index_by_key(
        coding.match_distance_quantiles(spark, awkward_dir).toArrow(), "entity", "site"
    )
    assert approx.keys() == exact.keys()
    for group, row in approx.items():
        distances = exact[group]["d"]
        assert (row["n"], row["n_exact"]) == (len(distances), distances.count(0))
        for percentile in (50, 90, 99):
            low = (percentile - 1) * row["n"] // 100
            high = math.ceil((percentile + 1) * row["n"] / 100)
            assert row[f"p{percentile}"] in distances[max(low, 1) - 1 : high]


def test_review_sample_contains_source_mentions_from_every_stratum(
    spark, awkward_dir, awkward_db
):
    mentions = awkward_db.select(
        """SELECT entity, note_type, count(*) OVER (PARTITION BY entity, note_type) AS n_stratum,
                  doc_id, m."begin", chunk, code, text AS sentence
        FROM coded_mentions m JOIN split_sentences USING (doc_id, sent_id)""",
        "coded_mentions",
    )
    sample = coding.review_sample(spark, awkward_dir).toArrow()
    sample_by_key = index_by_key(sample.drop_columns("draw"), "doc_id", "begin")
    assert len(sample_by_key) == len(sample)
    assert sample_by_key.items() <= index_by_key(mentions, "doc_id", "begin").items()
    assert index_by_key(sample, "entity", "note_type", "draw").keys() == {
        (*stratum, draw + 1)
        for stratum, row in index_by_key(mentions, "entity", "note_type").items()
        for draw in range(min(20, row["n_stratum"]))
    }


def test_stratified_sample_is_uniform_and_independent_of_row_order(spark):
    mentions = spark.range(10_000).selectExpr(
        "id AS doc_id", "0 AS begin", "'ADE' AS entity"
    )
    sample, repartitioned_sample = (
        sorted(stratified_sample(df, ["entity"], 500).collect())
        for df in (mentions, mentions.repartition(3))
    )
    assert sample == repartitioned_sample
    assert np.mean([row.doc_id for row in sample]) == pytest.approx(5_000, rel=0.1)
