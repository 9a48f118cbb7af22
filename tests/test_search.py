"""Tests of vector search, profile search, graph algorithms and skewed joins against brute force."""

from __future__ import annotations

import itertools
import math
import random
import string
from collections import Counter

import numpy as np
import pytest

from notevigil.analytics.profiles import ProfileSearch, find_similar_profiles
from notevigil.analytics.term_lists import expand_lexicon
from notevigil.functions.encoders import encode_subwords, encode_trigrams
from notevigil.operators import close_pairs
from notevigil.operators.cells import fit_centroids
from notevigil.operators.graphs import connected_components, transitive_closure
from notevigil.operators.joins import LookupTable, join_skewed
from notevigil.operators.neighbours import (
    BroadcastIndex,
    CellIndex,
    SearchCriteria,
    build_index,
)
from notevigil.queries import entities
from notevigil.sources.schemas import MODEL_SCHEMAS

ENTRY_SCHEMA = "space string, code int, term int, vector array<double>"
QUERY_SCHEMA = "space string, query int, vector array<double>"


def random_grid_point(rng):
    """Return the origin with probability 1/3, else a random grid point, to force distance ties."""
    return (
        [0.0] * 3
        if rng.random() < 1 / 3
        else [rng.randrange(-6, 7) / 4 for _ in range(3)]
    )


def brute_force_neighbours(entries, queries, criteria):
    for space, query_id, query_vector in queries:
        ranked = sorted(
            (round(math.dist(query_vector, vector) ** 2, 9), code, term)
            for entry_space, code, term, vector in entries
            if entry_space == space
        )
        ranked = [hit for hit in ranked if hit[0] <= criteria.squared_radius]
        if criteria.distinct_first:
            ranked = sorted({hit[1]: hit for hit in reversed(ranked)}.values())
        for rank, (distance, code, term) in enumerate(ranked[: criteria.k], 1):
            yield space, query_id, code, term, distance, rank


@pytest.fixture(scope="module")
def points():
    rng = random.Random(3)
    entries = [
        ("wide", rng.randrange(40), term, random_grid_point(rng)) for term in range(400)
    ]
    entries += [("narrow", 1, 1, [9.0, 9.0, 9.0])]
    spaces = ["wide"] * 8 + ["narrow", "unknown", None]
    return entries, [
        (rng.choice(spaces), query_id, random_grid_point(rng))
        for query_id in range(150)
    ]


@pytest.fixture(scope="module", params=["broadcast", "cells"])
def index(request, spark, points):
    entries = spark.createDataFrame(points[0], ENTRY_SCHEMA)
    return (
        CellIndex(entries, tile_rows=32)
        if request.param == "cells"
        else build_index(entries)
    )


@pytest.mark.parametrize(
    "wanted",
    [
        SearchCriteria(),
        SearchCriteria(5, distinct_first=True),
        SearchCriteria(2, 0.125),
        SearchCriteria(None, 0.25),
    ],
)
def test_exact_search_matches_brute_force(spark, points, index, wanted):
    actual = index.search(
        spark.createDataFrame(points[1], QUERY_SCHEMA), wanted
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(brute_force_neighbours(*points, wanted))


def test_build_index_respects_broadcast_threshold(spark, points, request):
    entries = spark.createDataFrame(points[0], ENTRY_SCHEMA)
    assert isinstance(build_index(entries), BroadcastIndex)
    request.getfixturevalue("nothing_broadcast")
    assert isinstance(build_index(entries), CellIndex)


@pytest.mark.parametrize("make", [build_index, CellIndex])
def test_empty_index_returns_no_results(spark, points, make):
    index = make(spark.createDataFrame([], ENTRY_SCHEMA))
    assert index.search(spark.createDataFrame(points[1], QUERY_SCHEMA)).count() == 0


def test_encoders_return_unit_vectors_and_keep_variants_close():
    correct, misspelt, unrelated = encode_trigrams(
        ["zorvexamine", "zorvexamime", "melbin"]
    )
    assert np.linalg.norm(correct) == pytest.approx(1)
    assert np.linalg.norm(correct - misspelt) < np.linalg.norm(correct - unrelated)
    assert np.array_equal(*encode_subwords(["dry  mouth", "mouth dry"]))


def test_similar_profiles_across_tiles_match_brute_force(spark):
    rng = random.Random(4)
    profiles = {
        f"d{n}": {"common", *rng.sample("abcdefgh", rng.randrange(4))}
        for n in range(90)
    }
    profiles["loner"] = {"rare"}
    rows = [(drug, event) for drug, events in profiles.items() for event in events] * 2
    pairs = spark.createDataFrame(rows, "drug_code string, event_code string")

    expected = []
    for drug, drug_events in profiles.items():
        ranked = sorted(
            (
                -len(drug_events & other_events) / len(drug_events | other_events),
                other,
                len(drug_events & other_events),
            )
            for other, other_events in profiles.items()
            if other != drug and drug_events & other_events
        )
        for rank, (neg_jaccard, other, n_shared) in enumerate(ranked[:3], 1):
            expected.append((drug, rank, other, n_shared, -neg_jaccard))
    assert sorted(
        find_similar_profiles(pairs, 3, tile_profiles=16).collect()
    ) == sorted(expected)


def test_candidate_fraction_decreases_with_more_clustered_profiles(spark):
    def compute_candidate_fraction(n_drugs):
        events_expr = (
            "array('common', 'family ' || (id DIV 10), 'own ' || id) AS events"
        )
        drugs = spark.range(n_drugs).selectExpr(
            "string(id) AS drug_code", "string(id) AS profile", events_expr
        )
        probes_df = ProfileSearch(drugs, k=6, tile_profiles=64).needed_visits()
        return probes_df.selectExpr("avg(rivals)").first()[0] / n_drugs

    assert [compute_candidate_fraction(50), compute_candidate_fraction(500)] == [
        11 / 50,
        11 / 500,
    ]


def test_probed_cell_fraction_decreases_with_more_clustered_vectors(spark):
    def compute_probed_fraction(n_rows):
        rng = np.random.default_rng(1)
        vectors = rng.normal(size=(20, 16))[rng.integers(20, size=n_rows)] + rng.normal(
            0, 0.05, (n_rows, 16)
        )
        entries = spark.createDataFrame(
            [(vector,) for vector in vectors.tolist()], "vector array<double>"
        )
        centroids = fit_centroids(entries, n_rows, cell_rows=128, first_cell=0)
        cell_probes = centroids.visits(vectors, np.full(n_rows, 0.5), probes=1)
        return len(cell_probes) / n_rows / len(set(centroids.cell_of))

    assert compute_probed_fraction(6_400) < min(compute_probed_fraction(400) / 2, 0.15)


def make_spelling_variants(n_words: int) -> list[str]:
    """Generate random words, a few phrases that need short signatures, and suffixed variants."""
    rng = random.Random(6)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 14)))
        for _ in range(n_words)
    ]
    words += [" ".join(words[n : n + 2 + n % 5]) for n in range(20)]
    return sorted({*words, *(word + "s" for word in words)})


@pytest.mark.parametrize("block_rows", [24, 2048])
def test_pairs_within_radius_match_brute_force(spark, block_rows):
    texts = make_spelling_variants(250)
    vectors = encode_trigrams(texts)
    rows = [("own", text, vector) for text, vector in zip(texts, vectors.tolist())]
    points = spark.createDataFrame(
        [*rows, ("apart", *rows[0][1:])],
        "space string, id string, vector array<double>",
    )
    distances = ((vectors[:, None] - vectors) ** 2).sum(2).round(9)
    expected = [
        ("own", texts[a], texts[b], distances[a, b])
        for a, b in np.argwhere(distances <= 0.36)
        if a < b
    ]
    assert (
        sorted(close_pairs.find_pairs_within_radius(points, 0.36, block_rows).collect())
        == expected
    )


def test_signature_blocking_compares_smaller_fraction_of_pairs_as_input_grows():
    def compute_compared_fraction(n_words):
        vectors = encode_trigrams(make_spelling_variants(n_words))
        signatures = close_pairs.Signatures(0.25, len(vectors), block_rows=32)
        index_counts, probe_counts = Counter(), Counter()
        for *probe_cells, index_cells in map(signatures.cells, vectors):
            index_counts.update(index_cells.tolist())
            probe_counts.update(itertools.chain(*probe_cells))
        return (
            sum(n * (n + 2 * probe_counts[cell]) for cell, n in index_counts.items())
            / len(vectors) ** 2
        )

    small, medium, large = map(compute_compared_fraction, (200, 1_000, 5_000))
    assert small > 2 * medium > 4 * large and large < 0.1


def brute_force_label_propagation(labels, vectors):
    added = []
    for round_no in itertools.count(1):
        labelled_words = sorted(labels)
        matrix = np.array([vectors[word] for word in labelled_words])
        for word in vectors.keys() - labels.keys():
            sq_distances = ((matrix - vectors[word]) ** 2).sum(1).round(9)
            if sq_distances.min() <= 0.25:
                neighbour = labelled_words[sq_distances.argmin()]
                added.append(
                    (
                        word,
                        labels[neighbour],
                        round_no,
                        neighbour,
                        math.sqrt(sq_distances.min()),
                    )
                )
        labels = labels | {word: entity for word, entity, *_ in added}
        if len(labels) == len(labelled_words):
            return sorted(added)


def test_labels_propagate_iteratively_with_alphabetical_tie_break(spark):
    vectors = {f"w{n}": [n / 2, 0.0] for n in range(7)} | {
        "twin": [0.5, 0.0],
        "far": [0.0, 9.0],
    }
    labels = {"w0": "left", "w6": "right"}
    seeds = [*labels.items(), ("unknown", "left")]
    actual = expand_lexicon(
        spark.createDataFrame(seeds, "word string, entity string"),
        spark.createDataFrame(list(vectors.items()), MODEL_SCHEMAS["word_vectors"]),
    ).collect()
    assert ("w3", "left", 3, "w2", 0.5) in actual
    assert sorted(actual) == brute_force_label_propagation(labels, vectors)


def test_lexicon_expansion_matches_brute_force(spark, awkward_dir, awkward_db):
    def query_as_dict(sql, *dependencies):
        return dict(zip(*awkward_db.select(sql, *dependencies).to_pydict().values()))

    labels = query_as_dict(
        """SELECT token, max(if(model = 'ade', 'ADE', 'Drug_BrandName'))
        FROM word_vectors JOIN lexicon ON token = lower(trim(term))
        WHERE (model, label) IN (('ade', 'ADE'), ('dosing_large', 'DRUG')) GROUP BY token"""
    )
    token_counts = query_as_dict(
        "SELECT lower(token), count(*) FROM tokenize GROUP BY ALL", "tokenize"
    )
    expected = brute_force_label_propagation(labels, query_as_dict("FROM word_vectors"))
    actual = entities.expand_lexicon(spark, awkward_dir).collect()
    assert sorted(actual) == [(*row, token_counts.get(row[0], 0)) for row in expected]


def test_connected_components_handles_long_chains_stars_and_self_loops(spark):
    rng = random.Random(5)
    chain = rng.sample(range(100), 100)
    star = range(100, 160)
    edges = [
        *zip(chain, chain[1:]),
        *((130, leaf) for leaf in star),
        (200, 200),
        tuple(chain[:2]),
    ]
    rng.shuffle(edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), edges_at_once=8
    )
    assert dict(components_df.collect()) == {
        node: node // 100 * 100 for node in range(160) if node % 100
    }


def test_transitive_closure_handles_long_paths_and_cycles(spark):
    edges = [("chain", n, n + 1) for n in range(20)] + [
        ("ring", n, (n + 1) % 3) for n in range(3)
    ]
    closure_df = transitive_closure(
        spark.createDataFrame(edges * 2, "scope string, source int, target int")
    )
    expected = [("chain", src, dst) for src in range(21) for dst in range(src + 1, 21)]
    expected += [("ring", src, dst) for src in range(3) for dst in range(3)]
    assert sorted(closure_df.collect()) == expected


@pytest.fixture
def skewed(spark):
    rows = [(n, None if n % 7 == 0 else 0 if n % 3 == 0 else n) for n in range(300)]
    lookup_rows = [(0, "hot"), (0, "twin"), (4, "cold"), (None, "null")]
    return (
        spark.createDataFrame(rows, "id int, key int"),
        spark.createDataFrame(lookup_rows, "key int, value string"),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_hot_keys_does_not_drop_or_duplicate_rows(
    skewed, nothing_broadcast, how
):
    df, lookup_df = skewed
    expected = sorted(df.join(lookup_df, "key", how).collect(), key=str)
    joined_df = join_skewed(df, lookup_df, ["key"], "id", how, hot_key_rows=10)
    assert sorted(joined_df.collect(), key=str) == expected
    assert (
        sorted(LookupTable(lookup_df, "key").join(df, how).collect(), key=str)
        == expected
    )
