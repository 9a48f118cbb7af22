"""Test near-duplicate clustering against an all-pairs reference. Texts and edits are synthetic."""

from __future__ import annotations

import random
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from notevigil.llm import near_duplicates, queries, statements
from notevigil.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_classes,
)
from tests.llm.corpus import (
    VOCABULARY,
    make_document,
    make_documents_df,
    prose,
    words_of,
)
from tests.sql import assert_same_rows


def brute_force_clusters(texts: list[str], shingle_size: int) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in map(words_of, texts)
    ]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (i, len(shingle_sets[i]), label, i == label) for i, label in enumerate(labels)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = rng.choice(VOCABULARY)
    return " ".join(words)


@pytest.mark.parametrize("loose_crowd", [0, 20])
def test_clusters_match_brute_force_with_small_tiles(
    spark, nothing_broadcast, monkeypatch, loose_crowd
):
    monkeypatch.setattr(near_duplicates, "LOOSE_CROWD", loose_crowd)
    rng = random.Random(2)
    variants = [apply_random_edits(prose(1), rng.randint(0, 9), rng) for _ in range(90)]
    edit_chain = [prose(2)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 5, rng))
    edge_cases = ["a b c d e f", "a b c d e", "A  b\nC d", "a", "A", "Ä", "ä", "", None]
    texts = (
        variants
        + [apply_random_edits(text, 3, rng) for text in variants[:40]]
        + edit_chain
        + edge_cases
    )
    texts += [prose(3)] * 60 + [
        prose(seed, 30) + " " + prose(4, 100) for seed in range(10, 30)
    ]
    rng.shuffle(texts)
    clusters_df = duplicate_classes(
        make_documents_df(spark, texts), SimilarityConfig(shingle_words=2), block_sets=8
    )
    assert sorted(clusters_df.drop("text_hash").collect()) == brute_force_clusters(
        texts, 2
    )


def test_work_scales_linearly_for_templated_pages(spark, monkeypatch):
    tile_dfs, assign_tiles = [], near_duplicates._deal
    monkeypatch.setattr(
        near_duplicates,
        "_deal",
        lambda *args: tile_dfs.append(assign_tiles(*args)) or tile_dfs[-1],
    )
    for n_pages in (2_000, 8_000):
        pages = [f"{prose(-1, 80)} {prose(seed, 20)}" for seed in range(2, n_pages + 2)]
        near_duplicate_pages = [
            f"{page} and five more words here" for page in pages[:500]
        ]
        tile_dfs.clear()
        clusters_df = duplicate_classes(
            make_documents_df(spark, pages + near_duplicate_pages),
            SimilarityConfig(shingle_words=2),
        )
        assert sorted(clusters_df["doc_id", "component_id"].collect()) == list(
            enumerate([*range(n_pages), *range(500)])
        )
        n_assignments = sum(df.selectExpr("explode(tiles)").count() for df in tile_dfs)
        assert n_assignments < 2 * (n_pages + 500)


def test_query_matches_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
    )
    expected = connection.sql(statements.NEAR_DUPLICATE_CLUSTERS_SQL).to_arrow_table()
    assert_same_rows(
        queries.near_duplicate_classes(spark, medium_dir).toArrow(), expected
    )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    rows = [
        (5, prose(1)),
        (None, prose(1)),
        (7, prose(1) + " more"),
        (7, prose(2)),
        (None, prose(3)),
    ]
    deduplicated = drop_near_duplicates(
        make_documents_df(spark, [make_document(*row) for row in rows * 2])
    ).collect()
    assert sorted((row[:2] for row in deduplicated), key=str) == [
        rows[0],
        rows[3],
        rows[4],
    ]


def test_min_max_hash_jaccard_estimate_is_unbiased_with_lower_variance():
    config = SimilarityConfig(shingle_words=1)
    matches = []
    for seed in range(400):
        texts = pa.array([f"a{seed} b{seed} c{seed}", f"a{seed} b{seed} d{seed}"])
        matches.append(np.equal(*config.signatures(list(config.shingle_sets(texts)))))
    assert np.mean(matches, axis=(0, 2)) == pytest.approx([0.5, 0.5], abs=0.01)
    two_minhash_variance = 0.5 * 0.5 / 2
    assert np.mean(matches, axis=1).var() < 0.75 * two_minhash_variance
