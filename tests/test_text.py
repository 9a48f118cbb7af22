"""Sentence splitting, tokenization, chunking and parsing tests, verified by hand or brute force.

Notes, drugs and patients are synthetic.
"""

from __future__ import annotations

import random

import pytest

from notevigil import Analyser
from notevigil.functions.arrays import prefix_sums
from notevigil.functions.spans import group_bio_chunks, resolve_overlaps_by_group
from notevigil.functions.sql import literal
from notevigil.operators.notes import get_latest_notes, select_notes
from notevigil.operators.parsing import HeadParser
from notevigil.operators.segmentation import (
    build_sentence_frame,
    split_sentences,
    tokenize,
)
from notevigil.operators.tagging import LinearTagger, extract_token_features
from notevigil.sources.schemas import MODEL_SCHEMAS


def make_notes_df(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_sentences_split_on_full_stops_but_not_decimal_points_or_newlines(spark):
    notes_df = make_notes_df(
        spark, "Took 2.5 mg.Then slept.", "\n a\nb?!\tc \n", None, " \t"
    )
    assert sorted(map(tuple, split_sentences(notes_df).collect())) == [
        (0, 0, 0, 11, "Took 2.5 mg."),
        (0, 1, 12, 22, "Then slept."),
        (1, 0, 2, 6, "a\nb?!"),
        (1, 1, 8, 8, "c"),
    ]


def test_token_offsets_count_code_points(spark):
    text = " 💊 β-blocker: ache/rash, didn't\t7-KQ\u00a02.5"
    tokens = tokenize(make_notes_df(spark, text)).orderBy("begin").collect()
    expected = [
        "💊",
        "β-blocker",
        ":",
        "ache",
        "/",
        "rash",
        ",",
        "didn't",
        "7-KQ",
        "\xa0",
        "2.5",
    ]
    assert [row.token for row in tokens] == expected
    assert [text[row.begin : row.end + 1] for row in tokens] == expected


def test_tokenize_does_not_truncate_long_tokens_sentences_or_notes(spark):
    texts = [
        "-".join("a" * 50_000),
        "1.5 " * 50_000,
        "Go on. " * 50_000,
        "x" + " " * 200_000,
    ]
    counts_df = (
        tokenize(make_notes_df(spark, *texts))
        .groupBy("doc_id")
        .agg({"*": "count", "end": "max"})
    )
    actual = {
        row.doc_id: (row["count(1)"], row["max(end)"]) for row in counts_df.collect()
    }
    assert actual == {
        0: (1, 99_998),
        1: (50_000, 199_998),
        2: (150_000, 349_998),
        3: (1, 0),
    }


def test_finds_mention_at_end_of_long_sentence(spark, clinic_data):
    text = "rash and so on " * 20_000 + "dry\nmouth"
    mentions = (
        Analyser(clinic_data)
        .mentions(make_notes_df(spark, text))
        .orderBy("begin")
        .collect()
    )
    assert len(mentions) == 20_001
    assert (mentions[-1].chunk, mentions[-1].end) == ("dry\nmouth", len(text) - 1)


def test_selects_latest_revision_even_when_text_is_null(clinic_data):
    assert dict(get_latest_notes(clinic_data["notes"], "text").collect())[3] is None
    assert sorted(
        select_notes(clinic_data["notes"], [1, 3, 99], "revision").collect()
    ) == [
        (1, 1),
        (3, 2),
    ]


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash", "${env:HOME}", "tab\tline\n", "💊 %s"]
)
def test_sql_literal_preserves_special_characters(spark, text):
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 256, 1000])
def test_prefix_sums_across_block_boundaries(spark, length):
    totals = (
        spark.range(1).selectExpr(prefix_sums(f"array_repeat(2, {length})")).first()[0]
    )
    assert totals == list(range(0, 2 * length + 1, 2))


def test_i_tag_without_b_tag_starts_new_chunk(spark):
    tags = ["O", "I-ADE", "I-ADE", "B-ADE", None, "I-ADE", "I-DRUG"]
    schema = "tagged array<struct<tok_id: int, tag: string>>"
    df = spark.createDataFrame([(list(enumerate(tags)),)], schema)
    chunks = df.selectExpr(group_bio_chunks("tagged", "tag")).first()[0]
    assert [[token.tok_id for token in chunk] for chunk in chunks] == [
        [1, 2],
        [3],
        [5],
        [6],
    ]


@pytest.mark.parametrize("within", [None, "model"])
def test_overlap_resolution_matches_greedy_reference(spark, within):
    def resolve_greedily(spans):
        selected = []
        for span in sorted(spans, key=lambda span: (span[0] - span[1], span)):
            group_spans = [
                other for other in selected if within is None or other[2] == span[2]
            ]
            if all(other[1] < span[0] or span[1] < other[0] for other in group_spans):
                selected.append(span)
        return sorted(selected)

    rng = random.Random(1)
    cases = [[], [(0, 9, "a"), (8, 14, "a"), (13, 16, "a")]]
    for size in range(1, 150):
        starts = rng.choices(range(40), k=size % 25)
        cases.append(
            sorted(
                {
                    (start, start + rng.randrange(4), rng.choice("ab"))
                    for start in starts
                }
            )
        )
    schema = "spans array<struct<tok_begin: int, tok_end: int, model: string>>"
    df = spark.createDataFrame([(spans,) for spans in cases], schema)
    resolve_expr = resolve_overlaps_by_group(
        "spans", "span.tok_begin - span.tok_end", within
    )
    for spans, resolved_spans in df.selectExpr("spans", resolve_expr).collect():
        assert resolved_spans == resolve_greedily(spans)


@pytest.mark.parametrize("n_tags", [3, 60])
def test_linear_tagger_matches_per_token_reference(spark, n_tags):
    rng = random.Random(n_tags)
    words = rng.choices(["a", "bb", "cccc", "dcccc"], k=200)
    tags = [f"T{n}" for n in range(n_tags)]
    padded = ["<s>", *words, "</s>"]
    features = [
        [
            "bias",
            "shape=lower",
            f"word={word}",
            f"suffix={word[-3:]}",
            f"prev={prev_word}",
            f"next={next_word}",
        ]
        for prev_word, word, next_word in zip(padded, words, padded[2:])
    ]
    feature_names = sorted(
        {feature for token_features in features for feature in token_features}
    )
    weights = {
        (feature, tag): rng.randrange(-2, 3) / 10
        for feature in feature_names
        for tag in tags
    }
    weights_df = spark.createDataFrame(
        [("m", *key, weight) for key, weight in weights.items()],
        MODEL_SCHEMAS["tagger_weights"],
    )
    tokens_df = extract_token_features(
        build_sentence_frame(make_notes_df(spark, " ".join(words)))
    )
    tagged_rows = (
        LinearTagger(weights_df, {"m": "tag"})
        .tag(tokens_df)
        .orderBy("tok_id")
        .collect()
    )
    assert [row.tag for row in tagged_rows] == [
        min(
            tags,
            key=lambda tag: (
                -round(sum(weights[feature, tag] for feature in token_features), 9),
                tag,
            ),
        )
        for token_features in features
    ]


def test_head_parser_matches_per_token_reference(spark):
    rng = random.Random(2)
    ranks = {"A": 5, "B": 5, "C": -1}
    weights = {
        (dependent, head, offset): float(rng.randrange(-2, 3))
        for dependent in "ABCD"
        for head in "ABCD"
        for offset in rng.sample(range(-10, 11), 15)
    }

    def compute_expected_heads(tags):
        order = sorted(range(len(tags)), key=lambda i: (ranks.get(tags[i], 99), i))
        heads = [-1] * len(tags)
        for position, i in enumerate(order[1:], 1):
            candidates = [j for j in order[:position] if abs(j - i) <= 8]
            sort_keys = {
                j: (-weights.get((tags[i], tags[j], j - i), 0), abs(j - i), j)
                for j in candidates
            }
            heads[i] = min(candidates, key=sort_keys.get, default=order[0])
        return heads

    parser = HeadParser(
        spark.createDataFrame(list(ranks.items()), "pos string, pos_rank int"),
        spark.createDataFrame(
            [(*arc, weight) for arc, weight in weights.items()],
            "dep_pos string, head_pos string, head_offset int, weight double",
        ),
    )
    sentences = [(rng.choices([*"AAABBBCDE", None], k=n % 45),) for n in range(200)]
    tagged_df = spark.createDataFrame(sentences, "pos array<string>")
    for tags, heads in tagged_df.select("pos", parser.heads("pos")).collect():
        assert heads == compute_expected_heads(tags)


def test_relations_are_limited_to_dependency_distance_of_ten(spark, clinic_data):
    # Nouns without arc weights each attach to their left neighbour, so the tree is a chain.
    notes_df = make_notes_df(
        spark, "zorvex " + "x " * 9 + "rash", "zorvex " + "x " * 10 + "rash"
    )
    relations_df = Analyser(clinic_data).relations(notes_df)
    assert relations_df.select("doc_id", "distance").collect() == [(0, 10)]
