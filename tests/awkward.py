"""Edge-case rows to add to a test dataset. All texts, terms and codes are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from notevigil.sources.schemas import SCHEMAS

FIRST_ID = 9_000_000

TEXTS = [
    None,
    "",
    " \t\r\n",
    "...",
    "?!.5 ..5 .5. 5.",
    "\u00a0",
    "\x0b\x0c zorvex \x01 qrash",
    "Took 2.5 mg.Then slept.  \n",
    "  💊 β-zorvex, Zorvex\u00a0caused qrash\u0301 and QRASH/dry\r\n\tmouth \t ",
    "zorvex's qrash didn’t 7-KQ - 'quoted' a--b [qrash](ADE)",
    "No zorvex flush was seen with Melbin. Melbin and zorvex caused qrash",
    'qq caused qq and QQ <b title="100%s">&amp;',
    "aaaaa bb ccc d ee aaaaa bb ccc",
    " ".join(["ha"] * 301),
    ", ".join(["Zorvex caused qrash", "no dry mouth with melbin"] * 40),
    "Zorvex caused qrash. " * 150,
]

WORDS = "zorvex Melbin qq aaaaa bb ccc d ee ha qrash dry mouth flush caused no not and with , . 5"

LEXICON = [
    ("dosing_large", "zorvex", "DRUG"),
    ("dosing_large", " ZORVEX\t", "FORM"),
    ("dosing_large", "melbin", "DRUG"),
    ("dosing_large", "qq", "DRUG"),
    ("dosing_large", "bb ccc d", "DRUG"),
    ("dosing_large", "ha ha ha", "DRUG"),
    ("dosing_large", "melbin 5", "STRENGTH"),
    ("dosing_large", "mg. then", "DRUG"),
    ("dosing_large", "\t", "DRUG"),
    ("drugs_large", "aaaaa bb", "DRUG"),
    ("drugs_large", "ccc", "DRUG"),
    ("drugs_greedy", "bb ccc d", "DRUG"),
    ("without_profile", "zorvex", "DRUG"),
    ("ade", "qrash", "ADE"),
    ("ade", "dry  mouth", "ADE"),
    ("ade", "zorvex flush", "ADE"),
    ("ade", "qq", "ADE"),
    ("ade", "aaaaa   bb", "ADE"),
    ("ade", "d ee", "ADE"),
    ("ade", "ee aaaaa bb", "ADE"),
    ("ade", "ha ha", "ADE"),
    ("ade", "qrash/dry", "DRUG"),
]

TERMINOLOGY = [
    ("rxnorm", "Z-2", "zorvex", "Z-1", None),
    ("rxnorm", "Z-1", "\tZorvex ", "Z-2", date(2024, 1, 1)),
    ("rxnorm", "Z-3", "melbin", "Z-3", date(2023, 12, 31)),
    ("rxnorm", "Z-3", None, "Z-missing", None),
    ("icd10cm", "Z-1", "qrash", "Q-0", None),
    ("icd10cm", "Q-twin", "ha ha", None, None),
    ("other", "X-1", "qrash", None, None),
    ("other", "X-2", "qrash", None, None),
    *(("icd10cm", f"Q-{level}", " ", f"Q-{level + 1}", None) for level in range(11)),
]


def _make_notes(rng: random.Random) -> list[tuple]:
    separators = [" ", " ", " ", "  ", "\n"]
    random_texts = [
        "".join(
            word + rng.choice(separators)
            for word in rng.choices(WORDS.split(), k=length)
        )
        for length in [*range(1, 60), 200]
    ]
    rows = []
    for doc_id, text in enumerate(TEXTS + random_texts, FIRST_ID):
        for revision, revision_text in [(1, "Melbin caused qrash."), (3, text)][
            rng.randrange(2) :
        ]:
            received_at = datetime(2024, 1, 1) + timedelta(days=rng.randrange(360))
            attributes = [
                rng.choice([None, *values]) for values in ((1, 2, 3), ("a",), ("b",))
            ]
            row = (
                doc_id,
                revision,
                *attributes,
                rng.choice([None, received_at, received_at]),
            )
            rows += [(*row, received_at, revision_text)] * rng.choice([1, 1, 3])
    return rows


def _make_sentence(
    rng: random.Random, sentence_id: int, heads: list[int | None] | None
) -> tuple:
    text, tokens = " ", []
    for head in heads or []:
        word = rng.choice(WORDS.split())
        ade_tag = rng.choice([None, "O", "O", "B-ADE", "I-ADE", "i-ADE", "I-ade", "B-"])
        drug_tag = rng.choice(
            [None, "O", "B-Drug_BrandName", "I-Drug_Ingredient", "I-Route"]
        )
        pos = rng.choice([None, "NOUN", "VERB", "PRP$", "it's"])
        tokens.append(
            (word, len(text), len(text) + len(word) - 1, pos, head, ade_tag, drug_tag)
        )
        text += word + rng.choice([" ", "\t ", "      "])
    return (
        sentence_id,
        rng.choice(["train", "test"]),
        text,
        None if heads is None else tokens,
    )


def _make_sentences(rng: random.Random) -> list[tuple]:
    invalid_trees = [
        None,
        [],
        [None],
        [-2, 0],
        [-1, 2],
        [1, 0],
        [-1, -1],
        [-1, 1],
        [-1, 2, 3, 1, 3],
    ]
    linear_trees = [[-1], list(range(-1, 63)), list(range(-1, 90))]
    random_trees = [[-1, *(rng.randrange(i) for i in range(1, 12))] for _ in range(20)]
    indexed_trees = enumerate(invalid_trees + linear_trees + random_trees, FIRST_ID)
    return [
        _make_sentence(rng, sentence_id, heads) for sentence_id, heads in indexed_trees
    ] * 2


def _make_pairs(rng: random.Random) -> list[tuple]:
    rows = []
    for pair_id in range(FIRST_ID, FIRST_ID + 300):
        starts = [rng.choice([*range(-1, 13), 60, 85]) for _ in range(2)]
        bounds = [
            bound
            for start in starts
            for bound in (start, start + rng.choice([-1, 0, 0, 0, 2]))
        ]
        sentence_id = FIRST_ID + rng.randrange(34)
        rows.append((pair_id, sentence_id, *bounds, rng.choice([0, 1, 1, 2, None])))
    return rows + rows[::3]


def _make_embeddings() -> list[tuple]:
    valid = [0.125] * 64
    invalid = [
        None,
        [],
        valid[1:],
        *([value, *valid[1:]] for value in (None, math.nan, -math.inf)),
    ]
    vectors = [
        *invalid,
        *[valid] * 6,
        [0.0] * 64,
        [-0.0] * 64,
        [1000.0] * 64,
        [1000.5] * 64,
    ]
    labels = [3, None, 1]
    return [(FIRST_ID + i, vector, labels[i % 3]) for i, vector in enumerate(vectors)]


def _make_requests(rng: random.Random) -> list[tuple]:
    models = [
        None,
        "drugs_large",
        "drugs_greedy",
        "without_profile",
        "ade",
        "",
        "drugs_large ",
    ]
    return [
        (
            request_id,
            rng.choice([None, "", "odd"]),
            rng.choice([None, -1, *range(FIRST_ID, FIRST_ID + 30)]),
            rng.choice(models[:3] * 2 + models),
            datetime(2024, 1, 1),
        )
        for request_id in range(FIRST_ID, FIRST_ID + 150)
    ] * 2


def write_dataset(source_dir: str, output_dir: Path) -> str:
    """Copy the tables from `source_dir` to `output_dir`, appending the edge-case rows."""
    rng = random.Random(7)
    extra_rows = {
        "notes": _make_notes(rng),
        "review_requests": _make_requests(rng),
        "labelled_sentences": _make_sentences(rng),
        "labelled_pairs": _make_pairs(rng),
        "embeddings": _make_embeddings(),
        "lexicon": LEXICON,
        "terminology": TERMINOLOGY,
        "tagger_weights": [("pos", "word=ha", "un'ranked\\${x}", 9.0)],
    }
    for name in SCHEMAS:
        original = pq.read_table(f"{source_dir}/{name}.parquet")
        records = [
            dict(zip(original.column_names, row)) for row in extra_rows.get(name, [])
        ]
        extended = pa.concat_tables(
            [original, pa.Table.from_pylist(records, original.schema)]
        )
        pq.write_table(extended, output_dir / f"{name}.parquet")
    return str(output_dir)
