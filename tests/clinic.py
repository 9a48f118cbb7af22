"""A minimal test dataset. All notes, drugs, patients and codes are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
TIMESTAMP_TYPE = pa.timestamp("us")

COLUMNS = {
    "notes": {
        "doc_id": LONG,
        "revision": INT,
        "patient_id": LONG,
        "site": TEXT,
        "note_type": TEXT,
        "written_at": TIMESTAMP_TYPE,
        "received_at": TIMESTAMP_TYPE,
        "text": TEXT,
    },
    "review_requests": {
        "request_id": LONG,
        "cohort": TEXT,
        "doc_id": LONG,
        "model": TEXT,
        "requested_at": TIMESTAMP_TYPE,
    },
    "lexicon": {"model": TEXT, "term": TEXT, "label": TEXT},
    "label_profiles": {"model": TEXT, "source_label": TEXT, "label": TEXT},
    "terminology": {
        "code_system": TEXT,
        "code": TEXT,
        "term": TEXT,
        "parent_code": TEXT,
        "added_on": pa.date32(),
    },
    "word_vectors": {"token": TEXT, "vector": pa.list_(pa.float32())},
    "tagger_weights": {"model": TEXT, "feature": TEXT, "tag": TEXT, "weight": DOUBLE},
    "pos_ranks": {"pos": TEXT, "pos_rank": INT},
    "arc_weights": {
        "dep_pos": TEXT,
        "head_pos": TEXT,
        "head_offset": INT,
        "weight": DOUBLE,
    },
    "relation_weights": {"feature": TEXT, "weight": DOUBLE},
}


def make_note(
    doc_id: int,
    text: str | None,
    revision: int = 1,
    patient: int | None = 1,
    day: int = 1,
):
    timestamp = datetime(2024, 3, day)
    return doc_id, revision, patient, "north", "progress", timestamp, timestamp, text


def make_request(request_id: int, doc_id: int | None, model: str | None = None):
    return request_id, "audit", doc_id, model, datetime(2024, 4, 1)


ROWS = {
    "notes": [
        make_note(1, "Zorvex caused rash and dry  mouth."),
        make_note(1, "Zorvex caused rash and dry  mouth."),
        make_note(2, "No zorvex flush was seen with Melbin."),
        make_note(3, "Melbin caused rash."),
        make_note(3, None, revision=2),
        make_note(4, " \t\r\n"),
    ],
    "review_requests": [
        make_request(1, 1),
        make_request(1, 1),
        make_request(2, 2, "brands"),
        make_request(3, 3),
        make_request(4, 99),
        make_request(5, None),
        make_request(6, 1, "Brands"),
        make_request(7, 99, "ade"),
    ],
    "lexicon": [
        ("ade", "rash", "ADE"),
        ("ade", "Dry Mouth", "ADE"),
        ("ade", "zorvex flush", "ADE"),
        ("ade", "melbin", "DRUG"),
        ("dosing_large", "zorvex", "DRUG"),
        ("dosing_large", "melbin", "DRUG"),
        ("dosing_large", "daily", "FREQUENCY"),
        ("dosing_large", None, "DRUG"),
        ("brands", "melbin", "Drug_Ingredient"),
    ],
    "label_profiles": [
        ("ade", "ADE", "ADE"),
        ("dosing_large", "DRUG", "Drug_BrandName"),
        ("brands", "Drug_Ingredient", "Drug_BrandName"),
    ],
    "terminology": [
        ("icd10cm", "E1", "Rash", None, None),
        ("icd10cm", "E2", " dry mouth ", None, None),
        ("icd10cm", "E3", "zorvex flush", None, date(2024, 2, 1)),
        ("icd10cm", "E4", None, None, None),
        ("rxnorm", "D1", "zorvex", None, None),
        ("rxnorm", "D2", "melbin", None, None),
    ],
    "word_vectors": [("rash", [1.0, 0.0]), ("zorvex", [0.0, 1.0])],
    "tagger_weights": [
        ("pos", "bias", "NOUN", 1.0),
        ("pos", "word=caused", "VERB", 2.0),
        ("pos", "shape=punct", "PUNCT", 2.0),
        ("ade", "bias", "O", 0.5),
        ("ade", "vec=0", "B-ADE", 1.0),
        ("drug", "bias", "O", 0.5),
        ("drug", "vec=1", "I-DRUG", 1.0),
    ],
    "pos_ranks": [("VERB", 0), ("NOUN", 1)],
    "arc_weights": [("NOUN", "VERB", 1, 1.0)],
    "relation_weights": [("bias", 1.0), ("before=no", -2.0)],
}


def write_table(table_name: str, rows: list[tuple], path: Path) -> str:
    """Write rows to a single Parquet file using the schema of `table_name`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(COLUMNS[table_name], row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(COLUMNS[table_name])), path)
    return str(path)


def write_folder(output_dir: Path, **overrides: list[tuple]) -> str:
    """Write all tables, replacing the default rows of any table named in `overrides`."""
    for table_name, rows in {**ROWS, **overrides}.items():
        write_table(table_name, rows, output_dir / f"{table_name}.parquet")
    return str(output_dir)
