"""Small test corpora. All words, texts, insults and sources are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = "ka lo mi ne su ta vo ri pe du ño ße".split()
VOCABULARY = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in ["", *SYLLABLES]]

# Names that collide with the operators' intermediate and output columns, plus some edge cases.
CONFLICTING_COLUMNS = """size score kept words key node draw shard slot group labels leaks rules target limits
    carried_0 Stretch positions threshold subword_ids runs found secrets scanned a.b""".split()


def prose(seed: int, n_words: int = 120) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def words_of(
    text: str | None, pattern: str = r"[^ \t-\r]+", lower: bool = True
) -> list[str]:
    text = text or ""
    return re.findall(pattern, text.encode().lower().decode() if lower else text)


def make_document(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents_df(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from row tuples or texts. A text gets its index as doc_id."""
    rows = [
        row if isinstance(row, tuple) else make_document(i, row)
        for i, row in enumerate(rows)
    ]
    return table(spark, rows, DOCUMENT_SCHEMA)


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


EDGE_CASE_ROWS = [
    make_document(1, None),
    make_document(2, ""),
    make_document(3, " \t\r\n\x0b\x0c"),
    make_document(4, "one"),
    make_document(5, prose(5), lang=None),
    make_document(6, prose(6), source=None),
    make_document(None, prose(7)),
    make_document(8, prose(8)),
    make_document(8, prose(8)),
    make_document(9, prose(8)),
    make_document(10, prose(10, 60_000)),
    make_document(11, "x" * 100_000),
    make_document(-12, "İ K \x00 😀 a b <|endoftext|>"),
    (None, None, None, None, None),
]
