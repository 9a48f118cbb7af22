"""Five-stage pipeline that converts raw documents into training shards.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as Parquet and read
back as the next stage's `docs`. All stages except the last return the `documents` schema; extra
input columns are ignored. Every stage processes the full text without truncation, and an empty
input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notevigil.llm import curriculum, decontamination, near_duplicates, queries
from notevigil.llm.tables import COLUMNS, read_table, repartition_if_small, write_table
from notevigil.sources.scratch import new_scratch_path

DOCUMENT = COLUMNS["documents"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and documents that the ordinal classifier grades as low quality."""
    graded = queries.fit_and_grade_documents(
        repartition_if_small(docs.select(*DOCUMENT)), sf_dir
    )
    return graded.filter("kept").select(*DOCUMENT)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of texts that share 80% of their five-word shingles.

    Identical rows are deduplicated. Texts with no words are not near-duplicates of each other.
    """
    return near_duplicates.drop_near_duplicates(docs.select(*DOCUMENT))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a `benchmark` passage. Null and empty texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    checked_docs = decontamination.find_leaks(docs.select(*DOCUMENT), benchmark)
    return checked_docs.filter("NOT contaminated").select(*DOCUMENT)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the curriculum in training order, sampling each row 0 to 2 times based on its source.

    Null is treated as a separate source. Texts with no words are never sampled.
    """
    mix_plan = queries.plan_mix(curriculum.with_sizes(docs.select(*DOCUMENT)))
    return curriculum.build_training_order(mix_plan).select(*DOCUMENT)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `size`, `shard` and `slot` to every row, including duplicates and rows without text.

    Saved tables do not preserve row order, so each row's curriculum `epoch` and `position` are
    recomputed and used to order the slots within a shard.
    """
    return queries.shard_mix(docs.select(*DOCUMENT))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the final stage's table.

    Each stage is saved under its name in `output`, which defaults to a new scratch directory.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = write_table(stage_fn(spark, docs, sf_dir), f"{output}/{name}")
    return docs
