"""Select notes for analysis by latest revision and by cohort."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from notevigil.functions.sql import quoted
from notevigil.operators.frames import aggregate_by
from notevigil.operators.joins import fits_broadcast
from notevigil.operators.segmentation import split_sentences
from notevigil.operators.shares import reduce_with_bounded_partitions
from notevigil.sources.scratch import stage

# Maximum number of IDs in an IN filter, and the number of range buckets used for larger ID sets.
LISTED_IDS, ID_RANGES = 2_000, 128


def get_latest_notes(notes: DataFrame, *columns: str) -> DataFrame:
    """Return `doc_id` and the given columns from each note's highest revision.

    Heavily duplicated notes shuffle only one row per task. The result is partitioned by `doc_id`
    with a bounded amount of text per partition, so downstream per-note processing can run in
    memory without another shuffle.
    """
    agg_exprs = [
        expr(f"max_by({name}, revision) AS {name}") for name in map(quoted, columns)
    ]
    projected = notes if "text" in columns else notes.drop("text")
    return reduce_with_bounded_partitions(
        projected, "doc_id", lambda df: df.groupBy("doc_id").agg(*agg_exprs)
    )


def prepare_for_self_join(notes: DataFrame) -> DataFrame:
    """Drop null `doc_id` keys before joining notes to a DataFrame derived from them.

    Spark filters null keys from only one side of an outer join. Filtering both keeps their plans
    identical, so the text is scanned and shuffled once and the exchange is reused.
    """
    return notes.filter("doc_id IS NOT NULL")


def build_range_predicate(ids: DataFrame) -> str:
    """Build a data-skipping predicate whose ranges cover the IDs in a single-column DataFrame."""
    column = quoted(ids.columns[0])
    min_id, max_id = ids.selectExpr(f"min({column})", f"max({column})").first()
    if min_id is None:
        return "false"
    bucket_width = (max_id - min_id) // ID_RANGES + 1
    bucketed = ids.dropna().selectExpr("*", f"{column} DIV {bucket_width} AS stretch")
    bucket_bounds = aggregate_by(
        bucketed, ["stretch"], f"min({column})", f"max({column})"
    )
    ranges = [[min_id, min_id]]
    for _, lower, upper in sorted(bucket_bounds.collect()):
        if lower - ranges[-1][1] > bucket_width // 4 + 1:
            ranges.append([lower, upper])
        ranges[-1][1] = upper
    return " OR ".join(
        f"{column} BETWEEN {lower} AND {upper}" for lower, upper in ranges
    )


def select_notes(
    notes: DataFrame, doc_ids: DataFrame | Iterable[int], *columns: str
) -> DataFrame:
    """Apply `get_latest_notes` to the IDs in an iterable or in a DataFrame's `doc_id` column.

    The IDs, or ranges covering them, are pushed down to the scan. An ID table small enough to
    broadcast filters the notes before any text is shuffled.
    """
    if not isinstance(doc_ids, DataFrame):
        in_list = ", ".join(str(int(doc_id)) for doc_id in doc_ids) or "NULL"
        return get_latest_notes(notes.filter(f"doc_id IN ({in_list})"), *columns)
    distinct_ids = doc_ids.select("doc_id").dropna().distinct()
    if len(id_rows := distinct_ids.limit(LISTED_IDS + 1).collect()) <= LISTED_IDS:
        return select_notes(notes, [row.doc_id for row in id_rows], *columns)
    distinct_ids = stage(distinct_ids)
    notes = notes.filter(build_range_predicate(distinct_ids))
    if fits_broadcast(distinct_ids):
        return get_latest_notes(
            notes.join(broadcast(distinct_ids), "doc_id", "left_semi"), *columns
        )
    return get_latest_notes(notes, *columns).join(distinct_ids, "doc_id", "left_semi")


def filter_newer_revisions(incoming: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return incoming notes whose revision is higher than any recorded for them in `ledger`.

    The result has `doc_id`, `revision`, `text` and `previous`, which holds the ledger row for the
    superseded revision, or null for a new note.
    """
    ledger_entries = ledger.selectExpr("doc_id", "revision", "struct(*) AS previous")
    existing = select_notes(ledger_entries, incoming, "previous")
    latest = get_latest_notes(incoming, "revision", "text").join(
        existing, "doc_id", "left"
    )
    return latest.filter("previous IS NULL OR revision > previous.revision")


def join_cohort_notes(notes: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per note and requesting `cohort`. `notes` must have one row per note."""
    members = requests.select("cohort", "doc_id").dropna().distinct()
    return members.join(notes, "doc_id").select("cohort", *notes.columns)


def attach_sentences(df: DataFrame, notes: DataFrame) -> DataFrame:
    """Add a `sentence` column with the text for each row's `doc_id` and `sent_id`.

    Intended for small ranked or sampled results, where looking up sentences afterwards is
    cheaper than carrying every sentence through the ranking or sampling.
    """
    df = stage(df)
    sentences = split_sentences(select_notes(notes, df, "text"))
    sentence_texts = sentences.selectExpr("doc_id", "sent_id", "text AS sentence")
    return df.join(sentence_texts.hint("merge"), ["doc_id", "sent_id"])
