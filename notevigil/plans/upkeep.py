"""Incrementally update saved results for amended notes and new terminology releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from notevigil.functions.encoders import encode_trigrams
from notevigil.operators.coding import CodeResolver, index_terminology
from notevigil.operators.encoding import (
    AnyEncoder,
    compute_fingerprint,
    validate_encoder,
)
from notevigil.operators.notes import filter_newer_revisions
from notevigil.operators.reports import REPORT_FIELDS
from notevigil.plans.analyser import Analyser
from notevigil.sources.batch_table import BatchTable
from notevigil.sources.files import save_table
from notevigil.sources.ledger import Ledger
from notevigil.sources.scratch import stage


class IncrementalReport:
    """A merge-on-read report table, updated by loads of new, amended and withdrawn notes.

    Each load appends the rows for its revisions and records the superseded revisions in a ledger;
    `read` filters those out. The cost of a load is therefore proportional to its size, and
    existing data is never rewritten. The ledger entry is written last and commits the load.
    `compact` materialises the deletes, producing a plain table that later loads build on.
    """

    def __init__(self, spark: SparkSession, path: str):
        key_fields = "doc_id bigint, revision int"
        self._rows = BatchTable(spark, f"{path}/rows", f"{key_fields}, {REPORT_FIELDS}")
        self._revisions = Ledger(
            spark, f"{path}/revisions", f"{key_fields}, replaces int", "doc_id"
        )
        snapshot_schema = f"{key_fields}, load_no int, {REPORT_FIELDS}"
        self._compacted = BatchTable(spark, f"{path}/snapshots", snapshot_schema)
        self._published = f"{path}/report"

    def apply(self, analyser: Analyser, notes: DataFrame, load_no: int) -> None:
        """Merge one load. This is idempotent, and an interrupted load can be safely retried."""
        applied_loads = self._revisions.batches()
        if load_no in applied_loads:
            return
        if applied_loads and load_no < applied_loads[-1]:
            raise ValueError(f"load {load_no} cannot follow load {applied_loads[-1]}")
        updates = stage(filter_newer_revisions(notes, self._revisions.history()))
        self._rows.write(analyser.report(updates.drop("previous")), load_no)
        self._revisions.write(
            updates.selectExpr("*", "previous.revision AS replaces"), load_no
        )

    def read(self) -> DataFrame:
        """Return the current report, with each row's source `revision` and `load_no`."""
        snapshot_ids = self._compacted.batches()[-1:]
        new_loads = [
            n for n in self._revisions.batches() if n > max(snapshot_ids, default=-1)
        ]
        appended = self._rows.read(new_loads).withColumnRenamed("batch", "load_no")
        combined = (
            self._compacted.read(snapshot_ids).drop("batch").unionByName(appended)
        )
        new_revisions = self._revisions.history().filter(
            f"entered > {max(snapshot_ids, default=-1)}"
        )
        superseded = new_revisions.selectExpr("doc_id", "replaces AS revision")
        return combined.join(superseded.dropna(), superseded.columns, "left_anti")

    def compact(self) -> None:
        """Write only the current rows to the plain table `<path>/report`.

        The rows are written to a snapshot first, so a failure partway through loses no data.
        """
        last_load = self._revisions.batches()[-1:]
        if last_load != self._compacted.batches()[-1:]:
            self._compacted.write(self.read(), *last_load)
        save_table(self._compacted.latest(), self._published)


class CodedMentions:
    """A versioned table of mentions whose codes are updated with each terminology release.

    Each mention stores its matched term and distance, so only the added terms need to be searched
    for a closer match. Every release writes a new table version. Distances are not comparable
    across encoders, so the encoder's fingerprint is stored and any other encoder is rejected.
    """

    SCHEMA = """
        doc_id bigint, begin int, chunk string, entity string, old_code string,
        code string, term string, distance double, encoder string"""

    def __init__(
        self, spark: SparkSession, path: str, encoder: AnyEncoder = encode_trigrams
    ):
        self._versions = BatchTable(spark, path, self.SCHEMA)
        self._encoder = encoder

    def create(self, coded_mentions: DataFrame) -> None:
        """Save mentions with their initial codes, which are preserved in `old_code`."""
        spark = coded_mentions.sparkSession
        metadata = coded_mentions.schema["distance"].metadata
        validate_encoder(spark, metadata.get("encoder"), self._encoder)
        self._add_version(coded_mentions.selectExpr("*", "code AS old_code"))

    def apply_release(self, added_terms: DataFrame) -> None:
        """Recode mentions for which an added term is a closer match. This is idempotent."""
        if not self._versions.batches():
            raise ValueError(f"no mentions are saved at {self._versions.path}")
        match_expr = "if(code IS NULL, NULL, struct(distance, code, term))"
        existing = self._versions.latest().selectExpr(
            "* EXCEPT (code, term, distance)", f"{match_expr} AS held"
        )
        for row in existing.select("encoder").take(1):
            validate_encoder(existing.sparkSession, row.encoder, self._encoder)
        index = index_terminology(added_terms, self._encoder)
        candidates = CodeResolver(index, self._encoder).attach_codes(
            existing.drop("encoder")
        )
        best_matches = candidates.selectExpr(
            "* EXCEPT (code, term, distance)", f"least(held, {match_expr}) AS best"
        )
        self._add_version(best_matches.selectExpr("*", "best.*"))

    def read(self) -> DataFrame:
        """Return the mentions with their initial and current codes and a `changed` flag."""
        changed_expr = "old_code IS DISTINCT FROM code AS changed"
        return self._versions.latest().selectExpr("* EXCEPT (encoder)", changed_expr)

    def _add_version(self, df: DataFrame) -> None:
        fingerprinted = df.withColumn(
            "encoder", lit(compute_fingerprint(df.sparkSession, self._encoder))
        )
        self._versions.write_version(
            fingerprinted, max(self._versions.batches(), default=-1) + 1
        )
