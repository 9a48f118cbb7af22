"""Streaming jobs that append report rows for incoming notes and review requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notevigil.operators.reports import REPORT_FIELDS
from notevigil.plans.analyser import Analyser
from notevigil.plans.reviews import ANSWER_SCHEMA, ReviewDesk
from notevigil.sources.batch_table import BatchTable
from notevigil.streaming.job import StreamJob


class ReportStream(StreamJob):
    """Analyses every distinct revision of the incoming notes, including superseded revisions."""

    KEY = ("doc_id", "revision")
    COLUMNS = (*KEY, "text")

    def __init__(self, spark: SparkSession, analyser: Analyser, output: str):
        super().__init__(spark, output)
        self._analyser = analyser.pin(spark)
        schema = f"doc_id bigint, revision int, {REPORT_FIELDS}"
        self._report = BatchTable(spark, f"{output}/report", schema)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self._report.write(
            self._analyser.report(batch.repartition(*self.KEY)), batch_id
        )

    def read(self) -> DataFrame:
        return self._report.history()


class ReviewStream(StreamJob):
    """Answers each incoming review request once and writes rejections to a separate table."""

    KEY = ("request_id",)
    COLUMNS = (*KEY, "doc_id", "model")

    def __init__(self, spark: SparkSession, handler: ReviewDesk, output: str):
        super().__init__(spark, output)
        self._desk = handler
        handler.pin()
        self._answers = BatchTable(spark, f"{output}/answers", ANSWER_SCHEMA)
        schema = "request_id bigint, doc_id bigint, model string, status string"
        self._rejected = BatchTable(spark, f"{output}/rejected", schema)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        answers_df = self._answers.write(self._desk.answer(batch), batch_id)
        self._rejected.write(answers_df.filter("status != 'ok'"), batch_id)

    def read(self) -> DataFrame:
        """Return one row per answered request and mention."""
        return self._answers.history().selectExpr(
            "request_id", "model", "doc_id", "inline(report)"
        )

    def rejected(self) -> DataFrame:
        """Return the rejected requests, with the reason in `status`."""
        return self._rejected.history()
