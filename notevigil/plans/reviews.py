"""Handle review requests, each of which analyses one note with one drug model."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from notevigil.functions.sql import literal
from notevigil.labels import ADE, DRUG
from notevigil.operators.frames import aggregate_by
from notevigil.operators.joins import join_skewed
from notevigil.operators.markup import marked_text_expr
from notevigil.operators.notes import (
    get_latest_notes,
    prepare_for_self_join,
    select_notes,
)
from notevigil.operators.reports import REPORT_COLUMNS
from notevigil.plans.analyser import Analyser
from notevigil.session import run_concurrently
from notevigil.sources.files import save_table
from notevigil.sources.keyed_table import KeyedTable
from notevigil.sources.scratch import new_scratch_path, stage
from notevigil.sources.tables import Tables

ANSWER_SCHEMA = """
    request_id bigint, doc_id bigint, model string, status string,
    report array<struct<chunks: string, begin: int, end: int, entity: string, code: string,
                        relations: array<string>>>,
    n_ade bigint, n_drug bigint, marked string"""


class ReviewDesk:
    """Serves review requests from a table of notes.

    Requests are deduplicated so that each (note, model) pair is analysed once, and each note is
    read and tokenized once for all its models. `options`, such as `tagger` or `code_index`, are
    passed to `Analyser`.
    """

    def __init__(self, notes: DataFrame, models: Tables, **options: Any):
        self.notes = notes
        self.analyser = Analyser(models, drug_model=None, **options)
        self._by_id: KeyedTable | None = None

    def pin(self) -> None:
        """Preload the models and save the latest notes keyed by `doc_id` for reuse across batches.

        Each batch then reads a bounded number of rows per note, however its ids are distributed.
        """
        spark = self.notes.sparkSession
        latest = get_latest_notes(self.notes, "revision", "text")
        self.analyser.pin(spark)
        self._by_id = KeyedTable(latest, "doc_id", new_scratch_path(spark, "notes"))

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return one `ANSWER_SCHEMA` row per request.

        `status` is unknown_model, unknown_note or ok; the result columns are null unless it is ok.
        """
        model_expr = (
            f"coalesce(model, {literal(self.analyser.default_drug_model)}) AS model"
        )
        requests = stage(
            requests.selectExpr("request_id", "doc_id", model_expr).distinct()
        )
        is_known_model = f"array_contains({literal(self.analyser.drug_models)}::array<string>, model)"
        models_by_doc = aggregate_by(
            requests.filter(is_known_model),
            ["doc_id"],
            "collect_set(model) AS drug_model",
        )
        answers = self._answer_distinct(models_by_doc)
        status_expr = f"""CASE WHEN NOT {is_known_model} THEN 'unknown_model'
            WHEN report IS NULL THEN 'unknown_note' ELSE 'ok' END"""
        return join_skewed(
            requests, answers, ["doc_id", "model"], "request_id", "left"
        ).selectExpr(
            "request_id",
            "doc_id",
            "model",
            f"{status_expr} AS status",
            *answers.columns[2:],
        )

    def save_answers(self, requests: DataFrame, output: str) -> DataFrame:
        """Write `<output>/answers`, partitioned by `status` to separate rejections by reason."""
        return save_table(self.answer(requests), f"{output}/answers", "status")

    def _answer_distinct(self, models_by_doc: DataFrame) -> DataFrame:
        spark = models_by_doc.sparkSession
        candidates = (
            self.notes if self._by_id is None else self._by_id.around(models_by_doc)
        )
        notes, analyser = run_concurrently(
            spark,
            lambda: stage(
                select_notes(candidates, models_by_doc, "text").join(
                    models_by_doc, "doc_id"
                )
            ),
            lambda: self.analyser.prepare(spark),
        )
        notes = prepare_for_self_join(notes).repartition("doc_id")
        report_struct = f"struct({', '.join(REPORT_COLUMNS)}) AS shown"
        agg_expr = f"collect_list(struct(begin, end, entity, {report_struct}, drug_model)) AS listed"
        reports = aggregate_by(analyser.report(notes), ["doc_id"], agg_expr)
        mentions_expr = "sort_array(filter(listed, row -> row.drug_model = model))"
        events_expr, drugs_expr = (
            f"nvl(filter(found.shown, row -> row.entity = {literal(entity)}), array())"
            for entity in (ADE, DRUG)
        )
        return (
            notes.join(reports.hint("merge"), "doc_id", "left")
            .selectExpr("*", "explode_outer(drug_model) AS model")
            .selectExpr("*", f"{mentions_expr} AS found")
            .selectExpr("*", f"{events_expr} AS events", f"{drugs_expr} AS drugs")
            .selectExpr(
                "doc_id",
                "model",
                "concat(events, drugs) AS report",
                "bigint(size(events)) AS n_ade",
                "bigint(size(drugs)) AS n_drug",
                f"{marked_text_expr('text', 'found')} AS marked",
            )
        )
