"""A persistable Spark ML Transformer that runs the full analysis as one pipeline stage."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.ml import Transformer
from pyspark.ml.param import Param
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from notevigil.functions.encoders import encode_trigrams
from notevigil.operators.coding import AnyIndex
from notevigil.operators.encoding import AnyEncoder
from notevigil.operators.notes import get_latest_notes
from notevigil.plans.analyser import Analyser
from notevigil.plans.ingest import read_code_index, write_code_index
from notevigil.plans.reporting import report_in_layout
from notevigil.plans.resolvers import load_encoder, save_encoder
from notevigil.session import run_concurrently
from notevigil.sources.files import save_table, escape_glob
from notevigil.sources.tables import DataFolder, Tables

PARAM_DOCS = {
    "drug_model": "the term list or tagger for drugs",
    "tagger": "'lexicon', 'weighted' or 'sequence'",
    "parser": "the fitted parser that reads words",
    "event_tagger": "the statistical tagger for events",
    "label_profile": "the profile of the statistical drug tagger",
    "label_pairs": "the pairs of labels, in text order, that may be related",
    "case_sensitive": "whether label pairs must match in case",
    "max_distance": "the most tree edges between a drug and its event",
    "relation_names": "what related and unrelated pairs are called",
    "layout": "the layout of the report",
}


class EntityReporter(Transformer, MLWritable, MLReadable):
    """Transforms notes with `doc_id` and `text` into the mention report.

    If there is a `revision` column, only the latest revision of each note is analysed; otherwise
    `doc_id` must be unique. `PARAM_DOCS` lists the params; see `Analyser` for their meaning.

    Saving the stage copies its models and code index, so the saved stage is self-contained.
    Encoder functions are pickled: only load pipelines that you trust.
    """

    def __init__(
        self,
        models: Tables,
        *,
        encoder: AnyEncoder = encode_trigrams,
        code_index: AnyIndex | None = None,
        **params: Any,
    ):
        super().__init__()
        if unknown := params.keys() - PARAM_DOCS.keys():
            raise ValueError(
                f"unknown settings {sorted(unknown)}; choose from {list(PARAM_DOCS)}"
            )
        self.models = models
        self.encoder = encoder
        self.code_index = code_index
        for name, doc in PARAM_DOCS.items():
            setattr(self, name, Param(self, name, doc))
        self._set(**params)

    def analyser(self) -> Analyser:
        """Build an `Analyser` from the stage's models and current params."""
        params = {param.name: value for param, value in self.extractParamMap().items()}
        params.pop("layout", None)
        return Analyser(
            self.models, encoder=self.encoder, code_index=self.code_index, **params
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        notes = (
            get_latest_notes(dataset, "text")
            if "revision" in dataset.columns
            else dataset
        )
        layout = self.getOrDefault("layout") if self.isSet("layout") else "standard"
        return report_in_layout(self.analyser(), notes.select("doc_id", "text"), layout)

    def write(self) -> MLWriter:
        return _EntityReporterWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _EntityReporterReader()


class _EntityReporterWriter(MLWriter):
    def __init__(self, reporter: EntityReporter):
        super().__init__()
        self.reporter = reporter

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        analyser = self.reporter.analyser().prepare(spark, "entity_finder")
        copy_tasks = (
            partial(save_table, analyser.models[kind], f"{path}/models/{kind}.parquet")
            for kind in analyser.model_kinds()
        )
        run_concurrently(
            spark,
            partial(write_code_index, analyser.index(), f"{path}/codes"),
            partial(save_encoder, spark, analyser.encoder, f"{path}/encoder"),
            *copy_tasks,
        )
        DefaultParamsWriter.saveMetadata(self.reporter, path, spark)


class _EntityReporterReader(MLReader):
    def load(self, path: str) -> EntityReporter:
        spark = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        reporter = EntityReporter(
            DataFolder(spark, f"{escape_glob(path)}/models"),
            encoder=load_encoder(spark, f"{path}/encoder"),
            code_index=read_code_index(spark, f"{path}/codes"),
            **metadata["paramMap"],
        )
        return reporter._resetUid(metadata["uid"])
