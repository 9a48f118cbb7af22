"""Command-line interface: `python -m notevigil <job> ...`."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from notevigil.functions.encoders import encode_subwords, encode_trigrams
from notevigil.labels import AUTOMATIC, EVENT_MODEL
from notevigil.operators.coding import distinct_entries
from notevigil.operators.confidence import chunk_confidences
from notevigil.operators.encoding import AnyEncoder, WordVectorEncoder
from notevigil.operators.notes import get_latest_notes
from notevigil.operators.reports import REPORT_ORDER
from notevigil.operators.segmentation import build_sentence_frame
from notevigil.plans import annotation, ingest, reporting
from notevigil.plans.analyser import TAGGERS, Analyser
from notevigil.plans.resolvers import load_resolver, publish_resolver
from notevigil.plans.reviews import ReviewDesk
from notevigil.plans.transformer import PARAM_DOCS, EntityReporter
from notevigil.plans.upkeep import IncrementalReport
from notevigil.queries import coding, entities, models, relations, reports, safety, text
from notevigil.session import session_builder
from notevigil.sources.files import save_table
from notevigil.sources.model_store import (
    DEFAULT_LANG,
    DEFAULT_NAME,
    ModelStore,
    ModelStoreOverlay,
)
from notevigil.sources.tables import DataFolder, Tables, read_validated
from notevigil.streaming.job import read_parquet_stream
from notevigil.streaming.monitors import DailyCounts, PairTotals, SignalAlerts
from notevigil.streaming.reports import ReportStream, ReviewStream
from notevigil.training.corpus import distinct_sentences
from notevigil.training.refit import (
    publish_calibrated_taggers,
    publish_parser,
    publish_sequence_taggers,
    refit_models,
)
from notevigil.training.terms import fit_term_encoder

NOTE_STREAMS = {
    "report": ReportStream,
    "daily-counts": DailyCounts,
    "pair-totals": PairTotals,
    "alerts": SignalAlerts,
}

QUERIES = {
    name: function
    for module in (coding, entities, models, relations, reports, safety, text)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

ENCODERS = {"trigrams": encode_trigrams, "subwords": encode_subwords}

OPTIONS = {
    "notes": {"required": True, "help": "Parquet file or folder of notes"},
    "requests": {"required": True, "help": "Parquet file or folder of review requests"},
    "data": {"required": True, "help": "folder with one <table>.parquet per table"},
    "output": {"required": True, "help": "folder for the job's tables"},
    "models": {
        "required": True,
        "help": "data folder or model store with the model tables",
    },
    "fitted": {"help": "model store whose models go before those of --models"},
    "lang": {"default": DEFAULT_LANG, "help": "language of the models in a store"},
    "drug-model": {"help": "term list or tagger for drugs"},
    "tagger": {"choices": TAGGERS},
    "parser": {
        "help": "name of a parser that reads words, in place of the arc weights"
    },
    "resolver": {
        "help": "published resolver, to use in place of the encoder and the terminology"
    },
    "save-as": {
        "default": DEFAULT_NAME,
        "help": "name of the fitted model in the store",
    },
    "whole-sentences": {
        "action": "store_true",
        "help": "fit taggers to whole tag sequences",
    },
    "calibrated": {
        "action": "store_true",
        "help": "fit taggers whose probabilities hold",
    },
    "event-tagger": {"help": "statistical tagger for events"},
    "label-profile": {
        "help": "profile that keeps and renames the statistical tagger's labels"
    },
    "label-pairs": {
        "nargs": "+",
        "help": "allowed labels in text order, e.g. Drug_BrandName-ADE",
    },
    "case-sensitive": {
        "action": "store_true",
        "help": "label pairs must match in case",
    },
    "max-distance": {
        "type": int,
        "help": "most tree edges between a drug and its event",
    },
    "relation-names": {"nargs": 2, "metavar": ("RELATED", "UNRELATED")},
    "encoder": {
        "default": "trigrams",
        "help": "trigrams, subwords, word-vectors or module:function",
    },
    "code-index": {
        "help": "output folder of the index job, to use in place of the terminology"
    },
    "layout": {"choices": reporting.LAYOUTS},
    "layers": {
        "nargs": "+",
        "choices": annotation.ALL_LAYERS,
        "default": annotation.ALL_LAYERS,
    },
    "report": {"required": True, "help": "output folder of the report job"},
    "sort-by": {"nargs": "+", "default": REPORT_ORDER},
    "page-size": {"type": int, "default": 100},
    "pipeline": {"required": True, "help": "folder of a saved pipeline"},
    "id-column": {"default": "doc_id"},
    "text-column": {"default": "text"},
    "load": {
        "required": True,
        "type": int,
        "help": "number of this load, counting up from 0",
    },
    "compact": {
        "action": "store_true",
        "help": "also save the current rows as one plain table",
    },
    "job": {"required": True, "choices": NOTE_STREAMS},
    "every": {
        "help": "keep running at this interval, e.g. '1 minute', instead of catching up"
    },
    "files-per-batch": {"type": int},
    "name": {"required": True, "choices": sorted(QUERIES), "metavar": "QUERY"},
}

Job = Callable[[SparkSession, argparse.Namespace], None]


def _load_models(spark: SparkSession, args: argparse.Namespace) -> Tables:
    store = ModelStore(spark, args.models, args.lang)
    base = store if store.addresses() else DataFolder(spark, args.models, check=True)
    return (
        base
        if args.fitted is None
        else ModelStoreOverlay(ModelStore(spark, args.fitted, args.lang), base)
    )


def _encoder(spark: SparkSession, args: argparse.Namespace) -> AnyEncoder:
    if args.encoder == "word-vectors":
        return WordVectorEncoder(_load_models(spark, args)["word_vectors"])
    return ENCODERS.get(args.encoder) or pkgutil.resolve_name(args.encoder)


def _build_analysis_options(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, Any]:
    """Return the analysis options passed to this job, plus the encoder and code index."""
    options = {
        name: value
        for name in PARAM_DOCS
        if (value := vars(args).get(name)) is not None
    }
    if args.resolver is not None:
        if args.code_index or args.encoder != OPTIONS["encoder"]["default"]:
            raise ValueError("a resolver brings its own encoder and code index")
        store = ModelStore(spark, args.fitted or args.models, args.lang)
        return options | load_resolver(store, args.resolver)._asdict()
    index = (
        None
        if args.code_index is None
        else ingest.read_code_index(spark, args.code_index)
    )
    return {**options, "encoder": _encoder(spark, args), "code_index": index}


def _analyser(spark: SparkSession, args: argparse.Namespace) -> Analyser:
    return Analyser(_load_models(spark, args), **_build_analysis_options(spark, args))


def _desk(spark: SparkSession, args: argparse.Namespace) -> ReviewDesk:
    notes = ingest.read_notes(spark, args.notes)
    return ReviewDesk(
        notes, _load_models(spark, args), **_build_analysis_options(spark, args)
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Analyse a table of notes and save the mention report."""
    notes = ingest.read_notes(spark, args.notes)
    options = _build_analysis_options(spark, args)
    reporting.run_report(notes, _load_models(spark, args), args.output, **options)


def _annotate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the chosen annotation layers of every note as one table."""
    notes = get_latest_notes(ingest.read_notes(spark, args.notes), "text")
    annotation.export_annotations(
        _analyser(spark, args), notes, args.output, args.layers
    )


def _parse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the dependency tree of every sentence."""
    notes = get_latest_notes(ingest.read_notes(spark, args.notes), "text")
    annotation.export_trees(
        Analyser(_load_models(spark, args), parser=args.parser), notes, args.output
    )


def _confidence(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save every chunk found by the sequence taggers, with the probability that it is correct."""
    drug_model = args.drug_model or AUTOMATIC
    event_model = args.event_tagger or EVENT_MODEL
    analyser = Analyser(
        _load_models(spark, args), drug_model, "sequence", event_tagger=event_model
    )
    notes = get_latest_notes(ingest.read_notes(spark, args.notes), "text")
    chunks = chunk_confidences(build_sentence_frame(notes), analyser.entity_finder)
    save_table(chunks.drop("sent_begin"), f"{args.output}/chunks")


def _page(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split a saved report into numbered pages."""
    report = reporting.read_report(spark, args.report)
    reporting.publish_pages(report, args.output, args.sort_by, args.page_size)


def _save_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the analysis, with its settings, models and code index, as a Spark ML pipeline."""
    reporter = EntityReporter(
        _load_models(spark, args), **_build_analysis_options(spark, args)
    )
    PipelineModel([reporter]).save(args.pipeline)


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Analyse a table of notes with a saved pipeline and save the report."""
    report = PipelineModel.load(args.pipeline).transform(
        ingest.read_notes(spark, args.notes)
    )
    reporting.write_report(report, args.output)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a batch of notes and save their latest revisions."""
    notes = ingest.read_notes(spark, args.notes, args.id_column, args.text_column)
    ingest.ingest_notes(notes, args.output)


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of new, amended and withdrawn notes into an incremental report."""
    report = IncrementalReport(spark, args.output)
    report.apply(
        _analyser(spark, args), ingest.read_notes(spark, args.notes), args.load
    )
    if args.compact:
        report.compact()


def _answer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a table of review requests."""
    requests = read_validated(spark, args.requests, "review_requests")
    _desk(spark, args).save_answers(requests, args.output)


def _stream_notes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the note files that arrive in a folder."""
    job = NOTE_STREAMS[args.job](spark, _analyser(spark, args), args.output)
    stream_df = read_parquet_stream(spark, args.notes, "notes", args.files_per_batch)
    with job.running(stream_df, args.every) as query:
        query.awaitTermination()


def _stream_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that answers review requests as their files arrive in a folder."""
    job = ReviewStream(spark, _desk(spark, args), args.output)
    stream_df = read_parquet_stream(
        spark, args.requests, "review_requests", args.files_per_batch
    )
    with job.running(stream_df, args.every) as query:
        query.awaitTermination()


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the model tables of a data folder to a model store."""
    ModelStore(spark, args.output, args.lang).publish(
        DataFolder(spark, args.data, check=True)
    )


def _refit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the statistical models to a data folder and publish them to a model store."""
    store = ModelStore(spark, args.output, args.lang)
    data = DataFolder(spark, args.data, check=True)
    refit_models(data, store, whole_sentences=args.whole_sentences, parser=args.parser)


def _load_training_fold(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    labelled_df = DataFolder(spark, args.data, check=True)["labelled_sentences"]
    return distinct_sentences(labelled_df, "train")


def _fit_taggers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the "ade" and "drug" taggers for --tagger sequence, and publish them to a store."""
    train_df = _load_training_fold(spark, args)
    store = ModelStore(spark, args.output, args.lang)
    if args.calibrated:
        publish_calibrated_taggers(
            train_df, DataFolder(spark, args.data)["word_vectors"], store
        )
    else:
        publish_sequence_taggers(train_df, store)


def _fit_parser(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a tagger and a lexicalised parser for --parser, and publish them to a store."""
    store = ModelStore(spark, args.output, args.lang)
    publish_parser(
        _load_training_fold(spark, args), store, args.save_as, args.whole_sentences
    )


def _fit_resolver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit an encoder on a terminology's synonyms, and publish it for --resolver."""
    tables = _load_models(spark, args)
    store = ModelStore(spark, args.output, args.lang)
    encoder = fit_term_encoder(
        distinct_entries(tables["terminology"]), tables["word_vectors"]
    )
    publish_resolver(tables["terminology"], encoder, store, args.save_as)


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build and save the search index for a terminology."""
    ingest.save_code_index(
        _load_models(spark, args)["terminology"], args.output, _encoder(spark, args)
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a data folder and save its result."""
    save_table(QUERIES[args.name](spark, args.data), f"{args.output}/{args.name}")


MODEL_OPTIONS = "models fitted lang"
RULE_OPTIONS = f"""{MODEL_OPTIONS} tagger event-tagger label-profile parser label-pairs case-sensitive
    max-distance relation-names encoder code-index resolver"""
ANALYSIS_OPTIONS = f"notes output drug-model {RULE_OPTIONS}"
REVIEW_OPTIONS = f"requests notes output {RULE_OPTIONS}"
TRIGGER_OPTIONS = "every files-per-batch"

JOBS: dict[str, tuple[Job, str]] = {
    "report": (_report, f"{ANALYSIS_OPTIONS} layout"),
    "annotate": (_annotate, f"{ANALYSIS_OPTIONS} layers"),
    "parse": (_parse, f"notes output {MODEL_OPTIONS} parser"),
    "confidence": (
        _confidence,
        f"notes output {MODEL_OPTIONS} drug-model event-tagger",
    ),
    "page": (_page, "report output sort-by page-size"),
    "save-pipeline": (_save_pipeline, f"pipeline drug-model {RULE_OPTIONS} layout"),
    "run-pipeline": (_run_pipeline, "pipeline notes output"),
    "ingest": (_ingest, "notes output id-column text-column"),
    "update": (_update, f"{ANALYSIS_OPTIONS} load compact"),
    "answer": (_answer, REVIEW_OPTIONS),
    "stream-notes": (_stream_notes, f"job {ANALYSIS_OPTIONS} {TRIGGER_OPTIONS}"),
    "stream-requests": (_stream_requests, f"{REVIEW_OPTIONS} {TRIGGER_OPTIONS}"),
    "publish": (_publish, "data output lang"),
    "refit": (_refit, "data output lang whole-sentences parser"),
    "fit-taggers": (_fit_taggers, "data output lang calibrated"),
    "fit-parser": (_fit_parser, "data output lang save-as whole-sentences"),
    "fit-resolver": (_fit_resolver, f"{MODEL_OPTIONS} output save-as"),
    "index": (_index, f"{MODEL_OPTIONS} encoder output"),
    "query": (_query, "name data output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the active Spark session, or in a new one."""
    parser = argparse.ArgumentParser(prog="notevigil")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, options) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(run=job)
        for option in options.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)
    try:
        args.run(session_builder().getOrCreate(), args)
    except (FileExistsError, ValueError) as exc:
        parser.exit(2, f"notevigil: {exc}\n")
