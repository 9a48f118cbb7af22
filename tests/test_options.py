"""Tests that each analysis option affects the output, via the Python API and the CLI.

All notes, drugs and models are synthetic.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from notevigil import Analyser, DataFolder
from notevigil.cli import JOBS, main
from notevigil.operators.encoding import EncoderMismatchError
from notevigil.operators.notes import get_latest_notes
from notevigil.plans.reviews import ReviewDesk
from notevigil.plans.transformer import EntityReporter
from notevigil.plans.upkeep import CodedMentions
from notevigil.sources.model_store import UnknownModelError
from notevigil.sources.schemas import MODEL_SCHEMAS, SCHEMAS
from tests import clinic
from tests.clinic import make_note, make_request


@pytest.fixture(scope="module")
def two_taggers(spark, tmp_path_factory):
    custom_weights = [
        ("own", "bias", "O", 0.5),
        ("own", "word=melbin", "B-Drug_Ingredient", 1.0),
    ]
    custom_weights += [
        ("own", "word=zorvex", "B-Drug_BrandName", 1.0),
        ("blank", "bias", "O", 0.0),
    ]
    data_dir = clinic.write_folder(
        tmp_path_factory.mktemp("taggers"),
        notes=[make_note(1, "Zorvex caused rash with melbin.")],
        tagger_weights=clinic.ROWS["tagger_weights"] + custom_weights,
    )
    return DataFolder(spark, data_dir)


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"relation_names": ["yes", "no"]}, [("Zorvex", "yes"), ("melbin", "yes")]),
        ({"label_pairs": ["ade-drug_brandname"]}, [("melbin", "is_related")]),
        ({"label_pairs": ["ade-drug_brandname"], "case_sensitive": True}, []),
        ({"max_distance": 1}, []),
    ],
)
def test_relation_options(two_taggers, options, expected):
    pairs = Analyser(two_taggers, **options).relations(
        get_latest_notes(two_taggers["notes"], "text")
    )
    assert sorted(pairs.select("drug.chunk", "relation").collect()) == expected


@pytest.mark.parametrize(
    ("options", "drugs"),
    [
        ({"drug_model": "own"}, {"Zorvex", "melbin"}),
        ({"drug_model": "own", "label_profile": "brands"}, {"melbin"}),
        ({"drug_model": "blank"}, set()),
    ],
)
def test_weighted_tagger_uses_configured_drug_model_and_label_profile(
    two_taggers, options, drugs
):
    analyser = Analyser(two_taggers, tagger="weighted", **options)
    mentions = analyser.mentions(
        get_latest_notes(two_taggers["notes"], "text")
    ).collect()
    assert {row.chunk for row in mentions} == {"rash", *drugs}


@pytest.mark.parametrize(
    "options",
    [
        {"drug_model": "dosing_large"},
        {"label_profile": "none"},
        {"label_profile": "brands"},
    ],
)
def test_rejects_unknown_tagger_or_profile_without_matching_labels(
    two_taggers, options
):
    with pytest.raises(UnknownModelError, match="choose from"):
        Analyser(two_taggers, tagger="weighted", **options).prepare(
            two_taggers.spark, "entity_finder"
        )


def test_review_requests_can_select_weighted_tagger_model(spark, two_taggers):
    requests = [
        make_request(1, 1),
        make_request(2, 1, "own"),
        make_request(3, 1, "pos"),
    ]
    handler = ReviewDesk(two_taggers["notes"], two_taggers, tagger="weighted")
    answers = handler.answer(
        spark.createDataFrame(requests, SCHEMAS["review_requests"])
    )
    assert dict(answers.select("model", "n_drug").collect()) == {
        "drug": 1,
        "own": 2,
        "pos": None,
    }


@pytest.fixture
def by_length():
    def encode(texts):
        return np.array([[len(text)] for text in texts])

    return encode


def test_saved_pipeline_is_self_contained_and_preserves_encoder(
    spark, tmp_path, by_length
):
    data = DataFolder(spark, clinic.write_folder(tmp_path / "data"))
    reporter = EntityReporter(
        data, encoder=by_length, drug_model="brands", layout="pairs"
    )
    PipelineModel([reporter]).save(f"{tmp_path}/saved")
    clinic.write_folder(tmp_path / "data", **dict.fromkeys(MODEL_SCHEMAS, []))
    report_df = (
        PipelineModel.load(f"{tmp_path}/saved")
        .transform(data["notes"])
        .filter("doc_id = 2")
    )
    assert sorted(report_df.select("chunks", "code", "pairs").collect()) == [
        ("Melbin", "D1", [(3, "zorvex flush", "not_related")]),
        ("zorvex flush", "E3", [(30, "Melbin", "not_related")]),
    ]


def test_apply_release_with_custom_encoder_matches_full_recompute(
    spark, clinic_data, tmp_path, by_length
):
    def build_coded_mentions(terminology):
        models = {name: clinic_data[name] for name in MODEL_SCHEMAS} | {
            "terminology": terminology
        }
        notes = get_latest_notes(clinic_data["notes"], "text")
        return Analyser(models, encoder=by_length).coded_mentions(notes)

    terms = clinic_data["terminology"]
    columns = ["chunk", "code", "distance"]
    store = CodedMentions(spark, str(tmp_path), by_length)
    store.create(build_coded_mentions(terms.filter("code != 'E3'")))
    with pytest.raises(EncoderMismatchError):
        CodedMentions(spark, str(tmp_path)).apply_release(terms)
    store.apply_release(terms.filter("code = 'E3'"))
    actual, expected = (
        df.select(columns).collect()
        for df in (store.read(), build_coded_mentions(terms))
    )
    assert sorted(actual) == sorted(expected)


ANALYSE_ARGS = "--notes {data}/notes.parquet --models {data} --output {out}"

# Each case is (commands to run in order, output table, expected row count).
COMMANDS = [
    ([f"annotate {ANALYSE_ARGS} --layers sentence ade_ner_chunk"], "annotations", 5),
    (
        [f"report {ANALYSE_ARGS}", "page --report {out} --output {out} --page-size 2"],
        "pages",
        3,
    ),
    (
        [
            "index --models {data} --output {out} --encoder subwords",
            "save-pipeline --models {data} --pipeline {out}/saved --code-index {out}"
            " --tagger weighted --encoder notevigil.functions.encoders:encode_subwords",
            "run-pipeline --pipeline {out}/saved --notes {data}/notes.parquet --output {out}",
        ],
        "report",
        3,
    ),
    ([f"confidence {ANALYSE_ARGS}"], "chunks", 1),
    (["ingest --notes {data}/notes.parquet --output {out}"], "notes", 4),
    (
        [f"update {ANALYSE_ARGS} --load {load} --compact" for load in (0, 1)],
        "report",
        5,
    ),
    (
        [f"answer {ANALYSE_ARGS} --requests {{data}}/review_requests.parquet"],
        "answers",
        7,
    ),
    (
        [
            "stream-notes --job daily-counts --notes {data}/notes.* --models {data} --output {out}"
        ],
        "counts",
        1,
    ),
    (
        [f"stream-requests {ANALYSE_ARGS} --requests {{data}}/review_requests.*"],
        "rejected",
        4,
    ),
    (["publish --data {data} --output {out}"], "lexicon", 9),
    (["refit --data {corpus} --output {out}"], "pos_ranks", 10),
    (
        [
            "fit-taggers --data {corpus} --output {out}/store",
            "fit-parser --data {corpus} --output {out}/store --save-as words",
            "fit-resolver --models {data} --output {out}/store --save-as meaning",
            f"report {ANALYSE_ARGS} --fitted {{out}}/store"
            " --tagger sequence --parser words --resolver meaning",
            "parse --notes {data}/notes.parquet --models {out}/store --parser words --output {out}",
        ],
        "trees",
        15,
    ),
    (
        ["query --name split_sentences --data {data} --output {out}"],
        "split_sentences",
        2,
    ),
]


@pytest.fixture(scope="module")
def rows_saved(spark, side_by_side, clinic_dir, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("jobs")

    def run_case(case):
        commands, table, _ = COMMANDS[case]
        for command in commands:
            main(
                command.format(
                    data=clinic_dir, corpus=small_dir, out=f"{output_dir}/{case}"
                ).split()
            )
        return spark.read.parquet(f"{output_dir}/{case}/{table}").count()

    return side_by_side(run_case, reversed(range(len(COMMANDS))))


@pytest.mark.parametrize(
    "case",
    range(len(COMMANDS)),
    ids=[commands[-1].split()[0] for commands, _, _ in COMMANDS],
)
def test_cli_jobs_write_expected_row_counts(rows_saved, case):
    assert rows_saved[case].result() == COMMANDS[case][-1]


def test_cli_cases_cover_all_jobs():
    assert {command.split()[0] for case in COMMANDS for command in case[0]} == set(JOBS)


def test_cli_rejects_encoder_mismatch_and_invalid_pagination(
    spark, clinic_dir, tmp_path, capsys
):
    main(f"index --models {clinic_dir} --output {tmp_path} --encoder subwords".split())
    (tmp_path / "report").mkdir()
    expected_errors = {
        f"report {ANALYSE_ARGS} --code-index {{out}}": "made by the encoder",
        "page --report {out} --output {out} --sort-by colour": "unknown sort columns",
        "page --report {out} --output {out} --page-size 0": "at least 1",
    }
    for command, message in expected_errors.items():
        with pytest.raises(SystemExit):
            main(command.format(data=clinic_dir, out=tmp_path).split())
        assert message in capsys.readouterr().err
