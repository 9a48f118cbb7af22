"""Tests for physical plan and scratch directory properties that matter on a cluster."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from notevigil import Analyser, DataFolder
from notevigil.operators.joins import LookupTable
from notevigil.operators.notes import build_range_predicate, get_latest_notes
from notevigil.plans import annotation
from notevigil.plans.analyser import TAGGERS
from notevigil.queries import entities, models, reports, safety, text
from notevigil.sources.scratch import get_scratch_root


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("query", [entities.merge_chunks, reports.count_entities])
def test_mention_queries_shuffle_notes_once_without_python_udfs(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert plan.count("Exchange hashpartitioning(doc_id") == 1
    assert "ReadSchema: struct<doc_id:bigint,revision:int,text:string>" in plan
    assert "Python" not in plan


def test_report_scans_notes_once_and_runs_each_udf_once(clinic_data, plan_of):
    plan = plan_of(
        Analyser(clinic_data).report(get_latest_notes(clinic_data["notes"], "text"))
    )
    assert plan.count("FileScan parquet [doc_id") == 1
    assert plan.count("Exchange hashpartitioning(doc_id") == 2
    assert plan.count("ArrowEvalPython") == 2


@pytest.mark.parametrize("tagger", TAGGERS)
def test_token_explode_uses_whole_stage_codegen(spark, clinic_dir, plan_of, tagger):
    # Outside whole-stage codegen (marked "*" in the plan), each row would copy the sentence.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    data = DataFolder(session, clinic_dir)
    plan = plan_of(
        Analyser(data, tagger=tagger).report(get_latest_notes(data["notes"], "text"))
    )
    operators = re.split(r"\n[ :]*[+:]- ", plan)
    explode_indices = [
        i for i, line in enumerate(operators) if re.search("explode.*pieces#", line)
    ]
    assert len(explode_indices) >= 3
    assert all(operators[i][0] == operators[i - 1][0] == "*" for i in explode_indices)


def test_notes_are_tokenized_once_across_drug_models(clinic_data, plan_of):
    analyser = Analyser(clinic_data, drug_model=None)
    models_array = "array('brands', 'dosing_large')"
    notes = get_latest_notes(clinic_data["notes"], "text")
    array_df, exploded_df = (
        analyser.mentions(notes.selectExpr("*", f"{model_expr} AS drug_model"))
        for model_expr in (models_array, f"explode({models_array})")
    )
    plan = plan_of(array_df)
    assert plan.index("Generate explode([brands") < plan.index(
        "regexp_extract_all(piece"
    )
    assert sorted(array_df.collect()) == sorted(exploded_df.collect()) != []


def test_coded_pairs_avoid_cross_joins_and_row_at_a_time_udfs(
    spark, small_dir, plan_of
):
    plan = plan_of(safety.drug_event_counts(spark, small_dir))
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython|SinglePartition", plan
    )
    assert plan.count("ArrowEvalPython") == 2


@pytest.mark.parametrize(
    "query", [reports.mark_entities, reports.highlight_notes, reports.annotate_notes]
)
def test_text_and_mentions_are_combined_with_one_scan_and_one_join(
    spark, small_dir, plan_of, query
):
    df = query(spark, small_dir)
    df.collect()
    final_plan = plan_of(df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan parquet [doc_id") == 1
    assert final_plan.count("SortMergeJoin") == 1


@pytest.mark.parametrize(
    ("query", "module"),
    [(reports.export_annotations, annotation)],
)
def test_all_layers_and_models_process_text_in_single_pass(
    spark, small_dir, plan_of, monkeypatch, query, module
):
    plans, stage = [], module.stage
    monkeypatch.setattr(
        module, "stage", lambda df: plans.append(plan_of(df)) or stage(df)
    )
    monkeypatch.setattr(annotation, "save_table", lambda df, *_: df)
    full_plan = plan_of(query(spark, small_dir)) + "".join(plans)
    tokenize_re = r"regexp_extract_all\(piece"
    match_re = r"HashJoin \[phrase"
    parse_re = r"\[heads\("
    assert [
        len(re.findall(pattern, full_plan))
        for pattern in (tokenize_re, match_re, parse_re)
    ] == [1, 1, 1]
    assert "lineages(context" not in full_plan
    assert "drug_model" not in full_plan[re.search(parse_re, full_plan).start() :]


def test_single_layer_export_matches_layer_in_full_export(
    clinic_data, side_by_side, tmp_path
):
    analyser = Analyser(clinic_data).prepare(clinic_data.spark)
    notes = get_latest_notes(clinic_data["notes"], "text")

    def export_layers(layers):
        output_dir = f"{tmp_path}/{layers[0]}-{len(layers)}"
        return sorted(
            annotation.export_annotations(analyser, notes, output_dir, layers).collect()
        )

    all_rows = export_layers(annotation.ALL_LAYERS)
    for (layer,), future in side_by_side(
        export_layers, zip(annotation.ALL_LAYERS)
    ).items():
        assert future.result() == [row for row in all_rows if row.layer == layer] != []


def test_cohort_filter_is_pushed_down_to_scan(spark, clinic_dir, plan_of):
    assert re.search(
        r"PushedFilters: \[.*In\(doc_id", plan_of(text.select_notes(spark, clinic_dir))
    )


def test_range_predicate_collapses_ids_into_ranges(spark):
    ids = spark.range(-5_000, 5_000).union(spark.range(900_000, 900_002))
    assert (
        build_range_predicate(ids)
        == "`id` BETWEEN -5000 AND 4999 OR `id` BETWEEN 900000 AND 900001"
    )


def test_large_lookup_table_is_not_replicated_without_hot_keys(
    spark, nothing_broadcast, plan_of
):
    df = spark.range(100)
    lookup_df = spark.range(10).selectExpr("id", "1 AS weight")
    assert "explode" not in plan_of(LookupTable(lookup_df, "id").join(df))


def make_fake_cluster_session(conf: dict[str, str]):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    assert (
        get_scratch_root(make_fake_cluster_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_fake_cluster_session({}))
