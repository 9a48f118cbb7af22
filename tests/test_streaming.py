"""Streaming job tests covering incremental input, restarts and batch replay.

Notes, drugs and patients are synthetic.
"""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from notevigil import Analyser
from notevigil.plans.reviews import ReviewDesk
from notevigil.sources.keyed_table import ROWS_PER_GROUP, KeyedTable
from notevigil.sources.ledger import Ledger
from notevigil.streaming.job import read_parquet_stream
from notevigil.streaming.reports import ReportStream, ReviewStream
from tests import clinic
from tests.clinic import make_note, make_request

ADVERSE_EVENT_TEXT = "Zorvex caused rash."


@pytest.fixture(scope="module")
def analyser(clinic_data):
    return Analyser(clinic_data)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Add an input file and restart the job, optionally simulating a crash on that batch first."""
    input_dir = tmp_path / "inbox"

    def run_job(job, rows, table="notes", crash_first=False):
        clinic.write_table(
            table, rows, input_dir / f"{len(list(input_dir.glob('*')))}.parquet"
        )
        stream_df = read_parquet_stream(spark, str(input_dir), table)
        original_update = job.update

        def update_and_crash(batch_df, batch_id):
            original_update(batch_df, batch_id)
            raise OSError("lost before the progress was saved")

        if crash_first:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="lost before"
            ):
                patch.setattr(job, "update", update_and_crash)
                job.catch_up(stream_df)
        return sorted(job.catch_up(stream_df).collect())

    return run_job


def test_each_revision_is_reported_exactly_once(spark, analyser, tmp_path, deliver):
    job = ReportStream(spark, analyser, str(tmp_path))
    deliver(
        job,
        [
            make_note(1, "rash", revision=2),
            make_note(1, "rash", revision=2),
            make_note(2, None),
        ],
    )
    rows = deliver(
        job,
        [make_note(1, "rash", revision=2), make_note(1, "melbin")],
        crash_first=True,
    )
    assert [row[:3] for row in rows] == [(1, 1, "melbin"), (1, 2, "rash")]


def test_ledger_writes_are_idempotent_and_compacted(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), "id bigint", "id")
    for batch_id in (0, 1, 1, 2, 5, 6, 7, 8, 9, 9, 10):
        ledger.write(spark.range(batch_id, batch_id + 1), batch_id)
    for before_batch_id, n_dirs, expected_ids in [
        (9, 3, [0, 1, 2, 5, 6, 7, 8]),
        (None, 2, [0, 1, 2, *range(5, 11)]),
    ]:
        history_df = ledger.history(before_batch_id)
        assert sorted(history_df.collect()) == list(zip(expected_ids, expected_ids))
        assert (
            len({file.rpartition("/")[0] for file in history_df.inputFiles()}) == n_dirs
        )


def test_each_request_is_answered_or_rejected_exactly_once(
    spark, clinic_data, tmp_path, deliver
):
    job = ReviewStream(
        spark, ReviewDesk(clinic_data["notes"], clinic_data), str(tmp_path)
    )
    deliver(job, [make_request(1, 1, "brands"), make_request(2, 99)], "review_requests")
    second_batch = [
        make_request(1, 1, "brands"),
        make_request(2, 99),
        make_request(3, 2),
        make_request(4, 1, ""),
    ]
    rows = deliver(job, second_batch, "review_requests")
    assert [(row.request_id, row.model, row.chunks) for row in rows] == [
        (1, "brands", "dry  mouth"),
        (1, "brands", "rash"),
        (3, "dosing_large", "Melbin"),
        (3, "dosing_large", "zorvex flush"),
    ]
    rejected = job.rejected().select("request_id", "status").collect()
    assert sorted(rejected) == [(2, "unknown_note"), (4, "unknown_model")]


def multiplicative_hash(value: int) -> int:
    return value * 0x9E3779B97F4A7C15 % 2**63


@pytest.mark.parametrize("n_rows", [20_000, 200_000])
def test_sparse_key_lookup_scans_bounded_rows_regardless_of_table_size(
    spark, tmp_path, n_rows
):
    table = KeyedTable(spark.range(n_rows), "id", f"{tmp_path}/table")
    result_df = table.around(spark.range(0, n_rows, n_rows // 20))
    assert {row.id for row in result_df.collect()} >= set(
        range(0, n_rows, n_rows // 20)
    )
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        20 <= scan.metrics().apply("numOutputRows").value() <= 20 * 2 * ROWS_PER_GROUP
    )
    assert table.around(spark.range(0)).isEmpty()
