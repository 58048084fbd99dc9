"""Tests for the backfill, amendment and audit trail batch jobs."""

from __future__ import annotations

import pytest

from fumetrace import Calculation, RunRanges, schemas
from fumetrace.jobs.amendments import AmendedRegister, AmendedReport
from fumetrace.jobs.audit_trail import register_as_of, write_versions
from fumetrace.jobs.backfill import Backfill
from tests.support import (
    make_archive,
    assert_same_rows,
    export,
    make_table_df,
    login,
    timestamp_at_minute,
    reading,
    register,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def archive(spark):
    readings = reading("1-001", 5, 1, 10), reading("1-002", 0.5, 1, 10)
    logins = login("1-001"), login("1-002", is_blank=1)
    return make_archive(
        spark,
        readings=[line for run in (1, 2, 3, 4, 6) for line in export(run, *readings)]
        * 2,
        sample_logins=[line for run in (1, 2, 3, 5) for line in register(run, *logins)]
        + register(6, login("9-009")),
        compound_conversions=[],
    )


def build_full_report(archive):
    return Calculation(archive).report.select(*schemas.REPORT.names)


def amendment(amendment_id, minute, change_type, line_no=1, run_id=1, **fields):
    amended_at = None if minute is None else timestamp_at_minute(minute)
    metadata = {
        "amendment_id": amendment_id,
        "amended_at": amended_at,
        "change_type": change_type,
    }
    return metadata | {"run_id": run_id, "line_no": line_no} | fields


def stop(*arguments, **options):
    raise KeyboardInterrupt


def test_backfill_interrupted_before_manifest_write_resumes_without_duplicates(
    archive, tmp_path, monkeypatch
):
    job = Backfill(archive, str(tmp_path))
    assert collect_sorted_tuples(job.run(portions=3, stop_after=1), "run_id") == [
        (1,),
        (2,),
    ]
    monkeypatch.setattr(job.manifest, "append", stop)
    with pytest.raises(KeyboardInterrupt):
        job.run(portions=3)

    restarted_job = Backfill(archive, str(tmp_path))
    assert collect_sorted_tuples(
        restarted_job.run(portions=2),
        "run_id",
        "n_readings",
        "n_report_rows",
        "run_status",
    ) == [
        (1, 2, 2, "reported"),
        (2, 2, 2, "reported"),
        (3, 2, 2, "reported"),
        (4, 2, 0, "no_register"),
        (5, 0, 0, "no_export"),
        (6, 2, 0, "no_rows"),
    ]
    assert collect_sorted_tuples(restarted_job.report.written_in(2), "run_id") == [
        (3,),
        (3,),
    ]
    assert_same_rows(restarted_job.report.read(), build_full_report(archive))
    restarted_job.run(portions=2)
    assert restarted_job.report.revisions() == [0, 1, 2]


def test_amendment_merge_is_independent_of_arrival_order(spark, tmp_path):
    newer_batch = [
        amendment(1, 5, "delete", 1),
        amendment(3, 5, "upsert", 2, sample_number="highest id"),
        amendment(4, 1, "upsert", 9, sample_number="added"),
        amendment(5, 1, "delete", 8),
    ]
    older_batch = [
        amendment(6, 1, "upsert", 1, sample_number="before the delete"),
        amendment(2, 5, "upsert", 2, sample_number="same time"),
        amendment(7, None, "delete", 3),
        amendment(8, 9, "DELETE", 3),
    ]
    archive = make_archive(
        spark, sample_logins=register(1, login("a"), login("b"), login("c")) * 2
    )
    for name, batches in {
        "late": [newer_batch, older_batch, older_batch],
        "early": [older_batch, newer_batch * 2],
    }.items():
        amended_register = AmendedRegister(archive, str(tmp_path / name))
        for batch in batches:
            amended_register.merge(make_table_df(spark, "login_amendments", batch))
        assert collect_sorted_tuples(
            amended_register.read(), "line_no", "sample_number", "amendment_id"
        ) == [
            (2, "highest id", 3),
            (3, "c", None),
            (9, "added", 4),
        ]
        quarantined_rows = collect_sorted_tuples(
            amended_register.quarantine.read(), "amendment_id", "reason"
        )
        assert quarantined_rows == [(7, "no_time"), (8, "unknown_change_type")]


def test_reissue_recovers_from_interruption_and_is_idempotent(spark, archive, tmp_path):
    delete_blank_df = make_table_df(
        spark, "login_amendments", [amendment(1, 1, "delete", line_no=2, run_id=2)]
    )
    job = AmendedReport(archive, str(tmp_path))
    # Simulate an interruption after the register is updated but before the report is.
    job.register.merge(delete_blank_df)

    assert collect_sorted_tuples(
        job.reissue(delete_blank_df),
        "run_id",
        "line_no",
        "change_kind",
        "old_result",
        "new_result",
    ) == [
        (2, 1, "changed", 0.45, None),
        (2, 2, "removed", 0.005, None),
    ]
    assert collect_sorted_tuples(
        job.report.written_in(job.report.revisions()[-1]), "run_id"
    ) == [(2,)]
    assert job.reissue(delete_blank_df).isEmpty()
    assert job.changes_in(job.report.revisions()[1]).count() == 2
    assert_same_rows(
        job.report.read(),
        build_full_report(archive.replacing(sample_logins=job.register.read())),
    )


def test_reissue_includes_newly_archived_runs(spark, archive, tmp_path):
    delete_amendment = amendment(1, 1, "delete", line_no=1, run_id=1)
    AmendedReport(archive.only(RunRanges.of(1)), str(tmp_path)).reissue(
        make_table_df(spark, "login_amendments", [delete_amendment])
    )

    volume_amendment = amendment(
        2, 2, "upsert", line_no=1, run_id=2, **login("1-001", volume=50.0)
    )
    job = AmendedReport(archive, str(tmp_path))
    changes_df = job.reissue(
        make_table_df(spark, "login_amendments", [volume_amendment])
    )
    assert collect_sorted_tuples(
        changes_df, "run_id", "line_no", "old_result", "new_result"
    ) == [(2, 1, 0.45, 0.9)]
    expected = [(1, 2, 0.005), (2, 1, 0.9), (2, 2, 0.005), (3, 1, 0.45), (3, 2, 0.005)]
    assert (
        collect_sorted_tuples(job.report.read(), "run_id", "line_no", "result")
        == expected
    )


def test_audit_trail_skips_noop_amendments_and_supports_point_in_time_reads(
    spark, tmp_path
):
    original_login = login("a", volume=float("nan"))
    updated_login = login("b", volume=float("nan"), order_id=None)
    amendments = [
        amendment(9, 1, "upsert", **original_login),
        amendment(2, 2, "upsert", **updated_login),
        amendment(3, 2, "delete"),
        amendment(4, 3, "delete"),
        amendment(1, 4, "upsert", **updated_login),
        amendment(5, None, "delete"),
        amendment(6, 1, "delete", line_no=3),
        amendment(7, 3, "upsert", line_no=3),
    ]
    archive = make_archive(
        spark,
        sample_logins=register(1, original_login, login("c")) * 2,
        login_amendments=amendments * 2,
    )
    versions_df = write_versions(archive, str(tmp_path))
    assert collect_sorted_tuples(
        versions_df, *versions_df.columns[1:8], "sample_number"
    ) == [
        (1, 1, "original", None, None, timestamp_at_minute(2), None, "a"),
        (
            1,
            2,
            "changed",
            2,
            timestamp_at_minute(2),
            timestamp_at_minute(2),
            "order_id,sample_number",
            "b",
        ),
        (
            1,
            3,
            "deleted",
            3,
            timestamp_at_minute(2),
            timestamp_at_minute(4),
            None,
            None,
        ),
        (1, 4, "added", 1, timestamp_at_minute(4), None, None, "b"),
        (2, 1, "original", None, None, None, None, "c"),
        (3, 1, "added", 7, timestamp_at_minute(3), None, None, None),
    ]
    snapshots = [
        collect_sorted_tuples(
            register_as_of(spark, str(tmp_path), timestamp_at_minute(minute)),
            "line_no",
            "sample_number",
        )
        for minute in (1, 2, 4)
    ]
    assert snapshots == [
        [(1, "a"), (2, "c")],
        [(2, "c")],
        [(1, "b"), (2, "c"), (3, None)],
    ]
