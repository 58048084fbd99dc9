"""Test streaming jobs across file deliveries. Each delivery starts a new job instance from the checkpoint."""

from __future__ import annotations

from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from fumetrace.schemas import EXPORT_HEADERS, REGISTER_HEADERS
from fumetrace.sources import revisions
from fumetrace.streaming.inbox import InboxReports
from fumetrace.streaming.ingest import ReadingIngest
from fumetrace.streaming.instruments import InstrumentSessions, StandardFailureRates
from fumetrace.streaming.pending import PendingSamples
from tests.support import (
    make_archive,
    make_arrow_table,
    lines_to_csv,
    get_executed_plan,
    export,
    make_inbox_file,
    login,
    timestamp_at_minute,
    reading,
    register,
    collect_sorted_tuples,
)

ORDER_LOGINS = login("1-001", volume=10.0), login("1-002", is_blank=1)
BLANK = reading("1-002", 0, 1, 10)
STANDARD = reading("HIGH25", 25, nominal=25)


class StreamingJobHarness:
    """Write input files to a landing directory and run a streaming job over them."""

    def __init__(self, job_cls, archive, folder):
        self.new_job = lambda: job_cls(archive, str(folder / "job"))
        self.landing = folder / "landing"
        self.file_numbers = count()
        for table_name in job_cls.streamed:
            (self.landing / table_name).mkdir(parents=True)

    def deliver(self, **tables):
        for table_name, rows in tables.items():
            pq.write_table(
                make_arrow_table(table_name, rows),
                self.landing / table_name / f"{next(self.file_numbers)}.parquet",
            )
        job = self.new_job()
        job.start(str(self.landing)).awaitTermination()
        return job


@pytest.fixture
def watch(spark, tmp_path):
    archive = make_archive(
        spark,
        sample_logins=register(1, *ORDER_LOGINS) + register(2, *ORDER_LOGINS),
        instrument_runs=[{"run_id": run_id, "instrument_id": 7} for run_id in (1, 2)],
        compound_conversions=[],
    )
    return lambda job_cls: StreamingJobHarness(job_cls, archive, tmp_path)


@pytest.fixture
def crash_once(monkeypatch):
    """Return a function that makes a table's next revision fail after its files are written but before commit."""

    def inject_failure(table_dir_name):
        original_touch = revisions.touch

        def failing_touch(spark, file):
            if f"/{table_dir_name}/finished/" in file:
                monkeypatch.setattr(revisions, "touch", original_touch)
                raise OSError("stopped on purpose")
            original_touch(spark, file)

        monkeypatch.setattr(revisions, "touch", failing_touch)
        return pytest.raises(StreamingQueryException, match="stopped on purpose")

    return inject_failure


def test_readings_are_stored_exactly_once_across_deliveries_crashes_and_compaction(
    watch, crash_once
):
    first, second, third = export(
        1, reading("1-001", 1), reading("Rinse", 0), reading("N/A", 0)
    )
    harness = watch(ReadingIngest)
    harness.deliver(readings=[second, second]).compact()
    with crash_once("lines"):
        harness.deliver(readings=[first, second])
    stored_df = harness.deliver(readings=[first, third]).current()
    assert collect_sorted_tuples(stored_df, "row_seq", "sample_id") == [
        (1, "1-001"),
        (2, "Rinse"),
        (3, None),
    ]


def test_job_fails_when_tables_are_ahead_of_checkpoint(watch):
    harness = watch(ReadingIngest)
    ledger = harness.new_job().ledger
    ledger.append(ledger.read(), revision=5)
    with pytest.raises(StreamingQueryException, match="ahead of the checkpoint"):
        harness.deliver(readings=export(1, BLANK))


def test_register_and_readings_can_arrive_in_either_order(watch):
    early_reading, late_reading = export(1, reading("1-001", 1), reading("1-002", None))
    logins = register(1, login("1-001"), login("1-002"), login(None))
    harness = watch(PendingSamples)
    assert harness.deliver(readings=[early_reading]).current().isEmpty()
    pending_df = harness.deliver(
        sample_logins=logins, readings=[early_reading]
    ).current()
    assert collect_sorted_tuples(pending_df, "line_no", "n_readings", "pending") == [
        (1, 1, False),
        (2, 0, True),
        (3, 0, True),
    ]
    measured_df = harness.deliver(
        readings=[late_reading], sample_logins=logins
    ).current()
    assert collect_sorted_tuples(measured_df, "line_no", "n_readings", "pending") == [
        (1, 1, False),
        (2, 1, False),
        (3, 0, True),
    ]


def test_failures_are_not_double_counted_after_crash_or_redelivery(watch, crash_once):
    passing, failing = export(
        1, reading("HIGH5", 5, nominal=5), reading("HIGH50", 5, nominal=50)
    )
    harness = watch(StandardFailureRates)
    harness.deliver(readings=[passing])
    with crash_once("current"):
        harness.deliver(readings=[passing, failing])
    assert (
        collect_sorted_tuples(
            harness.deliver(readings=[failing]).current(), "n_standards", "failure_rate"
        )
        == [(2, 0.5)] * 7
    )


def test_late_reading_merges_two_sessions(watch):
    calibration_check, late_reading = export(
        1,
        reading("ICV1", 1, measured_at=timestamp_at_minute(0)),
        reading("Rinse", 0, measured_at=timestamp_at_minute(30)),
    )
    (sample,) = export(2, reading("1-001", 1, measured_at=timestamp_at_minute(60)))
    harness = watch(InstrumentSessions)

    def deliver_and_collect_sessions(*readings):
        return collect_sorted_tuples(
            harness.deliver(readings=readings).current(),
            "session_start",
            "session_end",
            "n_readings",
            "unchecked",
        )

    assert deliver_and_collect_sessions(calibration_check, sample) == [
        (timestamp_at_minute(0), timestamp_at_minute(0), 1, False),
        (timestamp_at_minute(60), timestamp_at_minute(60), 1, True),
    ]
    assert deliver_and_collect_sessions(late_reading, sample) == [
        (timestamp_at_minute(0), timestamp_at_minute(60), 3, False)
    ]


def test_readings_far_apart_in_time_rewrite_only_affected_sessions(watch):
    minutes = [*range(0, 20 * 480, 480), 10, 19 * 480 - 30]
    *history, late_reading, recent_reading = export(
        1,
        *(
            reading("Rinse", 0, measured_at=timestamp_at_minute(minute))
            for minute in minutes
        ),
    )
    harness = watch(InstrumentSessions)
    harness.deliver(readings=history)
    job = harness.deliver(readings=[late_reading, recent_reading])
    assert collect_sorted_tuples(
        job.table.written_in(1), "session_start", "n_readings"
    ) == [(timestamp_at_minute(0), 2), (timestamp_at_minute(minutes[-1]), 2)]
    assert job.current().count() == 20


def test_results_reflect_latest_files_of_each_run(watch):
    export_csv = lines_to_csv(
        EXPORT_HEADERS, [reading("1-001", 5), reading("1-002", 0)]
    )
    deliveries = [
        [make_inbox_file(2, 1, "export", export_csv)],
        [
            make_inbox_file(
                3, 1, "register", lines_to_csv(REGISTER_HEADERS, ORDER_LOGINS)
            ),
            make_inbox_file(1, 1, "export", "an older one"),
        ],
        [make_inbox_file(4, 1, "export", "")],
    ]
    harness = watch(InboxReports)
    columns = "export_file_id", "ready", "n_results"
    snapshots = [
        collect_sorted_tuples(harness.deliver(inbox_files=files).current(), *columns)
        for files in deliveries
    ]
    assert snapshots == [[(2, False, 0)], [(2, True, 2)], [(4, False, 0)]]
    assert collect_sorted_tuples(
        harness.new_job().quarantine(), "file_id", "reason"
    ) == [(1, "bad_header"), (4, "empty")]


def test_new_readings_are_deduplicated_and_written_with_one_shuffle(watch, monkeypatch):
    shuffle_flags = []
    original_write = revisions.write_by_run

    def record_write(df, path, rebalance, then_by):
        shuffle_flags.append((rebalance, "hashpartitioning" in get_executed_plan(df)))
        original_write(df, path, rebalance, then_by)

    monkeypatch.setattr(revisions, "write_by_run", record_write)
    first, second = export(1, BLANK, STANDARD)
    harness = watch(ReadingIngest)
    harness.deliver(readings=[first])
    assert harness.deliver(readings=[first, second, second]).current().count() == 2
    assert shuffle_flags == [(False, False)] * 2
