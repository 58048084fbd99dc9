"""Test that inactive runs move to the cold archive in full, no matter where the job is interrupted."""

from __future__ import annotations

from collections import Counter

import pytest

from fumetrace import Archive
from fumetrace.functions.formulas import with_columns
from fumetrace.jobs.retirement import (
    ACTIVITY_TIME_EXPRS,
    Retirement,
    VerificationError,
    init_live_archive,
)
from tests.support import (
    make_archive,
    export,
    make_table_df,
    login,
    timestamp_at_minute,
    reading,
    register,
    collect_sorted_tuples,
)

CUTOFF = timestamp_at_minute(100)
# Run 2 is loaded exactly at the cutoff and shares an order with run 3. Runs 4 and 5 share an order and are both inactive.
TABLES = {
    "readings": [
        line
        for run_id in (1, 1, 3, 4, 5, 7, 8)
        for line in export(run_id, reading("1-001", run_id))
    ]
    + export(2, reading("1-001", 2, loaded_at=CUTOFF)),
    "sample_logins": [
        register(run_id, login("1-001", order_id))[0]
        for run_id, order_id in enumerate([1, 2, 2, 4, 4, 6], 1)
    ],
    "login_amendments": [
        {
            "amendment_id": 1,
            "run_id": 1,
            "line_no": 1,
            "amended_at": timestamp_at_minute(50),
        },
        {
            "amendment_id": 2,
            "run_id": 7,
            "line_no": 1,
            "amended_at": timestamp_at_minute(500),
            "change_type": "unknown",
        },
    ],
}


@pytest.fixture
def job(spark, tmp_path) -> Retirement:
    init_live_archive(make_archive(spark, **TABLES), f"{tmp_path}/live")
    return Retirement(spark, f"{tmp_path}/live", f"{tmp_path}/cold")


def test_no_rows_are_lost_or_duplicated_across_interruptions_and_late_arrivals(
    spark, job, tmp_path
):
    # Interrupt the job between copies, between deletes, and before the move is marked complete.
    for stop_after in (2, 4, 6, None):
        job.run(CUTOFF, portions=2, stop_after=stop_after)
    assert collect_sorted_tuples(
        job.outcome(),
        "run_id",
        "last_activity",
        "decision",
        "n_live_rows",
        "n_cold_rows",
    ) == [
        (1, timestamp_at_minute(50), "retired", 0, 4),
        (2, CUTOFF, "active", 2, 0),
        (3, timestamp_at_minute(1), "linked", 2, 0),
        (4, timestamp_at_minute(1), "retired", 0, 2),
        (5, timestamp_at_minute(1), "retired", 0, 2),
        (6, None, "undated", 1, 0),
        (7, timestamp_at_minute(500), "active", 2, 0),
        (8, timestamp_at_minute(1), "retired", 0, 1),
    ]

    late_readings = export(1, reading("1-002", 9, row_seq=2))
    job.live["readings"].add(make_table_df(spark, "readings", late_readings))
    job.run(CUTOFF)
    live, cold = (Archive(spark, f"{tmp_path}/{tier}") for tier in ("live", "cold"))
    assert collect_sorted_tuples(live["readings"], "run_id") == [(2,), (3,), (7,)]
    for table_name in ACTIVITY_TIME_EXPRS:
        expected_df = make_table_df(
            spark,
            table_name,
            TABLES[table_name] + late_readings * (table_name == "readings"),
        )
        assert Counter(live[table_name].union(cold[table_name]).collect()) == Counter(
            expected_df.collect()
        )


def test_corrupt_copy_is_rejected_and_rows_arriving_before_retry_stay_live(
    spark, job, monkeypatch
):
    cold_readings = job.cold["readings"]
    original_add = job.cold["readings"].add

    def add_with_swapped_columns(df, *args, **kwargs):
        original_add(
            with_columns(df, conc_calib="diluted_to_vol", diluted_to_vol="conc_calib"),
            *args,
            **kwargs,
        )

    with monkeypatch.context() as patch, pytest.raises(
        VerificationError, match="readings"
    ):
        patch.setattr(cold_readings, "add", add_with_swapped_columns)
        job.run(CUTOFF)
    assert [table.read().count() for table in (*job.live.values(), cold_readings)] == [
        *map(len, TABLES.values()),
        0,
    ]

    job.live["readings"].add(
        make_table_df(
            spark,
            "readings",
            export(8, reading("1-002", 9, row_seq=2, loaded_at=CUTOFF)),
        )
    )
    job.run(CUTOFF)
    assert collect_sorted_tuples(
        job.outcome().filter("run_id = 8"), "decision", "n_live_rows", "n_cold_rows"
    ) == [("active", 1, 1)]


def test_raises_when_live_archive_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Retirement(spark, f"{tmp_path}/live", f"{tmp_path}/cold").run(CUTOFF)
