"""Test the research data release, uncertainty budget and clock audit against reference calculations."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from itertools import product
from statistics import stdev

import duckdb
import pyarrow as pa
import pytest
from pytest import approx

from fumetrace import Archive
from fumetrace.audits.clocks import audit_clocks
from fumetrace.jobs.data_release import RELEASE_SCHEMA, release_results
from fumetrace.plans import sql
from fumetrace.plans.summaries import result_uncertainty_budget
from tests.support import (
    START,
    make_arrow_table,
    assert_same_rows,
    export,
    make_table_df,
    collect_by_key,
    login,
    reading,
    register,
    collect_sorted_tuples,
    write_archive,
)


def test_results_are_released_at_finest_period_meeting_min_orders(spark, tmp_path):
    # One (month, order_id) pair per sample. Order 1 has two samples in January and one in February.
    samples = [
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 1),
        (2, 4),
        (3, 5),
        (4, 6),
        (7, 7),
        (12, 8),
        (13, 9),
        (13, 9),
    ]
    readings, logins = [], []
    for run_id, (month, order_id) in enumerate(samples):
        measured_at = datetime(2025 + month // 13, (month - 1) % 12 + 1, 28)
        readings += export(
            run_id,
            reading(f"{run_id}-001", 10.04 * (run_id + 1), measured_at=measured_at),
            reading("0-blank", 0),
        )
        logins += register(
            run_id,
            login(f"{run_id}-001", order_id),
            login("0-blank", order_id, is_blank=1),
        )
    archive = Archive(
        spark, write_archive(tmp_path / "in", readings=readings, sample_logins=logins)
    )

    released = collect_by_key(
        release_results(archive, str(tmp_path), min_orders=3), "result_text"
    )
    periods = ["2025-01"] * 4 + ["2025-Q1"] * 3 + ["2025"] * 3
    assert {text: (row.period, row.n_orders) for text, row in released.items()} == {
        f"{i / 10}": (period, 3) for i, period in enumerate(periods, 1)
    }
    assert released["0.1"].order_no == released["0.2"].order_no
    assert {(row.period, row.order_no) for row in released.values()} == set(
        product(periods, [1, 2, 3])
    )
    assert spark.read.parquet(f"{tmp_path}/release").columns == RELEASE_SCHEMA.names
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/withheld"), "analyte", "n_withheld"
    ) == [("Fe", 2)]


def test_uncertainty_budget_matches_hand_calculation(spark, tmp_path):
    def with_measurement_day(day: int, *lines: dict) -> list[dict]:
        return [line | {"measured_at": START + timedelta(days=day)} for line in lines]

    def make_spikes(*masses: float) -> list[dict]:
        return [reading("QC1-PVC", mass, nominal=100) for mass in masses]

    blank_masses = [0, 0.1, 0.2, 0.3, 0.1, 0.2, 0]
    samples = [reading("1-001", 9), reading("1-002", 0.5), reading("1-003", 0.6)]
    # As of day 250, the latest available value is from day 1: day 200 has no history, and day 251 is in the future.
    history = with_measurement_day(
        0, *(reading("QCB-PVC", mass) for mass in blank_masses), *make_spikes(96, 102)
    ) + with_measurement_day(1, *make_spikes(108))
    history += with_measurement_day(200, *make_spikes(91, 109)) + with_measurement_day(
        251, *make_spikes(100)
    )
    archive_dir = write_archive(
        tmp_path,
        readings=export(1, *history)
        + export(2, *with_measurement_day(250, *samples, reading("1-001", 7)))
        + export(3, *samples),
        sample_logins=[
            line
            for run_id in (2, 3)
            for line in register(
                run_id, login("1-001"), login("1-002", is_blank=1), login("1-003")
            )
        ],
        instrument_runs=[{"run_id": run_id, "instrument_id": 5} for run_id in (1, 2)],
    )
    components = [
        stdev([9, 7]) / 8 * 9 / 8.5,
        stdev(blank_masses) / 8.5,
        stdev([0.96, 1.02]) / 0.99,
    ]
    budgets_by_run = collect_by_key(
        result_uncertainty_budget(spark, archive_dir), "run_id"
    )
    assert {
        run_id: (row.instrument_id, *row[-5:]) for run_id, row in budgets_by_run.items()
    } == {
        2: approx((5, *components, 3, 2 * 0.085 * math.hypot(*components))),
        3: approx((None, None, components[1], None, 1, 2 * 0.085 * components[1])),
    }


@pytest.mark.parametrize("n_runs", [0, 60])
def test_overlaps_on_busy_instrument_match_pairwise_comparison(
    spark, configure, n_runs
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng, readings = random.Random(3), []
    for run_id in range(n_runs):
        # Daylight saving time starts on this night in the session time zone.
        measured_at = datetime(2025, 3, 9) + timedelta(minutes=10 * rng.randrange(12))
        for row_seq in range(rng.randint(1, 25)):
            measured_at += timedelta(
                minutes=rng.choice([0, 10, 10, 30, 30.001, 40, -10, -60])
            )
            readings += export(
                run_id, {"row_seq": 3 * row_seq, "measured_at": measured_at}
            ) * rng.randint(1, 2)
    instrument_runs = [
        {"run_id": run_id, "instrument_id": rng.choice([*[1] * 8, 2, None])}
        for run_id in range(1, n_runs)
    ]
    with duckdb.connect() as conn:
        conn.register("readings", make_arrow_table("readings", readings))
        conn.register(
            "instrument_runs", make_arrow_table("instrument_runs", instrument_runs)
        )
        expected = pa.table(conn.sql(sql.build_statement("instrument_clock_audit")))
    audit_df = audit_clocks(
        make_table_df(spark, "readings", readings),
        make_table_df(spark, "instrument_runs", instrument_runs),
    )
    assert_same_rows(audit_df, expected)
    assert max(expected["n_overlapping_runs"].to_pylist(), default=0) >= n_runs / 4
