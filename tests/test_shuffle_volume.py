"""Test what the jobs shuffle, sort and write when automatic broadcast joins are disabled."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from fumetrace import Archive, Calculation, schemas
from fumetrace.analytics.uncertainty import compute_uncertainty_budget
from fumetrace.audits.release import compare_verdicts
from fumetrace.distributed import runs
from fumetrace.jobs.amendments import changed_results
from fumetrace.jobs.backfill import Backfill
from fumetrace.jobs.data_release import release_results
from fumetrace.jobs.lineage import Lineage
from fumetrace.plans import auditing
from fumetrace.rules import USUAL
from fumetrace.sources.revisions import KeyedTable
from fumetrace.streaming import instruments, pending
from tests.odd_archive import generate_edge_case_tables
from tests.support import (
    make_archive,
    get_executed_plan,
    export,
    register,
    collect_sorted_tuples,
    write_archive,
)
from tests.test_streaming import BLANK, ORDER_LOGINS, StreamingJobHarness


@pytest.fixture(autouse=True)
def large_archive(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.mark.parametrize("longest", [1, 2])
def test_run_set_is_broadcast_only_within_size_limit(spark, monkeypatch, longest):
    monkeypatch.setattr(runs, "_MAX_BROADCAST_RUNS", longest)
    df = spark.range(8).selectExpr("id % 4 AS run_id")
    run_set = runs.RunSet(df.filter("run_id < 2"))
    assert collect_sorted_tuples(run_set.within(df), "run_id") == [
        (0,),
        (0,),
        (1,),
        (1,),
    ]
    assert collect_sorted_tuples(run_set.outside(df), "run_id") == [
        (2,),
        (2,),
        (3,),
        (3,),
    ]
    assert ("Broadcast" in get_executed_plan(run_set.within(df))) == (longest == 2)


@pytest.fixture
def written(spark, monkeypatch):
    """Record the columns and executed plan of every DataFrame that is written."""
    dataframe_cls = type(spark.range(0))
    recorded_writes = []
    original_write = dataframe_cls.write.fget

    def record_write(df):
        recorded_writes.append((df.columns, get_executed_plan(df)))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(record_write))
    return recorded_writes


def find_plans_with_columns(recorded_writes, *columns):
    return [
        plan
        for written_columns, plan in recorded_writes
        if set(columns) <= set(written_columns)
    ]


def test_replaced_runs_are_compared_in_bounded_partitions(spark, tmp_path):
    schema = schemas.select_fields(
        schemas.REPORT, *schemas.REPORT_KEY, "result", "units", "not_detected"
    )

    def make_report_df(*results):
        rows = [
            (run_id, line_no, "Zz", False, None, result, "mg", False)
            for run_id, line_no, result in results
        ]
        return spark.createDataFrame(rows, schema)

    table = KeyedTable(spark, str(tmp_path), schema, ["run_id"])
    table.replace(make_report_df((1, 1, 1.0), (1, 2, 1.0), (1, 3, 1.0), (2, 1, 1.0)))
    table.replace(make_report_df((1, 1, 1.0), (1, 2, 2.0), (1, 4, 1.0)))
    changes_df = changed_results(table.replaced_in(1), table.written_in(1))
    assert "hashpartitioning" not in get_executed_plan(changes_df)
    assert collect_sorted_tuples(changes_df, "line_no", "change_kind") == [
        (2, "changed"),
        (3, "removed"),
        (4, "added"),
    ]


def test_instrument_join_receives_one_row_per_run_and_slot(
    spark, tmp_path, monkeypatch
):
    row_counts = []
    original_join = instruments.on_known_instruments
    monkeypatch.setattr(
        instruments,
        "on_known_instruments",
        lambda *args: row_counts.append(args[0].count()) or original_join(*args),
    )
    archive = make_archive(
        spark,
        instrument_runs=[{"run_id": run_id, "instrument_id": 7} for run_id in (1, 2)],
    )
    readings = export(1, *[BLANK] * 9) + export(2, *[BLANK] * 9)
    job = StreamingJobHarness(
        instruments.InstrumentSessions, archive, tmp_path
    ).deliver(readings=readings)
    assert collect_sorted_tuples(job.current(), "instrument_id", "n_readings") == [
        (7, 18)
    ]
    assert row_counts == [2]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Return a file-backed archive. Its two configuration tables do not grow, so they are always broadcast."""
    stored_archive = Archive(
        spark,
        write_archive(tmp_path_factory.mktemp("volume"), **generate_edge_case_tables()),
    )
    broadcast_tables = {
        name: stored_archive[name].hint("broadcast")
        for name in ("element_settings", "compound_conversions")
    }
    return stored_archive.replacing(**broadcast_tables)


def test_uncertainty_budget_does_not_reshuffle_lines_of_ordinary_runs(archive, written):
    plans = [
        get_executed_plan(compute_uncertainty_budget(Calculation(archive))),
        *find_plans_with_columns(written),
    ]
    assert not re.search(
        r"hashpartitioning\(run_id#\d+L, (row_seq|sample_number|analyte)",
        "".join(plans),
    )


def test_lineage_of_ordinary_runs_selects_blanks_once_and_avoids_shuffle(
    archive, tmp_path, written
):
    Lineage.store(Calculation(archive), str(tmp_path))
    results_plan, controls_plan = find_plans_with_columns(written)
    assert results_plan.count("partial_min(struct(blank_ug") == 1
    assert "hashpartitioning" not in results_plan + controls_plan


def test_pending_sample_readings_are_aggregated_before_join(
    spark, tmp_path, monkeypatch
):
    row_counts = []
    original_join = pending.spread_join
    monkeypatch.setattr(
        pending,
        "spread_join",
        lambda *args: row_counts.append(args[0].count()) or original_join(*args),
    )
    harness = StreamingJobHarness(pending.PendingSamples, make_archive(spark), tmp_path)
    job = harness.deliver(
        readings=export(1, *[BLANK] * 9), sample_logins=register(1, *ORDER_LOGINS)
    )
    assert collect_sorted_tuples(job.current(), "line_no", "n_readings") == [
        (1, 0),
        (2, 9),
    ]
    assert max(row_counts) == 2


def test_verdicts_of_ordinary_runs_are_paired_without_extra_shuffle(
    spark, archive, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    impact_df = auditing.strict_rules_impact(spark, archive.folder)
    assert not re.search(
        r"hashpartitioning\((?!analyte|test_name)", get_executed_plan(impact_df)
    )
    split_impact_df = compare_verdicts(
        Calculation(archive, max_gathered_lines=1000), USUAL.strict()
    )
    assert collect_sorted_tuples(
        split_impact_df, *impact_df.columns
    ) == collect_sorted_tuples(impact_df, *impact_df.columns)


def test_manifest_counts_lines_without_row_level_shuffle(spark, tmp_path, written):
    row_seqs = [-(2**63), -65, -64, -1, 0, 1, 63, 63, 64, 2**32, 2**63 - 1]
    readings = [export(1, BLANK)[0] | {"row_seq": row_seq} for row_seq in row_seqs]
    archive = make_archive(
        spark, readings=readings, sample_logins=register(1, *ORDER_LOGINS)
    )
    manifest_df = Backfill(archive, str(tmp_path)).run(1)
    assert collect_sorted_tuples(manifest_df, "n_readings", "n_register_lines") == [
        (10, 2)
    ]
    (plan,) = find_plans_with_columns(written, "run_status")
    assert not re.search(r"hashpartitioning\(run_id#\d+L, (row_seq|line_no)", plan)


def test_release_periods_are_assigned_per_month_not_per_order(
    archive, tmp_path, written
):
    assert not release_results(archive, str(tmp_path), min_orders=2).isEmpty()
    assert find_plans_with_columns(
        written, "month", "period"
    ) and not find_plans_with_columns(written, "order_id", "month", "period")
