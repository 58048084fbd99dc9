"""Test the physical plans with automatic broadcast joins disabled to simulate a large archive."""

from __future__ import annotations

import re

import pytest

from fumetrace import Archive, Calculation, RunRanges, schemas
from fumetrace.audits.hindsight import compare_first_and_final_results
from fumetrace.audits.lines import trace_readings
from fumetrace.audits.measurements import (
    bracket_readings,
    compare_dilutions,
    find_carryover,
)
from fumetrace.calculation import CalculationStages
from fumetrace.distributed import runs
from fumetrace.distributed.scratch import materialize
from fumetrace.functions.formulas import with_columns
from fumetrace.plans import auditing, modelling, reporting, summaries, worksheets
from tests.odd_archive import generate_edge_case_tables
from tests.support import (
    AGGRESSIVE_SKEW_JOIN_CONF,
    assert_same_rows,
    get_executed_plan,
    write_archive,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_archive(
        tmp_path_factory.mktemp("plans"), **generate_edge_case_tables()
    )


@pytest.fixture(autouse=True)
def large_archive(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def find_readings_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "readings.parquet" in line
    ]


def select_report(stages: CalculationStages):
    return stages.report.select(*schemas.REPORT.names)


def test_regular_runs_are_scanned_twice_and_shuffled_once(spark, folder, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    plan = get_executed_plan(select_report(Calculation.over(spark, folder)))
    control_and_sample_scans = find_readings_scans(plan)
    assert len(control_and_sample_scans) == 2
    assert sum("description" in scan for scan in control_and_sample_scans) == 1
    assert not re.search(r"Python|Cartesian|NestedLoop|Window|SinglePartition", plan)
    assert not re.search(
        r"Exchange hashpartitioning\(run_id|BroadcastHashJoin \[run_id", plan
    )


def test_large_runs_are_scanned_twice_and_never_colocated_or_broadcast(spark, folder):
    plan = get_executed_plan(select_report(CalculationStages(Archive(spark, folder))))
    assert len(find_readings_scans(plan)) == 2
    assert not re.search(
        r"Python|Cartesian|NestedLoop|Broadcast|Window|SinglePartition|passthrough",
        plan,
    )
    assert not re.search(r"hashpartitioning\(run_id#\d+L, (\d|hash)", plan)


def test_large_run_adds_no_extra_scan_for_controls(spark, folder):
    plan = get_executed_plan(
        select_report(Calculation(Archive(spark, folder), max_gathered_lines=1000))
    )
    assert "Union" in plan and len(find_readings_scans(plan)) == 2


def test_scorecard_scans_readings_three_times(spark, folder):
    assert (
        len(
            find_readings_scans(
                get_executed_plan(auditing.run_qc_scorecard(spark, folder))
            )
        )
        == 3
    )


@pytest.mark.parametrize(
    "query", [summaries.element_correlations, modelling.iron_interference_model]
)
def test_pairwise_queries_avoid_python_udfs_and_cartesian_joins(spark, folder, query):
    assert not re.search(
        "Python|Arrow|Cartesian", get_executed_plan(query(spark, folder))
    )


def test_skew_join_splits_hot_run_and_element_key(spark, configure):
    configure(AGGRESSIVE_SKEW_JOIN_CONF)
    column_exprs = {
        "run_id": "if(id % 3 = 0, 0, id % 500)",
        "row_seq": "id",
        "sample_id": "if(id % 101 = 0, 'HIGH5', string(xxhash64(id)))",
        "analyte_name": "'Fe'",
        **dict.fromkeys(
            ["wavelength", "conc_calib", "description"], "string(id % 2 + 5)"
        ),
    }
    readings_df = materialize(
        with_columns(spark.range(30_000, numPartitions=8), **column_exprs).to(
            schemas.READINGS
        )
    )
    assert "skew=true" in get_executed_plan(
        CalculationStages(Archive(spark).replacing(readings=readings_df)).chosen
    )


@pytest.mark.parametrize(
    ("max_gathered_lines", "max_named_runs"), [(0, 1000), (1000, 1000), (350, 1)]
)
def test_report_is_independent_of_large_run_threshold(
    spark, folder, monkeypatch, max_gathered_lines, max_named_runs
):
    monkeypatch.setattr(runs, "_MAX_NAMED_RUNS", max_named_runs)
    split_calculation = Calculation(
        Archive(spark, folder), max_gathered_lines=max_gathered_lines
    )
    assert_same_rows(
        select_report(split_calculation), select_report(Calculation.over(spark, folder))
    )


@pytest.mark.parametrize(
    "audit", [bracket_readings, find_carryover, compare_dilutions, trace_readings]
)
def test_audit_results_match_for_colocated_and_distributed_runs(spark, folder, audit):
    calculation = Calculation.over(spark, folder)
    assert_same_rows(
        calculation.within_runs(audit), audit(CalculationStages(calculation.archive))
    )


def test_readings_only_audit_does_not_require_sample_logins(spark, folder):
    readings_only_archive = Archive(spark).replacing(
        readings=Archive(spark, folder)["readings"]
    )
    assert (
        not Calculation(readings_only_archive).within_exports(find_carryover).isEmpty()
    )


def test_run_filter_is_pushed_down_to_every_readings_scan(spark, folder):
    scans = find_readings_scans(
        get_executed_plan(
            Calculation(Archive(spark, folder).only(RunRanges.of(7))).report
        )
    )
    assert len(scans) == 2
    assert all(
        "GreaterThanOrEqual(run_id,7), LessThanOrEqual(run_id,7)" in scan
        for scan in scans
    )


def test_role_filter_is_pushed_down_to_scan(spark, folder):
    (scan,) = find_readings_scans(
        get_executed_plan(reporting.low_standard_scores(spark, folder))
    )
    assert "StringStartsWith(sample_id,LSD-)" in scan


@pytest.mark.parametrize(
    "query", [summaries.top_exposures, summaries.latest_sample_results]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, folder, query):
    plan = get_executed_plan(query(spark, folder))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert len(find_readings_scans(plan)) == 2


def test_deduplication_partition_count_scales_with_archive_size(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(runs, "_LINES_PER_PARTITION", 100)
    cleaned_df = reporting.clean_readings(spark, folder)
    assert (
        cleaned_df.rdd.getNumPartitions()
        >= Archive(spark, folder)["readings"].count() / 100
    )
    assert "hashpartitioning" not in get_executed_plan(cleaned_df)


def test_verification_brackets_avoid_hash_shuffle_for_regular_runs(spark, folder):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        auditing.verification_brackets(spark, folder)
    )


def test_attach_ceiling_avoids_hash_shuffle_for_regular_runs(spark, folder):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        worksheets.attach_ceiling(spark, folder)
    )


def test_first_results_avoid_hash_shuffle_for_regular_runs_and_match_large_run_path(
    spark, folder
):
    settings_df = Archive(spark, folder)["element_settings"].hint("broadcast")
    colocated_df = compare_first_and_final_results(
        Calculation(Archive(spark, folder).replacing(element_settings=settings_df))
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(colocated_df)
    assert_same_rows(
        colocated_df,
        compare_first_and_final_results(
            Calculation(Archive(spark, folder), max_gathered_lines=0)
        ),
    )
