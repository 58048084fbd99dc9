"""Boundary tests for the report calculation. Each case is a separate run, and all runs reuse the same sample numbers."""

from __future__ import annotations

import pytest
from pytest import approx

from fumetrace import Archive, Calculation, RunRanges
from fumetrace.functions.formulas import with_columns
from fumetrace.rules import AIR_UNITS
from tests.odd_archive import SKEWED_RUN_ID, generate_edge_case_tables
from tests.support import (
    make_archive,
    assert_same_rows,
    export,
    login,
    reading,
    register,
    collect_sorted_tuples,
    write_archive,
)

SAMPLE = reading("1-001", 5, 1, 10)
BLANK = reading("1-002", 0, 1, 10)
QC_BLANK = reading("QCB-PVC", 0, 1, 10)
ORDER_LOGINS = (login("1-001"), login("1-002", is_blank=1), login("1-003", is_blank=1))
CHROMIUM = {"label": "Cr 267.716"}


def make_spike_reading(mass, nominal=100):
    return reading("QC1-PVC", mass, nominal=nominal)


def make_case(*readings, logins=ORDER_LOGINS, **expected):
    """Return a run's readings and logins, plus the expected values for the element row of sample 1-001."""
    return readings, logins, expected


CASES = {
    "no high standard": make_case(SAMPLE, ceiling=10),
    "a failed standard outranks a lower passed one": make_case(
        reading("HIGH5", 5, nominal=5),
        reading("HIGH50", 40, nominal=50),
        SAMPLE,
        ceiling=10,
    ),
    "a level is cut to a whole number": make_case(
        reading("HIGH12", 12.5, nominal=12.5), SAMPLE, ceiling=12
    ),
    "a level below one fails": make_case(
        reading("HIGH", 0.5, nominal=0.5), SAMPLE, ceiling=10
    ),
    "a repeat on the ceiling stays": make_case(
        reading("1-001", 10, 1, 10), reading("1-001", 1, 10, 10), dilution=1
    ),
    "an incomplete line is no repeat": make_case(
        reading("1-001", None, 10, 10), reading("1-001", 99, 1, 10), conc=99
    ),
    "a copy is no repeat": make_case(
        *[reading("1-001", 99, row_seq=1, measured_at=None, loaded_at=None)] * 2,
        conc=99,
    ),
    "the earliest of equal volumes wins": make_case(
        reading("1-001", 7, 2, 10), reading("1-001", 3, 1, 20), conc=7
    ),
    "both ends of the band pass": make_case(
        QC_BLANK,
        make_spike_reading(90),
        make_spike_reading(110),
        make_spike_reading(111),
        SAMPLE,
        recovery=1,
        qc_passed=True,
    ),
    "one spike gives no uncertainty": make_case(
        QC_BLANK, make_spike_reading(95), SAMPLE, qc_bias=-0.05, qc_uncertainty=None
    ),
    "a spike needs a QC blank": make_case(
        make_spike_reading(95), SAMPLE, recovery=1, qc_bias=None, qc_passed=False
    ),
    "the first QC blank counts": make_case(
        reading("QCB-PVC", -2),
        reading("QCB2-PVC", 3),
        make_spike_reading(95),
        SAMPLE,
        recovery=0.97,
    ),
    "even an unreadable first QC blank counts": make_case(
        reading("QCB-PVC", "?"), QC_BLANK, make_spike_reading(95), SAMPLE, recovery=1
    ),
    "a blank of three limits passes": make_case(
        reading("1-001", 5, **CHROMIUM),
        reading("1-002", 0.375, **CHROMIUM),
        blank_ug=0.375,
        blank_failed=False,
    ),
    "a negative blank is zero": make_case(
        SAMPLE, reading("1-002", -1), blank_ug=0, blank_failed=False
    ),
    "zeroed blanks tie by register order": make_case(
        SAMPLE, reading("1-003", -1), reading("1-002", 9), blank_failed=True
    ),
    "a mass on the limit is detected": make_case(
        reading("1-001", 0.125, **CHROMIUM),
        reading("1-002", 0, **CHROMIUM),
        not_detected=False,
    ),
    "no blank leaves the result empty": make_case(
        SAMPLE, result=None, not_detected=False, loq_per_sample=None
    ),
    "a blank without an order corrects nothing": make_case(
        SAMPLE,
        BLANK,
        logins=(login("1-001", None), login("1-002", None, is_blank=1)),
        result=None,
    ),
    "an unmarked sample is exposed": make_case(
        SAMPLE,
        BLANK,
        logins=(login("1-001", is_blank=None), ORDER_LOGINS[1]),
        result=0.5,
    ),
    "no air volume": make_case(
        SAMPLE,
        BLANK,
        logins=(login("1-001", volume=0.0), ORDER_LOGINS[1]),
        qc_corrected_ug=50,
        result=None,
    ),
    "an unknown medium is a filter": make_case(
        SAMPLE, logins=(login("1-001", matrix=None),), loq=0.3, units=AIR_UNITS
    ),
    "a limit of zero gives no ratio": make_case(
        SAMPLE | {"analyte_name": "Na"},
        BLANK | {"analyte_name": "Na"},
        result=0.5,
        tlv_ratio=None,
    ),
    "an unknown element is reported without limits": make_case(
        SAMPLE | {"analyte_name": "Zz"},
        BLANK | {"analyte_name": "Zz"},
        test_name=None,
        result=0.5,
        loq=None,
    ),
}


@pytest.fixture(scope="module")
def rows_by_case(spark):
    readings = [
        line
        for run, (lines, _, _) in enumerate(CASES.values())
        for line in export(run, *lines)
    ]
    logins = [
        line
        for run, (_, lines, _) in enumerate(CASES.values())
        for line in register(run, *lines)
    ]
    report_df = Calculation(
        make_archive(spark, readings=readings, sample_logins=logins)
    ).report
    rows = report_df.filter("sample_number = '1-001' AND NOT is_compound").collect()
    return {
        name: [row for row in rows if row.run_id == run]
        for run, name in enumerate(CASES)
    }


@pytest.mark.parametrize("name", CASES)
def test_boundary_case(rows_by_case, name):
    (row,) = rows_by_case[name]
    expected = CASES[name][2]
    assert {column: row[column] for column in expected} == approx(expected)


def test_compound_named_like_an_element_is_not_converted_again(spark):
    readings = export(
        1, reading("1-001", 1, label="Ca 317"), reading("1-001", 1, **CHROMIUM)
    )
    report_df = Calculation(
        make_archive(
            spark, readings=readings, sample_logins=register(1, ORDER_LOGINS[0])
        )
    ).report
    assert collect_sorted_tuples(report_df, "analyte", "is_compound", "test_name") == [
        ("Ca", False, "Calcium"),
        ("Ca", True, "Chromium"),
        ("Cr", False, "Chromium"),
        ("Cr", True, "Chromium Trioxide"),
    ]


def test_sample_registered_twice_is_reported_twice_with_passthrough_columns(spark):
    archive = make_archive(
        spark,
        readings=export(1, SAMPLE),
        sample_logins=register(1, ORDER_LOGINS[0], ORDER_LOGINS[0]),
    )
    annotated_archive = archive.replacing(
        readings=with_columns(archive["readings"], rsd="0.5D"),
        sample_logins=with_columns(archive["sample_logins"], site="'north'"),
    )
    report_df = Calculation(annotated_archive).report.filter("NOT is_compound")
    assert collect_sorted_tuples(report_df, "line_no", "rsd", "site") == [
        (1, 0.5, "north"),
        (2, 0.5, "north"),
    ]


def test_run_report_is_independent_of_other_runs_and_row_order(spark, tmp_path):
    archive = Archive(spark, write_archive(tmp_path, **generate_edge_case_tables()))
    shuffled_archive = archive.replacing(
        readings=archive["readings"].repartition(5, "conc_calib")
    )
    single_run_df = Calculation(
        shuffled_archive.only(RunRanges.of(SKEWED_RUN_ID))
    ).report
    assert_same_rows(
        single_run_df, Calculation(archive).report.filter(f"run_id = {SKEWED_RUN_ID}")
    )
