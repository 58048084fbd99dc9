"""Test the report for one synthetic run against hand-calculated values."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pytest import approx

from fumetrace import USUAL, Calculation
from fumetrace.rules import AIR_UNITS, BLANK_UNITS, PVC_FILTER, WIPE, WIPE_UNITS
from tests.support import make_archive, export, collect_by_key, login, reading, register

READINGS = export(
    1,
    reading("HIGH50", 49, nominal=50),
    reading("HIGH100", 85, nominal=100),
    reading("QCB-PVC", 0.1, 1, 10),
    reading("QC1-PVC", 9.5, 1, 10, 100),
    reading("QC2-PVC", 9.9, 1, 10, 100),
    reading("QC3-PVC", 12.1, 1, 10, 100),
    reading("QCB-WIPE", 0.1, 1, 20),
    reading("QC1-WIPE", 4.1, 1, 20, 100),
    reading("ICV1", 1),
    reading("1-001", 120, 1, 10),
    reading("1-001", 12.02, 10, 10),
    reading("1-001", 1.25, 100, 10),
    reading("1-002", 0.4, 1, 10),
    reading("1-003", 60.2, 1, 10),
    reading("1-004", 900, 1, 10),
    reading("1-004", 90, 10, 10),
    reading("1-005", 0.2, 1, 10),
    reading("2-001", 3.5, 1, 20),
    reading("2-002", 2, 1, 20),
    reading("2-003", 0.25, 1, 20),
    reading("3-001", 1, 1, 10),
)
LOGINS = register(
    1,
    login("1-001", 1, volume=500.0),
    login("1-002", 1, volume=400.0),
    login("1-003", 1, volume=1000.0),
    login("1-004", 1, volume=800.0),
    login("1-005", 1, is_blank=1, volume=None),
    login("2-001", 2, matrix=WIPE, volume=None),
    login("2-002", 2, is_blank=1, matrix=WIPE, volume=None),
    login("2-003", 2, is_blank=1, matrix=WIPE, volume=None),
    login("3-001", 3, volume=600.0),
)

RESULT_COLUMNS = (
    "total_ug",
    "blank_ug",
    "loq_per_sample",
    "qc_corrected_ug",
    "not_detected",
    "units",
    "result",
    "tlv_ratio",
)
EXPECTED_IRON_RESULTS = {
    "1-001": (1202, 2, 3, 1250, False, AIR_UNITS, 2.5, 0.5),
    "1-002": (4, 2, 3, 3, True, AIR_UNITS, 0.0075, 0.0015),
    "1-003": (602, 2, 3, 625, False, AIR_UNITS, 0.625, 0.125),
    "1-005": (2, None, 3, None, True, BLANK_UNITS, 0.003, 0.0006),
    "2-001": (70, 0, 8, 70, False, WIPE_UNITS, 70, 0.2),
    "2-002": (40, None, 8, None, False, BLANK_UNITS, 0.04, 0.04 / 350),
    "2-003": (5, None, 8, None, True, BLANK_UNITS, 0.008, 0.008 / 350),
    "3-001": (10, None, None, None, False, AIR_UNITS, None, None),
}


@pytest.fixture(scope="module")
def archive(spark):
    return make_archive(spark, readings=READINGS, sample_logins=LOGINS)


@pytest.fixture(scope="module")
def report(archive):
    return collect_by_key(Calculation(archive).report, "sample_number", "test_name")


def test_all_samples_except_over_range_have_element_and_compound_rows(report):
    assert set(report) == {
        (sample, test_name)
        for sample in EXPECTED_IRON_RESULTS
        for test_name in ("Iron", "Iron Oxide")
    }


@pytest.mark.parametrize("sample", EXPECTED_IRON_RESULTS)
def test_iron_results_match_expected_values(report, sample):
    assert tuple(report[sample, "Iron"][column] for column in RESULT_COLUMNS) == approx(
        EXPECTED_IRON_RESULTS[sample]
    )


def test_compound_conversion_scales_only_result_and_quantitation_limits(report):
    oxide_row = report["1-001", "Iron Oxide"]
    assert (
        oxide_row.result,
        oxide_row.loq_per_sample,
        oxide_row.loq,
        oxide_row.tlv_ratio,
    ) == approx((3.575, 4.29, 0.429, 0.715))
    assert (
        oxide_row.tlv,
        oxide_row.element_tlv_ratio,
        oxide_row.qc_corrected_ug,
    ) == approx((5, 0.5, 1250))
    assert (oxide_row.sample_bias, oxide_row.sample_uncertainty) == approx(
        (-50, 73.656956)
    )


def test_qc_metrics_use_passing_spikes_of_same_medium(report):
    filter_row = report["1-001", "Iron"]
    wipe_row = report["2-001", "Iron"]
    assert (filter_row.matrix, filter_row.ceiling, filter_row.qc_passed) == (
        PVC_FILTER,
        50,
        True,
    )
    assert (
        filter_row.recovery,
        filter_row.qc_uncertainty,
        filter_row.qc_bias,
    ) == approx((0.96, 0.05892557, -0.04))
    assert (
        wipe_row.recovery,
        wipe_row.qc_uncertainty,
        wipe_row.qc_bias,
        wipe_row.qc_passed,
    ) == (1, None, None, False)


@pytest.mark.parametrize(
    ("rule", "changed_samples", "row", "expected"),
    [
        (
            "keep_over_range",
            {"1-004"},
            ("1-004", "Iron"),
            {"total_ug": 9000, "over_range": True},
        ),
        (
            "prefer_passing_blank",
            {"2-001"},
            ("2-001", "Iron"),
            {"blank_ug": 5, "blank_failed": False, "result": 65},
        ),
        (
            "use_sample_loq",
            {"1-001", "3-001"},
            ("1-001", "Iron"),
            {"loq_per_sample": 30},
        ),
        (
            "use_compound_tlv",
            {"1-001", "1-002", "1-003", "1-005"},
            ("1-001", "Iron Oxide"),
            {"tlv": 6},
        ),
    ],
)
def test_each_strict_rule_applies_independently(
    archive, report, rule, changed_samples, row, expected
):
    strict_report = collect_by_key(
        Calculation(archive, replace(USUAL, **{rule: True})).report,
        "sample_number",
        "test_name",
    )

    def get_result_values(rows_by_key, key):
        return (
            [rows_by_key[key][column] for column in RESULT_COLUMNS]
            if key in rows_by_key
            else []
        )

    assert {
        key[0]
        for key in strict_report
        if get_result_values(strict_report, key)
        != approx(get_result_values(report, key))
    } == changed_samples
    assert {column: strict_report[row][column] for column in expected} == approx(
        expected
    )
