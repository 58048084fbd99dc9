"""Tests for parsing and cleaning raw values. The malformed values are synthetic."""

from __future__ import annotations

import math
from dataclasses import replace

from fumetrace import USUAL
from fumetrace.functions.formulas import text
from fumetrace.operators.cleaning import clean_lines, normalize_login, parse_readings
from fumetrace.rules import MCE_FILTER, PVC_FILTER, WIPE
from tests.support import (
    export,
    make_table_df,
    login,
    reading,
    register,
    collect_sorted_tuples,
)


def collect_cleaned_column(spark, column, readings, rules=USUAL):
    """Clean the readings and return the values of one column, ordered by `row_seq`."""
    cleaned_df = clean_lines(
        parse_readings(make_table_df(spark, "readings", export(1, *readings)), rules)
    )
    return [value for _, value in collect_sorted_tuples(cleaned_df, "row_seq", column)]


def test_concentration_parsing_accepts_only_finite_decimals(spark):
    cases = {"1.2500E-02": 0.0125, "+0.5": 0.5, " 10 ": 10, "-.5": -0.5, "5.": 5}
    cases |= dict.fromkeys(
        [
            "0,25",
            "50 ppm",
            "Inf",
            "Infinity",
            "NaN",
            "1e999",
            "1d",
            "0x10",
            "1\n",
            ".",
            "",
            None,
        ]
    )
    assert collect_cleaned_column(
        spark, "conc", [reading("1", raw_value) for raw_value in cases]
    ) == list(cases.values())


def test_volumes_are_truncated_and_default_to_one_only_when_missing(spark):
    cases = {
        "2.7": 2,
        "0.5": 0,
        "-2.7": -2,
        "1e1": 10,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "x10": None,
    }
    cases |= dict.fromkeys([None, "", " ", " \t", "N/A", "NA", "NaN"], 1)
    assert collect_cleaned_column(
        spark, "dilution", [reading("1", 1, raw_value) for raw_value in cases]
    ) == list(cases.values())


def test_total_mass_does_not_overflow_for_large_volumes(spark):
    assert collect_cleaned_column(
        spark, "total_ug", [reading("1", 0.5, 2_000_000_000, 2_000_000_000)]
    ) == [2e18]


def test_element_is_parsed_from_first_two_label_characters(spark):
    cases = {
        "K 766.490": "K",
        "V.292": "V",
        "Na 589": "Na",
        "K766": "K7",
        " K": "K",
        "NA": None,
        ". 5": None,
    }
    assert collect_cleaned_column(
        spark, "analyte", [reading("1", 1, label=label) for label in cases]
    ) == list(cases.values())


def test_role_is_derived_from_sample_id(spark):
    cases = {
        "HIGH50": "high",
        "QCB-PVC": "qc_blank",
        "QC1-PVC": "spike",
        "LSD-1": "low",
        "CCVF": "verification",
    }
    cases |= dict.fromkeys(["1-001", "#12", " QC1", "_x", "²"], "sample")
    cases |= dict.fromkeys(
        ["qc1", "LSD1", "ICV2", "ICV1 ", "Étalon", "溶1", "𝒜1", "N/A", " ", "", None],
        "other",
    )
    assert collect_cleaned_column(
        spark, "role", [reading(sample_id, 1) for sample_id in cases]
    ) == list(cases.values())


def test_qc_matrix_is_parsed_from_last_three_sample_id_characters(spark):
    cases = {"QC1-WIPE": WIPE, "QCB-MCE": MCE_FILTER, "QC2-PVC": PVC_FILTER}
    cases |= {"QC1-Wipe": "ipe", "QC": "QC", "1-PVC": None}
    assert collect_cleaned_column(
        spark, "qc_matrix", [reading(sample_id, 1) for sample_id in cases]
    ) == list(cases.values())


def test_solution_naming_rules_are_configurable(spark):
    rules = replace(USUAL, high_prefix="T'op\\", media_suffixes=())
    assert collect_cleaned_column(
        spark, "role", [reading("T'op\\5", 1), reading("HIGH5", 1)], rules
    ) == ["high", "other"]


def test_sql_string_literals_escape_special_characters(spark):
    values = [
        "it's",
        "\\",
        "\\'",
        '"',
        "${spark.app.name}",
        "a\nb",
        "µg/100cm²",
        "\\u0041",
        "%_",
        "--",
    ]
    assert list(spark.range(1).selectExpr(*map(text, values)).first()) == values


def test_normalize_login_deduplicates_nulls_missing_values_and_preserves_text(spark):
    logins = register(
        1,
        login("1-001", customer_sample_number=" 007 ", volume=-1.0),
        login("1-001", customer_sample_number="N/A", volume=math.inf),
        login("", customer_sample_number="Na", volume=math.nan),
    )
    normalized_df = normalize_login(make_table_df(spark, "sample_logins", logins * 2))
    assert collect_sorted_tuples(
        normalized_df,
        "line_no",
        "sample_number",
        "customer_sample_number",
        "air_volume",
    ) == [
        (1, "1-001", " 007 ", -1.0),
        (2, "1-001", None, None),
        (3, None, "Na", None),
    ]
