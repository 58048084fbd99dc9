"""Determine a run's verified calibration range from its high, low and verification standards."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fumetrace.distributed.joins import (
    filter_without_pushdown,
    first_per_group,
    spread_join,
    aggregate_colocated,
)
from fumetrace.functions.cells import truncate_toward_zero
from fumetrace.functions.formulas import (
    all_not_null,
    with_columns,
    double_literal,
    aggregate_by,
    text,
)
from fumetrace.operators.cleaning import distinct_lines
from fumetrace.operators.roles import low_standards, verification_standards
from fumetrace.operators.selection import is_complete
from fumetrace.rules import USUAL, Band, Rules

CALIBRATION_KEY = ("run_id", "analyte")


def apply_recovery_check(df: DataFrame, recovery_expr: str, band: Band) -> DataFrame:
    """Add `recovery`, `passed` (recovery is within `band`) and `qc_factor` (the recovery if passed, else null)."""
    return with_columns(
        df,
        recovery=recovery_expr,
        passed=band.holds("recovery"),
        qc_factor="if(passed, recovery, NULL)",
    )


def score_high_standards(high_lines: DataFrame, rules: Rules = USUAL) -> DataFrame:
    """Add `recovery`, `passed` and `worth`: the truncated nominal level, or the fallback ceiling on failure."""
    level_expr = truncate_toward_zero("nominal")
    scored = apply_recovery_check(
        high_lines, f"try_divide(total_ug, {level_expr})", rules.recovery_band
    )
    return with_columns(
        scored,
        worth=f"if(passed, {level_expr}, {double_literal(rules.fallback_ceiling)})",
    )


def compute_calibration_ceilings(scored_high: DataFrame) -> DataFrame:
    """Return the highest verified concentration per run and analyte, with total and passing standard counts."""
    return aggregate_colocated(
        scored_high,
        CALIBRATION_KEY,
        ceiling="max(worth)",
        n_standards="count(*)",
        n_passed="count_if(passed)",
    )


def attach_ceiling(
    df: DataFrame, ceilings: DataFrame, rules: Rules = USUAL
) -> DataFrame:
    """Add the `ceiling` of each row's run and element, or the fallback where no high standard was measured."""
    joined = spread_join(
        df, ceilings.selectExpr(*CALIBRATION_KEY, "ceiling"), CALIBRATION_KEY
    )
    return with_columns(
        joined, ceiling=f"coalesce(ceiling, {double_literal(rules.fallback_ceiling)})"
    )


def select_low_standard_lines(lines: DataFrame, rules: Rules = USUAL) -> DataFrame:
    """Return deduplicated low standard lines that have an analyte, flagged `complete` if no value is missing."""
    low_lines = low_standards(lines, rules).filter("analyte IS NOT NULL")
    return distinct_lines(
        low_lines,
        "analyte",
        "sample_id",
        "nominal",
        "conc",
        f"{is_complete(lines)} AS complete",
    )


def attach_low_standard_loq(low_lines: DataFrame, limits: DataFrame) -> DataFrame:
    """Add `loq` in ug/mL. Low standards always use the filter LOQ, regardless of the run's media."""
    return low_lines.join(
        limits.selectExpr("analyte", "loq_filter_per_ml AS loq"), "analyte", "left"
    )


def score_low_standards(low_lines: DataFrame, rules: Rules = USUAL) -> DataFrame:
    """Add `recovery` and `acceptable`: complete, nominal at or below the LOQ, and recovery within the band."""
    scored = apply_recovery_check(
        low_lines, "try_divide(conc, nominal)", rules.low_standard_band
    )
    return with_columns(
        scored,
        low_enough="(nominal <= loq) IS TRUE",
        acceptable="complete AND passed AND low_enough",
    )


def filter_acceptable_low_standards(scored_low: DataFrame) -> DataFrame:
    """Return the low standards that verify their analyte's quantitation limit."""
    return scored_low.filter("acceptable")


def choose_best_low_standard(acceptable_low: DataFrame) -> DataFrame:
    """Select the most concentrated acceptable low standard per run and analyte, breaking ties by `row_seq`."""
    return first_per_group(
        acceptable_low,
        CALIBRATION_KEY,
        ["-nominal", "row_seq"],
        n_acceptable="count(*)",
    )


def compare_verifications(lines: DataFrame, rules: Rules = USUAL) -> DataFrame:
    """Compare the mean concentrations of the closing and opening verification standards per run and analyte."""
    valid_lines = filter_without_pushdown(
        verification_standards(lines, rules), all_not_null("analyte", "conc"), "analyte"
    )
    means = aggregate_by(
        distinct_lines(
            valid_lines,
            "analyte",
            "conc",
            f"sample_id = {text(rules.opening_check)} AS opens",
        ),
        CALIBRATION_KEY,
        n_opening="count_if(opens)",
        opening_conc="avg(conc) FILTER (WHERE opens)",
        n_closing="count_if(NOT opens)",
        closing_conc="avg(conc) FILTER (WHERE NOT opens)",
    )
    is_stable_expr = rules.agreement_band.holds("drift_ratio")
    return with_columns(
        means,
        drift_ratio="try_divide(closing_conc, opening_conc)",
        is_stable=is_stable_expr,
    )
