"""Compute digestion recovery and precision from spikes and QC blanks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fumetrace.distributed.joins import spread_join, aggregate_colocated
from fumetrace.functions.cells import truncate_toward_zero
from fumetrace.functions.formulas import (
    with_columns,
    double_literal,
    aggregate_by,
    text,
    texts,
)
from fumetrace.operators.calibration import apply_recovery_check
from fumetrace.rules import MCE_FILTER, PVC_FILTER, USUAL, WIPE, Rules

QC_KEY = ("run_id", "matrix", "analyte")

_MEDIUM_COLUMNS = {PVC_FILTER: "pvc_ug", MCE_FILTER: "mce_ug", WIPE: "wipe_ug"}


def attach_qc_blank(spikes: DataFrame, blanks: DataFrame) -> DataFrame:
    """Add `qc_blank_ug`, the mass of the run's first QC blank for the spike's medium, even if null or negative."""
    join_key = ["run_id", "qc_matrix", "analyte"]
    first_blanks = aggregate_colocated(
        blanks, join_key, qc_blank_ug="min_by(total_ug, row_seq)"
    )
    return spread_join(spikes, first_blanks, join_key).withColumnRenamed(
        "qc_matrix", "matrix"
    )


def score_spikes(spikes: DataFrame, rules: Rules = USUAL) -> DataFrame:
    """Add the blank-corrected `recovery`, `passed` and `qc_factor`. Nominal mass is truncated to whole micrograms."""
    return apply_recovery_check(
        spikes,
        f"try_divide(total_ug - qc_blank_ug, {truncate_toward_zero('nominal')})",
        rules.recovery_band,
    )


def compute_recovery_statistics(scored_spikes: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of passing recoveries per run, medium and element."""
    return aggregate_colocated(
        scored_spikes,
        QC_KEY,
        n_spikes="count(*)",
        n_passed="count(qc_factor)",
        mean_recovery="avg(qc_factor)",
        sd_recovery="stddev_samp(qc_factor)",
    )


def attach_qc_stats(samples: DataFrame, statistics: DataFrame) -> DataFrame:
    """Join `mean_recovery` and `sd_recovery` onto the samples by run, medium and element."""
    return spread_join(
        samples, statistics.selectExpr(*QC_KEY, "mean_recovery", "sd_recovery"), QC_KEY
    )


def qc_metrics(rows: DataFrame, rules: Rules = USUAL) -> DataFrame:
    """Add relative uncertainty, bias, `qc_passed` and the `recovery` used to correct results.

    If no spike passed, the fallback recovery is used and bias and uncertainty are null.
    """
    return with_columns(
        rows,
        qc_uncertainty=f"try_divide({double_literal(rules.coverage_factor)} * sd_recovery, mean_recovery)",
        qc_bias="mean_recovery - 1",
        qc_passed="mean_recovery IS NOT NULL",
        recovery=f"coalesce(mean_recovery, {double_literal(rules.fallback_recovery)})",
    )


def pivot_qc_blanks(blanks: DataFrame) -> DataFrame:
    """Pivot QC blanks to one row per run and element, with a column for each standard medium's first blank mass."""
    mass_exprs = {
        column: f"min_by(total_ug, row_seq) FILTER (WHERE qc_matrix = {text(medium)})"
        for medium, column in _MEDIUM_COLUMNS.items()
    }
    other_media_expr = f"count_if(qc_matrix NOT IN ({texts(_MEDIUM_COLUMNS)}))"
    return aggregate_by(
        blanks,
        ["run_id", "analyte"],
        **mass_exprs,
        n_blanks="count(*)",
        n_other_media=other_media_expr,
    )
