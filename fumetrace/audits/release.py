"""QC checks that an analyst reviews before releasing a run's results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from fumetrace.calculation import Calculation, CalculationStages
from fumetrace.distributed.joins import (
    filter_without_pushdown,
    full_join_colocated,
    spread_join,
)
from fumetrace.distributed.series import add_row_numbers
from fumetrace.functions.formulas import with_columns, aggregate_by
from fumetrace.operators.blanks import IS_EXPOSED, IS_FIELD_BLANK, screen_field_blanks
from fumetrace.operators.calibration import (
    CALIBRATION_KEY,
    attach_low_standard_loq,
    score_low_standards,
)
from fumetrace.operators.exposure import IS_ABOVE_LIMIT, classify_result
from fumetrace.operators.limits import by_medium
from fumetrace.operators.roles import is_low
from fumetrace.operators.selection import is_complete
from fumetrace.rules import Rules
from fumetrace.schemas import REPORT_KEY

_VERDICT_COLUMNS = ["usual_verdict", "strict_verdict"]

SCORECARD_COUNTS = """n_high n_high_passed n_low n_low_acceptable n_spikes n_spikes_passed n_field_blanks
    n_field_blanks_failed n_exposed n_without_qc n_without_blank""".split()


def _count_conditions_by_run(df: DataFrame, **conditions: str) -> DataFrame:
    """Count the rows that meet each condition, per run."""
    return aggregate_by(
        df,
        ["run_id"],
        **{name: f"count_if({condition})" for name, condition in conditions.items()},
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _count_report_checks(stages: CalculationStages) -> DataFrame:
    """Count the checks that feed into the report, per run. These counts share the report's scans."""
    return _union_by_name(
        _count_conditions_by_run(
            stages.high_standards, n_high="true", n_high_passed="passed"
        ),
        _count_conditions_by_run(
            stages.spikes, n_spikes="true", n_spikes_passed="passed"
        ),
        _count_conditions_by_run(
            screen_field_blanks(stages.elements, stages.rules),
            n_field_blanks=IS_FIELD_BLANK,
            n_field_blanks_failed=f"{IS_FIELD_BLANK} AND screen_failed",
            n_exposed=IS_EXPOSED,
            n_without_qc=f"{IS_EXPOSED} AND NOT qc_passed",
            n_without_blank=f"{IS_EXPOSED} AND blank_ug IS NULL",
        ),
    )


def _count_low_standard_checks(stages: CalculationStages) -> DataFrame:
    """Count the low standards of every run. A run's other lines are deduplicated to one row before the shuffle."""
    details_expr = f"struct(row_seq, analyte, nominal, conc, {is_complete(stages.lines)} AS complete)"
    lines = stages.lines.selectExpr(
        "run_id", f"if({is_low(stages.rules)}, {details_expr}, NULL) AS low"
    ).distinct()
    scored = score_low_standards(
        attach_low_standard_loq(lines.select("run_id", "low.*"), stages.limits),
        stages.rules,
    )
    return _count_conditions_by_run(
        scored, n_low="analyte IS NOT NULL", n_low_acceptable="acceptable"
    )


def build_scorecard(calculation: Calculation) -> DataFrame:
    """Return one row per run with the number of QC checks by type and outcome."""
    check_counts = _union_by_name(
        _count_low_standard_checks(calculation),
        calculation.within_runs(_count_report_checks),
    )
    return (
        aggregate_by(
            check_counts,
            ["run_id"],
            **{name: f"coalesce(sum({name}), 0)" for name in SCORECARD_COUNTS},
        )
        .join(calculation.archive["instrument_runs"], "run_id", "left")
        .selectExpr("run_id", "instrument_id", *SCORECARD_COUNTS)
    )


def find_unverified_limits(exposed: DataFrame, low_standards: DataFrame) -> DataFrame:
    """Find non-detects whose run has no acceptable low standard for their element, with the reason."""
    checks = aggregate_by(
        low_standards,
        CALIBRATION_KEY,
        measured="count(*)",
        verified="bool_or(acceptable)",
        shortcoming="if(bool_or(low_enough), 'failed', 'none_low_enough')",
    )
    unverified = spread_join(
        exposed.filter("not_detected"), checks, CALIBRATION_KEY
    ).filter("verified IS NOT TRUE")
    return unverified.selectExpr(
        "run_id",
        "line_no",
        "analyte",
        "sample_number",
        "loq_per_sample",
        "coalesce(measured, 0) AS n_low_standards",
        "coalesce(shortcoming, 'none_measured') AS reason",
    )


def find_correction_dependent_verdicts(exposed: DataFrame) -> DataFrame:
    """Find results whose exceedance verdict changes if the blank or recovery correction is omitted.

    Each alternative mass is censored at the LOQ like the reported mass. Only detected results can exceed the limit.
    """
    allowed_ug = f"tlv * {by_medium('air_volume', '1')}"
    uncorrected_masses = {
        "blank": "try_divide(total_ug, recovery)",
        "recovery": "blank_corrected_ug",
    }
    correction_applies = {"blank": "blank_ug != 0", "recovery": "recovery != 1"}
    column_exprs = {}
    for correction, mass in uncorrected_masses.items():
        is_censored = f"({mass} < loq_per_sample) IS TRUE"
        ratio_column = f"ratio_without_{correction}"
        column_exprs[ratio_column] = (
            f"try_divide(if({is_censored}, loq_per_sample, {mass}), {allowed_ug})"
        )
        is_above = f"(NOT ({is_censored}) AND {ratio_column} > 1)"
        column_exprs[f"decided_by_{correction}"] = (
            f"{correction_applies[correction]} AND {is_above} != {IS_ABOVE_LIMIT}"
        )
    alternatives = with_columns(exposed, **column_exprs)
    flag_columns = ["decided_by_blank", "decided_by_recovery"]
    ratio_columns = [
        "element_tlv_ratio",
        "ratio_without_blank",
        "ratio_without_recovery",
    ]
    verdict_changes = f"element_tlv_ratio IS NOT NULL AND ({' OR '.join(flag_columns)})"
    return filter_without_pushdown(
        alternatives, verdict_changes, *flag_columns
    ).selectExpr(
        "run_id",
        "line_no",
        "analyte",
        "sample_number",
        "blank_ug",
        "recovery",
        *ratio_columns,
        *flag_columns,
    )


def sample_for_recalculation(
    exposed: DataFrame, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Sample one in `one_in` of each run's lines with a result, rounded up. Deterministic for a given seed and input."""
    eligible = (
        exposed.filter("result IS NOT NULL")
        .select("run_id", "line_no", "sample_number")
        .distinct()
    )
    hashed = with_columns(eligible, lot=f"xxhash64({seed}L, run_id, line_no)")
    sampled = add_row_numbers(hashed, ["run_id"], ["lot", "line_no"]).filter(
        f"(position - 1) * {one_in} < length"
    )
    return sampled.selectExpr(
        "run_id",
        "position AS draw_no",
        "length AS n_eligible",
        "line_no",
        "sample_number",
    )


def pair_verdicts(usual: CalculationStages, strict: CalculationStages) -> DataFrame:
    """Full outer join the exposed results' verdicts from both reports, filling missing verdicts with `absent`."""
    verdict_dfs = (
        stages.report.filter(IS_EXPOSED).selectExpr(
            *REPORT_KEY, f"{classify_result('tlv_ratio')} AS {verdict_column}"
        )
        for verdict_column, stages in zip(_VERDICT_COLUMNS, (usual, strict))
    )
    return full_join_colocated(*verdict_dfs, REPORT_KEY).fillna(
        "absent", subset=_VERDICT_COLUMNS
    )


def compare_verdicts(usual: Calculation, strict_rules: Rules) -> DataFrame:
    """Count exposed results and distinct runs per analyte and pair of verdicts under the usual and strict rules."""
    paired = usual.compared_with(strict_rules, pair_verdicts)
    return aggregate_by(
        paired,
        ["analyte", "is_compound", *_VERDICT_COLUMNS],
        n_rows="count(*)",
        n_runs="count(DISTINCT run_id)",
    )
