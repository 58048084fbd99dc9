"""Validation and lineage audits for export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fumetrace.calculation import CalculationStages
from fumetrace.distributed.joins import (
    filter_without_pushdown,
    null_safe_join,
    spread_join,
)
from fumetrace.distributed.runs import distinct_colocated
from fumetrace.distributed.scratch import materialize
from fumetrace.functions.cells import has_value
from fumetrace.functions.formulas import with_columns, aggregate_by
from fumetrace.operators.calibration import attach_ceiling
from fumetrace.operators.cleaning import distinct_lines, parse_readings
from fumetrace.operators.roles import field_samples
from fumetrace.operators.selection import IS_OVER_RANGE, is_complete
from fumetrace.rules import USUAL, Rules

_LINE_GROUP_KEY = ("run_id", "role", "analyte", "qc_matrix")


def _concat_true_condition_names(**conditions: str) -> str:
    """Build a SQL expression for the space-separated names of the conditions that are true."""
    return (
        "concat_ws(' ', "
        + ", ".join(
            f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
        )
        + ")"
    )


def _find_missing_run_context(
    lines: DataFrame, logins: DataFrame, settings: DataFrame
) -> DataFrame:
    """Find line groups with missing run data or settings, or repeated QC blanks. Other groups are omitted."""
    line_groups = materialize(
        aggregate_by(
            lines, _LINE_GROUP_KEY, first_seq="min(row_seq)", last_seq="max(row_seq)"
        )
    )
    lookups = {
        "register": logins.select("run_id").distinct(),
        "settings": settings.selectExpr("element AS analyte").distinct(),
        "high": line_groups.filter("role = 'high'").select("run_id", "analyte"),
        "qc_blank": line_groups.filter("role = 'qc_blank'").select(
            "run_id", "analyte", "qc_matrix"
        ),
    }
    context = with_columns(line_groups, named="analyte IS NOT NULL")
    for name, lookup_df in lookups.items():
        context = spread_join(
            context, with_columns(lookup_df, **{name: "true"}), lookup_df.columns
        )
    missing_context_expr = _concat_true_condition_names(
        no_register="role = 'sample' AND register IS NULL",
        unknown_element="named AND role IN ('sample', 'low') AND settings IS NULL",
        no_high_standard="named AND role = 'sample' AND high IS NULL",
        no_qc_blank="named AND role = 'spike' AND qc_blank IS NULL",
    )
    first_blank_seq_expr = (
        "if(named AND role = 'qc_blank' AND last_seq > first_seq, first_seq, NULL)"
    )
    checked_groups = context.selectExpr(
        *_LINE_GROUP_KEY,
        f"{missing_context_expr} AS lacks",
        f"{first_blank_seq_expr} AS first_blank_seq",
    )
    return materialize(
        checked_groups.filter("lacks != '' OR first_blank_seq IS NOT NULL")
    )


def find_invalid_lines(
    readings: DataFrame, logins: DataFrame, settings: DataFrame, rules: Rules = USUAL
) -> DataFrame:
    """Return the distinct raw export lines that fail validation, with a `problems` array of the failed checks."""
    lines = parse_readings(with_columns(readings, raw="struct(*)"), rules)
    line_problems_expr = _concat_true_condition_names(
        bad_number=f"(conc IS NULL AND {has_value('raw.conc_calib')}) OR dilution IS NULL OR prep_volume IS NULL",
        no_analyte="analyte IS NULL",
        no_nominal="role IN ('high', 'spike') AND nominal IS NULL",
        repeated_qc_blank="row_seq > first_blank_seq",
    )
    with_context = null_safe_join(
        lines, _find_missing_run_context(lines, logins, settings), _LINE_GROUP_KEY
    )
    checked_lines = with_context.selectExpr(
        "raw", f"trim(concat_ws(' ', {line_problems_expr}, lacks)) AS found"
    )
    invalid_lines = filter_without_pushdown(checked_lines, "found != ''", "found")
    return invalid_lines.selectExpr("raw.*", "split(found, ' ') AS problems").distinct()


def count_problems(invalid_lines: DataFrame) -> DataFrame:
    """Return the number of affected lines and the first `row_seq` for each run and problem."""
    problems = invalid_lines.selectExpr(
        "run_id", "row_seq", "explode(problems) AS problem"
    )
    return aggregate_by(
        problems,
        ["run_id", "problem"],
        n_readings="count(*)",
        first_row_seq="min(row_seq)",
    )


def trace_readings(stages: CalculationStages) -> DataFrame:
    """Return each sample reading with its `disposition` and the `row_seq` of the reading chosen for its element."""
    sample_key = ["run_id", "sample_id"]
    complete_expr = f"{is_complete(stages.lines)} AS complete"
    readings = stages.distinct_lines(
        field_samples(stages.lines), "sample_id", "analyte", "conc", complete_expr
    )
    chosen_readings = stages.chosen.selectExpr(
        "run_id", "sample_number AS sample_id", "analyte", "row_seq AS chosen_row_seq"
    )
    registered_samples = stages.register.selectExpr(
        "run_id", "sample_number AS sample_id", "true AS registered"
    )
    outcomes = spread_join(
        chosen_readings, distinct_colocated(registered_samples), sample_key
    )
    disposition_expr = f"""CASE
        WHEN NOT complete THEN 'incomplete'
        WHEN row_seq IS DISTINCT FROM chosen_row_seq THEN if({IS_OVER_RANGE}, 'over_range', 'superseded')
        WHEN registered THEN 'reported'
        ELSE 'unregistered' END"""
    with_ceiling = attach_ceiling(readings, stages.ceilings, stages.rules)
    return spread_join(with_ceiling, outcomes, [*sample_key, "analyte"]).selectExpr(
        "run_id",
        "row_seq",
        "sample_id",
        "analyte",
        f"{disposition_expr} AS disposition",
        "chosen_row_seq",
    )


def find_frequent_ignored_names(
    lines: DataFrame, inverse_min_share: int = 1000
) -> DataFrame:
    """Return sample names with no recognized role that make up at least 1 / `inverse_min_share` of such lines.

    Counts are exact.
    """
    ignored_lines = distinct_lines(
        lines.filter(f"role = 'other' AND {has_value('sample_id')}"), "sample_id"
    )
    counts = aggregate_by(ignored_lines, ["sample_id"], n_readings="count(*)")
    total = counts.selectExpr("sum(n_readings)").scalar()
    return counts.withColumn("n_ignored", total).filter(
        f"n_readings * {inverse_min_share} >= n_ignored"
    )
