"""Cross-checks of sample readings against adjacent readings, reruns and other spectral lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fumetrace.calculation import CalculationStages
from fumetrace.distributed.joins import (
    filter_without_pushdown,
    first_per_group,
    spread_join,
    aggregate_colocated,
)
from fumetrace.distributed.runs import distinct_colocated
from fumetrace.distributed.series import RunningAggregate
from fumetrace.functions.formulas import (
    all_not_null,
    double_literal,
    aggregate_by,
    text,
)
from fumetrace.operators.calibration import attach_ceiling
from fumetrace.operators.cleaning import LINE_KEY, whitespace_to_null
from fumetrace.operators.instruments import on_known_instruments
from fumetrace.operators.roles import IS_SAMPLE, has_prefix
from fumetrace.operators.selection import MEASUREMENT_KEY

SPECTRAL_LINE_KEY = ("run_id", "analyte", "wavelength")


def _get_distinct_measurements(
    stages: CalculationStages, lines: DataFrame, *columns: str
) -> DataFrame:
    """Return the deduplicated export lines that have a non-null analyte, wavelength and concentration."""
    valid_lines = filter_without_pushdown(
        lines, all_not_null("analyte", "wavelength", "conc"), "analyte"
    )
    return stages.distinct_lines(valid_lines, "analyte", "wavelength", "conc", *columns)


def bracket_readings(stages: CalculationStages) -> DataFrame:
    """Return each selected reading with the previous and next check standard on the same spectral line."""
    rules = stages.rules
    is_check = f"sample_id = {text(rules.opening_check)} OR {has_prefix(rules.continuing_check_prefix)}"
    readings = stages.chosen.selectExpr(*SPECTRAL_LINE_KEY, "row_seq", "sample_number")
    timeline = readings.unionByName(
        _get_distinct_measurements(stages, stages.lines.filter(is_check)),
        allowMissingColumns=True,
    )
    check_expr = "if(sample_number IS NULL, struct(row_seq, conc), NULL)"
    nearest_checks = {
        "before": RunningAggregate("max", check_expr),
        "after": RunningAggregate("min", check_expr, "after"),
    }
    checks_agree = rules.agreement_band.holds("try_divide(after.conc, before.conc)")
    return (
        stages.along_export(
            stages.lay_out(timeline), SPECTRAL_LINE_KEY, **nearest_checks
        )
        .filter("sample_number IS NOT NULL")
        .selectExpr(
            *LINE_KEY,
            "sample_number",
            "analyte",
            *(
                f"{side}.{name} AS {side}_{name}"
                for side in nearest_checks
                for name in ("row_seq", "conc")
            ),
            f"{checks_agree} AND before.conc > 0 AS bracketed",
        )
    )


def find_carryover(stages: CalculationStages, min_drop: float = 100.0) -> DataFrame:
    """Find sample readings that follow a different, over-range solution at least `min_drop` times as concentrated."""
    previous_columns = ("row_seq", "sample_id", "conc")
    measurements = _get_distinct_measurements(
        stages, whitespace_to_null(stages.lines, ["sample_id"]), "sample_id"
    )
    previous = RunningAggregate("max", f"struct({', '.join(previous_columns)})")
    concentration_drops = stages.along_export(
        measurements, SPECTRAL_LINE_KEY, previous=previous
    ).filter(
        f"""{IS_SAMPLE} AND sample_id IS DISTINCT FROM previous.sample_id
            AND conc > 0 AND previous.conc >= {double_literal(min_drop)} * conc"""
    )
    flagged_readings = attach_ceiling(
        concentration_drops, stages.ceilings, stages.rules
    ).filter("previous.conc > ceiling")
    return flagged_readings.selectExpr(
        *LINE_KEY,
        "sample_id",
        "analyte",
        "conc",
        *(f"previous.{name} AS previous_{name}" for name in previous_columns),
    )


def compare_dilutions(stages: CalculationStages) -> DataFrame:
    """Compare each selected reading with its next more diluted, quantifiable rerun on the same spectral line."""
    join_keys = [*MEASUREMENT_KEY, "wavelength"]
    quantifiable = stages.candidates.join(stages.limits, "analyte").filter(
        "conc BETWEEN loq_filter_per_ml AND ceiling"
    )
    rerun_candidates = quantifiable.selectExpr(
        *join_keys,
        "total_prep_volume AS rerun_volume",
        "row_seq AS rerun_row_seq",
        "total_ug AS rerun_total_ug",
    )
    repeated = stages.chosen.filter("is_repeat AND total_ug > 0")
    reported = repeated.selectExpr(
        *join_keys, "total_prep_volume", "row_seq", "total_ug"
    )
    reruns = spread_join(rerun_candidates, reported, join_keys, "inner").filter(
        "rerun_volume > total_prep_volume"
    )
    return first_per_group(
        reruns, MEASUREMENT_KEY, ["rerun_volume", "rerun_row_seq"]
    ).selectExpr(
        *MEASUREMENT_KEY,
        "row_seq",
        "total_ug",
        "rerun_row_seq",
        "rerun_total_ug",
        "try_divide(rerun_total_ug, total_ug) AS mass_ratio",
        f"{stages.rules.agreement_band.holds('mass_ratio')} AS agrees",
    )


def compare_spectral_lines(
    candidates: DataFrame, limits: DataFrame, max_spread: float = 0.2
) -> DataFrame:
    """Compute the relative concentration spread for each solution and element measured at multiple wavelengths."""
    group_keys = ["run_id", "sample_number", "measured_at", "analyte"]
    aggregates = {
        "n_lines": "count(DISTINCT wavelength)",
        "min_conc": "min(conc)",
        "max_conc": "max(conc)",
    }
    return (
        aggregate_by(candidates, group_keys, **aggregates)
        .filter("n_lines > 1")
        .join(limits, "analyte", "left")
        .selectExpr(
            *group_keys,
            *aggregates,
            "if(max_conc > 0, (max_conc - min_conc) / max_conc, NULL) AS relative_spread",
            f"(relative_spread > {double_literal(max_spread)} AND max_conc >= loq_filter_per_ml) IS TRUE AS disagrees",
        )
    )


def replicate_sets(stages: CalculationStages) -> DataFrame:
    """Compute the relative standard deviation (RSD) of each solution with multiple quantifiable readings.

    Replicates are readings with the same run, sample, spectral line, dilution and prep volume.
    """
    solution_keys = [
        "sample_number",
        "analyte",
        "wavelength",
        "dilution",
        "prep_volume",
    ]
    in_range = "conc BETWEEN loq_filter_per_ml AND ceiling AND conc > 0"
    quantifiable = stages.candidates.join(stages.limits, "analyte").filter(in_range)
    replicate_stats = aggregate_colocated(
        distinct_colocated(quantifiable.select(*LINE_KEY, *solution_keys, "conc")),
        ["run_id", *solution_keys],
        freedom="count(*) - 1",
        rsd="stddev_samp(conc) / avg(conc)",
    )
    return replicate_stats.filter("freedom > 0")


def pool_replicates(
    replicate_stats: DataFrame, instrument_runs: DataFrame
) -> DataFrame:
    """Pool the RSDs from `replicate_sets` per instrument and element, weighted by degrees of freedom."""
    return aggregate_by(
        on_known_instruments(replicate_stats, instrument_runs),
        ["instrument_id", "analyte"],
        n_solutions="count(*)",
        degrees_of_freedom="sum(freedom)",
        pooled_rsd="sqrt(sum(freedom * rsd * rsd) / sum(freedom))",
        worst_rsd="max(rsd)",
    )
