"""Per-result uncertainty budgets, estimated from measurement variability across the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fumetrace.analytics.qc_history import (
    QC_SERIES_KEY,
    compute_rolling_bias_uncertainty,
)
from fumetrace.audits.measurements import pool_replicates, replicate_sets
from fumetrace.calculation import Calculation, CalculationStages
from fumetrace.distributed.joins import spread_join
from fumetrace.distributed.scratch import materialize
from fumetrace.distributed.series import RunningAggregate, as_of
from fumetrace.functions.formulas import with_columns, double_literal
from fumetrace.models.acceptance import detection_limits
from fumetrace.operators.instruments import on_known_instruments

UNCERTAINTY_COMPONENTS = ("u_repeatability", "u_blank", "u_recovery")


def _get_run_instruments(stages: CalculationStages) -> DataFrame:
    return stages.lay_out(
        stages.archive["instrument_runs"].select("run_id", "instrument_id")
    )


def _get_detected_results(stages: CalculationStages) -> DataFrame:
    detected = stages.exposed.filter(
        "NOT not_detected AND result > 0 AND blank_corrected_ug > 0"
    )
    return spread_join(detected, _get_run_instruments(stages), ["run_id"])


def _get_instrument_spikes(stages: CalculationStages) -> DataFrame:
    return on_known_instruments(stages.spikes, _get_run_instruments(stages))


def compute_uncertainty_budget(calculation: Calculation) -> DataFrame:
    """Compute three relative standard uncertainties and `expanded_uncertainty` for each detected, positive result.

    The components come from the instrument's replicate readings, the matrix's QC blanks, and the
    instrument's spike history as of the measurement date. Components that cannot be estimated from
    the archive are null, and the rest are added in quadrature.
    """
    archive = calculation.archive
    coverage_factor = double_literal(calculation.rules.coverage_factor)
    qc_blanks = calculation.within_runs(lambda stages: stages.qc_blanks)
    # Materialize both lookups so the planner knows they are small and can join them without shuffling the results.
    replicate_stats = materialize(
        pool_replicates(
            calculation.within_runs(replicate_sets), archive["instrument_runs"]
        )
    )
    blank_stats = materialize(detection_limits(qc_blanks, archive["element_settings"]))
    spike_stats = compute_rolling_bias_uncertainty(
        calculation.within_runs(_get_instrument_spikes), calculation.rules
    )

    output_cols = [
        "run_id",
        "line_no",
        "analyte",
        "sample_number",
        "instrument_id",
        "result",
        "units",
    ]
    results = materialize(
        calculation.within_runs(_get_detected_results).selectExpr(
            *output_cols,
            "matrix",
            "total_ug",
            "blank_corrected_ug",
            "date(measured_at) AS qc_date",
        )
    )
    daily_key = [*QC_SERIES_KEY, "qc_date"]
    history = spike_stats.filter("qc_uncertainty IS NOT NULL").selectExpr(
        *daily_key, "struct(qc_date, qc_uncertainty) AS figure"
    )
    latest_qc = as_of(
        results.select(*daily_key).distinct(),
        history,
        QC_SERIES_KEY,
        "qc_date",
        latest=RunningAggregate("max", "figure"),
    )
    for lookup_df, join_key, value_col in (
        (replicate_stats, ["instrument_id", "analyte"], "pooled_rsd"),
        (blank_stats, ["matrix", "analyte"], "sd_ug"),
        (latest_qc, daily_key, "latest"),
    ):
        results = spread_join(results, lookup_df.select(*join_key, value_col), join_key)

    sum_of_squares = " + ".join(
        f"nvl({name} * {name}, 0)" for name in UNCERTAINTY_COMPONENTS
    )
    return with_columns(
        results,
        u_repeatability="pooled_rsd * total_ug / blank_corrected_ug",
        u_blank="sd_ug / blank_corrected_ug",
        u_recovery=f"latest.qc_uncertainty / {coverage_factor}",
        n_components=" + ".join(
            f"int({name} IS NOT NULL)" for name in UNCERTAINTY_COMPONENTS
        ),
        expanded_uncertainty=f"if(n_components > 0, {coverage_factor} * result * sqrt({sum_of_squares}), NULL)",
    ).select(
        *output_cols, *UNCERTAINTY_COMPONENTS, "n_components", "expanded_uncertainty"
    )
