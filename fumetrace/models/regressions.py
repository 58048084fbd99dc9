"""Least-squares regressions for spectrometer drift and spectral interference."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from fumetrace.distributed.joins import spread_join
from fumetrace.distributed.pair_moments import (
    build_feature_vectors,
    compute_pair_moments,
)
from fumetrace.distributed.scratch import materialize
from fumetrace.functions.formulas import (
    with_columns,
    double_literal,
    aggregate_by,
    text,
)
from fumetrace.functions.times import days_since
from fumetrace.rules import USUAL, Rules

MIN_POINTS = 10
MIN_DATES = 3


def fit_drift(
    spikes: DataFrame, origin: date, rules: Rules = USUAL, horizon_days: int = 30
) -> DataFrame:
    """Regress recovery on days since `origin` per instrument and analyte, and forecast `horizon_days` ahead."""
    points = with_columns(
        spikes.filter(rules.plausible_band.holds("recovery")),
        day=days_since(origin, "measured_at"),
    )
    fits = aggregate_by(
        points,
        ["instrument_id", "analyte"],
        n_spikes="count(*)",
        intercept="regr_intercept(recovery, day)",
        slope_per_day="regr_slope(recovery, day)",
        n_dates="count(DISTINCT date(measured_at))",
        variance="var_pop(recovery)",
        covariance="covar_pop(recovery, day)",
        last_day="max(day)",
    )
    return fits.filter(
        f"n_spikes >= {MIN_POINTS} AND n_dates >= {MIN_DATES}"
    ).selectExpr(
        "* EXCEPT (n_dates, variance, covariance, last_day)",
        "sqrt(greatest(variance - slope_per_day * covariance, 0) * n_spikes / (n_spikes - 2)) AS residual_sd",
        f"intercept + slope_per_day * (last_day + {horizon_days}) AS forecast_recovery",
    )


def fit_interference(
    candidates: DataFrame, interferent: str = "Fe", trace_threshold: float = 1.0
) -> DataFrame:
    """Regress the difference between two spectral lines of a trace element on the `interferent` concentration.

    A spectral line measured in too few solutions cannot be part of any fit. Filtering these out first
    does not change the result, and keeps mistyped wavelengths from inflating the feature vectors.
    """
    solution_key = ["run_id", "sample_number", "measured_at"]
    spectral_line_key = ["analyte", "feature"]
    with_feature = with_columns(candidates, feature="wavelength")
    readings = materialize(
        aggregate_by(
            with_feature,
            [*solution_key, *spectral_line_key],
            value="min_by(conc, row_seq)",
        )
    )
    interferent_levels = aggregate_by(
        readings.filter(f"analyte = {text(interferent)}"),
        solution_key,
        level="avg(value)",
    )
    trace_readings = readings.filter(
        f"analyte != {text(interferent)} AND value < {double_literal(trace_threshold)}"
    )
    frequent_lines = aggregate_by(
        trace_readings, spectral_line_key, n="count(*)"
    ).filter(f"n >= {MIN_POINTS}")
    vectors = build_feature_vectors(
        spread_join(trace_readings, frequent_lines, spectral_line_key, "left_semi"),
        [*solution_key, "analyte"],
    )
    return (
        compute_pair_moments(
            vectors.join(interferent_levels, solution_key),
            family="analyte",
            covariate="level",
        )
        .filter(f"n >= {MIN_POINTS} AND slope IS NOT NULL")
        .selectExpr(
            "family AS analyte",
            "first AS short_wavelength",
            "second AS long_wavelength",
            "n AS n_solutions",
            "mean_y - slope * mean_x AS intercept",
            "slope AS coefficient",
            "correlation * correlation AS r_squared",
        )
    )
