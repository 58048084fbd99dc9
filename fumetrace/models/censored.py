"""Fit log-normal exposure distributions, treating non-detects as left-censored at their limit.

The model is parameterized by `precision` = 1 / sigma and `shift` = (mu - center) / sigma, which makes
the log-likelihood concave (Olsen, 1978). `center` is the mean of the log-transformed detected results.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from fumetrace.distributed.iteration import iterate_until_converged
from fumetrace.distributed.joins import spread_join
from fumetrace.distributed.scratch import materialize
from fumetrace.functions.formulas import with_columns, aggregate_by
from fumetrace.functions.normal import inverse_mills_ratio

Z_95 = 1.645

_GROUP_KEY = ["analyte", "units"]
# Newton's method converges quadratically, so a step this small leaves the estimate accurate to ten digits.
_CONVERGENCE_TOLERANCE = 1e-5


def _initial_estimates(log_values: DataFrame, min_distinct: int) -> DataFrame:
    """Compute each group's sufficient statistics for detected results and an initial fit that ignores censoring."""
    detected_filter = "FILTER (WHERE NOT not_detected)"
    moments = aggregate_by(
        log_values,
        _GROUP_KEY,
        n_distinct=f"count(*) {detected_filter}",
        n_results="sum(weight)",
        n=f"sum(weight) {detected_filter}",
        center=f"sum(weight * value) {detected_filter} / sum(weight) {detected_filter}",
        squares=f"sum(weight * value * value) {detected_filter}",
        mean="sum(weight * value) / sum(weight)",
        mean_square="sum(weight * value * value) / sum(weight)",
    )
    return moments.filter(f"n_distinct >= {min_distinct}").selectExpr(
        *_GROUP_KEY,
        "n_results",
        "n",
        "center",
        "greatest(squares - n * center * center, 1e-18) AS scatter",
        "1 / sqrt(greatest(mean_square - mean * mean, 1e-12)) AS precision",
        "(mean - center) * precision AS shift",
    )


def _newton_step(limits: DataFrame, estimates: DataFrame) -> DataFrame:
    """Apply one Newton update to each group's estimate, damped so that it at most halves the precision."""
    censored_terms = with_columns(
        spread_join(limits, estimates, _GROUP_KEY, "inner"),
        offset="value - center",
        z="precision * offset - shift",
        mills=inverse_mills_ratio("z"),
        pull="weight * mills",
        bend="pull * (mills + z)",
    )
    derivatives = aggregate_by(
        censored_terms,
        estimates.columns,
        slope_shift="-n * shift - sum(pull)",
        slope_precision="n / precision - precision * scatter + sum(pull * offset)",
        curve_shift="n + sum(bend)",
        curve_both="sum(bend * offset)",
        curve_precision="n / (precision * precision) + scatter + sum(bend * offset * offset)",
    )
    steps = with_columns(
        derivatives,
        determinant="curve_shift * curve_precision - curve_both * curve_both",
        to_shift="(curve_precision * slope_shift + curve_both * slope_precision) / determinant",
        to_precision="(curve_shift * slope_precision + curve_both * slope_shift) / determinant",
        damping="greatest(1, -2 * to_precision / precision)",
    )
    return with_columns(
        steps,
        shift="shift + to_shift / damping",
        precision="precision + to_precision / damping",
        settled=f"abs(to_shift) + abs(to_precision) / precision < {_CONVERGENCE_TOLERANCE}",
    ).selectExpr(*estimates.columns, "settled")


def fit_censored_lognormal(exposures: DataFrame, min_distinct: int = 10) -> DataFrame:
    """Estimate the geometric mean, geometric SD and 95th percentile per element and units by maximum likelihood.

    Detected results are pre-aggregated into three sufficient statistics, so each iteration scans only
    the distinct non-detect limits. All groups are fitted together.
    """
    positive_results = with_columns(
        exposures.filter("result > 0 AND result < double('inf')"), value="ln(result)"
    )
    log_values = materialize(
        aggregate_by(
            positive_results, [*_GROUP_KEY, "not_detected", "value"], weight="count(*)"
        )
    )
    initial_estimates = materialize(_initial_estimates(log_values, min_distinct))
    # Add a zero-weight limit per group so that groups without non-detects are not dropped from the aggregation.
    placeholder_limits = initial_estimates.selectExpr(
        *_GROUP_KEY, "center AS value", "0 AS weight"
    )
    limits = (
        log_values.filter("not_detected")
        .drop("not_detected")
        .unionByName(placeholder_limits)
    )
    return iterate_until_converged(
        initial_estimates, partial(_newton_step, limits)
    ).selectExpr(
        *_GROUP_KEY,
        "n_results",
        "n_results - n AS n_not_detected",
        "exp(center + shift / precision) AS geometric_mean",
        "exp(1 / precision) AS geometric_sd",
        f"exp(center + (shift + {Z_95}) / precision) AS p95",
    )
