"""Compare each instrument with the others on shared samples, using Theil-Sen regression.

The slope (the median of the pairwise slopes) measures proportional bias, and the intercept measures constant bias.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fumetrace.distributed.joins import last_per_group, spread_join
from fumetrace.distributed.layout import repartition_without_coalescing
from fumetrace.distributed.scratch import materialize
from fumetrace.distributed.series import exact_median, add_row_numbers
from fumetrace.functions.formulas import with_columns, aggregate_by
from fumetrace.operators.instruments import on_known_instruments
from fumetrace.operators.selection import IS_OVER_RANGE

MIN_LEVELS = 3
# With this many sampled slopes, the median's rank is within 0.5% of the true median's, at six standard errors.
MAX_SLOPES_PER_FIT = 400_000

_FIT_KEY = ["instrument_id", "analyte"]


def build_comparison_points(masses: DataFrame, instrument_runs: DataFrame) -> DataFrame:
    """Pair each instrument's latest quantified mass `y` with the other instruments' mean `x`, per sample and element."""
    quantified = masses.filter(
        f"NOT not_detected AND total_ug > 0 AND NOT {IS_OVER_RANGE}"
    )
    sample_key = ["sample_number", "analyte"]
    order_by = ["measured_at", "run_id"]
    measurements = on_known_instruments(
        quantified.select(*sample_key, *order_by, "total_ug"), instrument_runs
    )
    latest = last_per_group(measurements, [*sample_key, "instrument_id"], order_by)
    # The array has one entry per instrument. Subtracting y from a total instead would introduce rounding
    # errors that make equal values of x differ.
    by_sample = aggregate_by(
        latest,
        sample_key,
        found="sort_array(collect_list((total_ug AS y, instrument_id)))",
    )
    others_sum_expr = "aggregate(filter(found, one -> one.instrument_id != instrument_id), 0D, (total, one) -> total + one.y)"
    points = by_sample.filter("size(found) > 1").selectExpr("*", "inline(found)")
    return with_columns(points, x=f"{others_sum_expr} / (size(found) - 1)").drop(
        "found"
    )


def fit_median_lines(
    points: DataFrame, max_slopes: int = MAX_SLOPES_PER_FIT
) -> DataFrame:
    """Fit the `typical_ratio`, `slope` and `intercept` of y on x per instrument and element with enough distinct x.

    Points are ranked by x, and each is paired with the points that have a smaller x. If that gives more than
    `max_slopes` pairs, each point samples a proportional share of `max_slopes`, which keeps the cost linear.
    """
    ranked_points = materialize(
        add_row_numbers(points, _FIT_KEY, ["x", "sample_number"]).select(
            *_FIT_KEY, "position", "x", "y"
        )
    )
    levels = aggregate_by(
        ranked_points,
        [*_FIT_KEY, "x"],
        n_below="min(position) - 1",
        n="count(*)",
        logs="sum(ln(y / x))",
    )
    fit_stats = aggregate_by(
        levels,
        _FIT_KEY,
        n_levels="count(*)",
        n_pairs="sum(double(n) * n_below)",
        n_samples="sum(n)",
        typical_ratio="exp(sum(logs) / sum(n))",
    )
    fit_stats = materialize(fit_stats.filter(f"n_levels >= {MIN_LEVELS}"))

    upper_points = spread_join(
        spread_join(ranked_points, levels, [*_FIT_KEY, "x"]),
        fit_stats,
        _FIT_KEY,
        "inner",
    )
    uniform_hash_expr = f"pmod(xxhash64(position), {2**30}) / {2**30}"
    with_draw_counts = with_columns(
        upper_points,
        n_draws=f"least(n_below, floor(n_below * {max_slopes} / n_pairs + {uniform_hash_expr}))",
    )
    draws = repartition_without_coalescing(
        with_draw_counts.filter("n_draws > 0"), [*_FIT_KEY, "position"]
    ).selectExpr("*", "explode(sequence(1, n_draws)) AS draw")
    lower_position_expr = (
        "if(n_draws = n_below, draw, pmod(xxhash64(position, draw), n_below) + 1)"
    )
    pairs = draws.selectExpr(
        *_FIT_KEY, f"{lower_position_expr} AS position", "x AS upper_x", "y AS upper_y"
    )
    slopes = aggregate_by(
        spread_join(pairs, ranked_points, [*_FIT_KEY, "position"], "inner"),
        _FIT_KEY,
        slope="percentile_approx((upper_y - y) / (upper_x - x), 0.5, 10000)",
    )
    fits = materialize(fit_stats.join(slopes, _FIT_KEY))

    offsets = with_columns(
        spread_join(ranked_points, fits, _FIT_KEY, "inner"), offset="y - slope * x"
    )
    intercepts = exact_median(
        aggregate_by(offsets, [*_FIT_KEY, "offset"], n="count(*)"),
        _FIT_KEY,
        "offset",
        "n",
    )
    output_columns = "n_samples", "typical_ratio", "slope", "median AS intercept"
    return fits.join(intercepts, _FIT_KEY).selectExpr(*_FIT_KEY, *output_columns)
