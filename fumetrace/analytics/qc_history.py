"""Time series of quality control metrics across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fumetrace.distributed.joins import spread_join
from fumetrace.distributed.scratch import materialize
from fumetrace.distributed.series import RunningAggregate, exact_median, scan_series
from fumetrace.functions.formulas import with_columns, double_literal, aggregate_by
from fumetrace.functions.times import month_start
from fumetrace.rules import USUAL, Rules

QC_SERIES_KEY = ("instrument_id", "matrix", "analyte")
CONTROL_SIGMAS = 3

_SERIES_PARTITION_CLAUSE = f"PARTITION BY {', '.join(QC_SERIES_KEY)}"


def compute_rolling_bias_uncertainty(
    spikes: DataFrame, rules: Rules = USUAL, lookback_days: int = 90
) -> DataFrame:
    """Compute bias and uncertainty over the preceding `lookback_days` for each QC series and day with spikes.

    Spikes are pre-aggregated by day, so each window partition has at most one row per date.
    """
    daily_stats = aggregate_by(
        with_columns(spikes, qc_date="date(measured_at)", bias="qc_factor - 1"),
        [*QC_SERIES_KEY, "qc_date"],
        n="count(bias)",
        total="sum(bias)",
        squares="sum(bias * bias)",
        lowest="min(bias)",
        highest="max(bias)",
    )
    window = f"OVER ({_SERIES_PARTITION_CLAUSE} ORDER BY unix_date(qc_date) RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING)"
    rolling_stats = with_columns(
        daily_stats,
        **{name: f"sum({name}) {window}" for name in ("n", "total", "squares")},
        varies=f"min(lowest) {window} < max(highest) {window}",
    )
    stddev_expr = (
        "sqrt(try_divide(if(varies, greatest(squares - total * qc_bias, 0), 0), n - 1))"
    )
    return rolling_stats.selectExpr(
        *QC_SERIES_KEY,
        "qc_date",
        "coalesce(n, 0) AS n_history",
        "try_divide(total, n) + 1 AS mean_recovery",
        "try_divide(total, n) AS qc_bias",
        f"try_divide({double_literal(rules.coverage_factor)} * {stddev_expr}, mean_recovery) AS qc_uncertainty",
    )


def _compute_rolling_baselines(
    passed_spikes: DataFrame, window_size: int, stretch: int
) -> DataFrame:
    """Compute statistics over the `window_size` passed spikes ending at each position `n_passed` in a series.

    Long series are split into buckets of `stretch` rows. The spikes just before each bucket are
    replicated into it so that its windows are complete.
    """
    bucket_expr = f"n_passed DIV {stretch}"
    replicated = with_columns(
        passed_spikes,
        stretch=f"explode(sequence({bucket_expr}, (n_passed + {window_size - 1}) DIV {stretch}))",
    )
    window = f"OVER ({_SERIES_PARTITION_CLAUSE}, stretch ORDER BY n_passed ROWS {window_size - 1} PRECEDING)"
    stat_exprs = {
        "n_baseline": f"count(*) {window}",
        # Clamp the mean: floating-point error could otherwise put identical values outside their own control limits.
        "center": f"greatest(min(recovery) {window}, least(avg(recovery) {window}, max(recovery) {window}))",
        "deviation": f"stddev_samp(recovery) {window}",
    }
    baselines = with_columns(replicated, **stat_exprs).filter(
        f"stretch = {bucket_expr}"
    )
    return baselines.selectExpr(
        *QC_SERIES_KEY, "n_passed", *stat_exprs, "n_failed AS failed_earlier"
    )


def build_control_chart(
    spikes: DataFrame,
    baseline_size: int = 20,
    min_baseline_size: int = 5,
    stretch: int = 4096,
) -> DataFrame:
    """Compare each spike with control limits from its series' latest passed spikes, and count consecutive failures.

    Running counts of the passes and failures before each spike turn the baseline lookup into an equi-join.
    """
    order_cols = ["measured_at", "run_id", "row_seq"]
    points = spikes.filter("recovery IS NOT NULL").selectExpr(
        *QC_SERIES_KEY, *order_cols, "recovery", "passed"
    )
    count_aggs = {
        "n_passed": RunningAggregate("sum", "int(passed)"),
        "n_failed": RunningAggregate("sum", "int(NOT passed)"),
    }
    with_counts = materialize(
        scan_series(points, QC_SERIES_KEY, order_cols, **count_aggs).fillna(
            0, subset=list(count_aggs)
        )
    )
    baselines = _compute_rolling_baselines(
        with_columns(with_counts.filter("passed"), n_passed="n_passed + 1"),
        baseline_size,
        stretch,
    )
    return spread_join(with_counts, baselines, [*QC_SERIES_KEY, "n_passed"]).selectExpr(
        "run_id",
        "row_seq",
        *QC_SERIES_KEY,
        "recovery",
        f"if(n_baseline >= {min_baseline_size}, center, NULL) AS center_line",
        f"center_line - {CONTROL_SIGMAS} * deviation AS lower_limit",
        f"center_line + {CONTROL_SIGMAS} * deviation AS upper_limit",
        "recovery < lower_limit OR recovery > upper_limit AS out_of_control",
        "if(passed, 0, n_failed + 1 - coalesce(failed_earlier, 0)) AS failure_streak",
    )


def summarize_monthly_blank_contamination(field_blanks: DataFrame) -> DataFrame:
    """Compute the failure rate and exact median mass of field blanks per matrix, element and month."""
    group_key = ["matrix", "analyte", "month_start"]
    blanks = with_columns(
        field_blanks.filter("matrix IS NOT NULL"),
        month_start=month_start("measured_at"),
    )
    mass_counts = materialize(
        aggregate_by(
            blanks,
            [*group_key, "total_ug"],
            n="count(*)",
            failed="count_if(screen_failed)",
        )
    )
    rates = aggregate_by(
        mass_counts,
        group_key,
        n_blanks="sum(n)",
        n_failed="sum(failed)",
        failure_rate="sum(failed) / sum(n)",
    )
    medians = exact_median(
        mass_counts.drop("failed"), group_key, "total_ug", "n"
    ).withColumnRenamed("median", "median_ug")
    window = "OVER (PARTITION BY matrix, analyte ORDER BY month_start)"
    is_consecutive_month = f"lag(month_start) {window} = add_months(month_start, -1)"
    return with_columns(
        rates.join(medians, group_key),
        previous_failure_rate=f"if({is_consecutive_month}, lag(failure_rate) {window}, NULL)",
    )
