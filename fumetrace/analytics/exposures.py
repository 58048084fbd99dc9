"""Occupational hygiene analytics over exposure results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fumetrace.distributed.joins import (
    filter_without_pushdown,
    first_per_group,
    last_per_group,
    aggregate_colocated,
)
from fumetrace.distributed.pair_moments import (
    build_feature_vectors,
    compute_pair_moments,
)
from fumetrace.functions.formulas import (
    with_columns,
    aggregate_by,
    aggregate_with_subtotals,
    text,
)
from fumetrace.functions.times import month_start, year_month
from fumetrace.operators.blanks import IS_EXPOSED
from fumetrace.operators.exposure import IS_ABOVE_LIMIT
from fumetrace.rules import AIR_UNITS

SHIFT_MINUTES = 480
PERCENTILES = (50, 90, 95, 99)

_SAMPLE_ANALYTE_KEY = ["sample_number", "analyte"]
_IS_DETECTED_IN_AIR = f"units = {text(AIR_UNITS)} AND NOT not_detected"
_SAMPLED_MINUTES = "if(sampling_time > 0, sampling_time, NULL)"


def _select_dated_results(exposed: DataFrame, *extra_cols: str) -> DataFrame:
    columns = [
        "run_id",
        "line_no",
        "measured_at",
        "result",
        "units",
        "not_detected",
        *extra_cols,
    ]
    return exposed.filter("result IS NOT NULL").selectExpr(
        *_SAMPLE_ANALYTE_KEY, *columns
    )


def get_latest_results(exposed: DataFrame) -> DataFrame:
    """Return the latest result for each sample and element, along with the previous result it supersedes.

    If a sample appears on multiple lines of a run's register, the first line with a result is used.
    """
    per_run = first_per_group(
        _select_dated_results(exposed), [*_SAMPLE_ANALYTE_KEY, "run_id"], ["line_no"]
    )
    recency_window = "OVER (PARTITION BY sample_number, analyte ORDER BY measured_at DESC, run_id DESC)"
    # Spark applies the rank limit before the shuffle, so each map task emits at most two rows per key.
    latest_two = with_columns(per_run, age=f"row_number() {recency_window}").filter(
        "age <= 2"
    )
    previous_exprs = {
        f"previous_{name}": f"lead({name}) {recency_window}"
        for name in ("run_id", "result", "units")
    }
    return (
        with_columns(latest_two, **previous_exprs)
        .filter("age = 1")
        .join(
            aggregate_by(per_run, _SAMPLE_ANALYTE_KEY, n_runs="count(result)"),
            _SAMPLE_ANALYTE_KEY,
            "left",
        )
        .selectExpr(
            *_SAMPLE_ANALYTE_KEY,
            "n_runs",
            "run_id",
            "result",
            "units",
            "not_detected",
            *previous_exprs,
        )
    )


def get_latest_result_rows(exposed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the source row for each result of `get_latest_results`, including `extra_cols`."""
    return last_per_group(
        _select_dated_results(exposed, *extra_cols),
        _SAMPLE_ANALYTE_KEY,
        ["measured_at", "run_id", "~line_no"],
    )


def get_top_results(exposed: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` highest detected results per element and units, using each sample's latest result.

    Each map task shuffles only its local top N.
    """
    latest_results = get_latest_result_rows(exposed)
    rank_expr = "row_number() OVER (PARTITION BY analyte, units ORDER BY result DESC, sample_number)"
    return (
        latest_results.filter("NOT not_detected AND result > 0")
        .selectExpr(
            "analyte",
            "units",
            f"{rank_expr} AS place",
            "sample_number",
            "run_id",
            "result",
        )
        .filter(f"place <= {top_n}")
    )


def classify_exceedances(report: DataFrame) -> DataFrame:
    """Return exposed rows that exceed their limit, may exceed it within uncertainty, or have an LOQ above it."""
    classified = with_columns(
        report.filter(IS_EXPOSED),
        lower_ratio="tlv_ratio * (1 - coalesce(qc_uncertainty, 0))",
        upper_ratio="tlv_ratio * (1 + coalesce(qc_uncertainty, 0))",
        verdict="""CASE
            WHEN not_detected THEN if(tlv_ratio > 1, 'loq_above_limit', NULL)
            WHEN lower_ratio > 1 THEN 'above'
            WHEN upper_ratio > 1 THEN 'possibly_above' END""",
    )
    return filter_without_pushdown(classified, "verdict IS NOT NULL", "verdict")


def summarize_orders(exposed: DataFrame) -> DataFrame:
    """Aggregate positive results per order, element and units. Non-detects are included at their reported value."""
    return aggregate_colocated(
        exposed.filter("result > 0"),
        ["run_id", "order_id", "analyte", "units"],
        n_results="count(*)",
        n_detected="count_if(NOT not_detected)",
        n_above=f"count_if({IS_ABOVE_LIMIT})",
        max_result="max(result)",
        mean_result="avg(result)",
        geometric_mean="exp(avg(ln(result)))",
        geometric_sd="exp(stddev_samp(ln(result)))",
        time_weighted_mean=f"try_divide(sum(result * {_SAMPLED_MINUTES}), sum({_SAMPLED_MINUTES}))",
    )


def compute_mixture_exposure(exposed: DataFrame) -> DataFrame:
    """Compute the sum and maximum of the detected elements' result-to-limit ratios for each air sample."""
    sample_key = ["run_id", "line_no", "sample_number"]
    return aggregate_colocated(
        exposed.filter(f"{_IS_DETECTED_IN_AIR} AND element_tlv_ratio > 0"),
        [*sample_key, "sampling_time"],
        n_elements="count(*)",
        mixture_index="sum(element_tlv_ratio)",
        leading_analyte="min(struct(-element_tlv_ratio, analyte)).analyte",
        leading_ratio="max(element_tlv_ratio)",
    ).selectExpr(
        "* EXCEPT (sampling_time)",
        f"mixture_index * {_SAMPLED_MINUTES} / {SHIFT_MINUTES} AS shift_index",
        "mixture_index > 1 AND leading_ratio <= 1 AS mixture_only",
    )


def roll_up_exceedances(exposed: DataFrame) -> DataFrame:
    """Compute exact exceedance counts by month, units and element, with all subtotals.

    Rows are pre-aggregated per order before the cube.
    """
    per_order = aggregate_by(
        with_columns(
            exposed.filter("element_tlv_ratio IS NOT NULL"),
            month=month_start("measured_at"),
        ),
        ["month", "units", "analyte", "order_id"],
        results="count(*)",
        detected="count_if(NOT not_detected)",
        above=f"count_if({IS_ABOVE_LIMIT})",
    )
    return aggregate_with_subtotals(
        with_columns(per_order, year_month=year_month("month")),
        ["year_month", "units", "analyte"],
        n_results="sum(results)",
        n_orders="count(DISTINCT order_id)",
        n_detected="sum(detected)",
        n_above="sum(above)",
        above_share="sum(above) / sum(results)",
    )


def estimate_percentiles(exposed: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate percentiles of positive results per element and units, with rank error at most 1 / `accuracy`."""
    quantiles = ", ".join(str(percentile / 100) for percentile in PERCENTILES)
    aggregated = aggregate_by(
        exposed.filter("result > 0"),
        ["analyte", "units"],
        n_results="count(*)",
        max_result="max(result)",
        found=f"percentile_approx(result, array({quantiles}), {accuracy})",
    )
    percentile_exprs = {
        f"p{percentile}": f"found[{index}]"
        for index, percentile in enumerate(PERCENTILES)
    }
    return with_columns(aggregated, **percentile_exprs).drop("found")


def correlate_elements(exposed: DataFrame, min_samples: int = 10) -> DataFrame:
    """Compute the correlation of log results for each element pair, over air samples where both were detected."""
    sample_key = ["run_id", "line_no"]
    detected = exposed.filter(f"{_IS_DETECTED_IN_AIR} AND result > 0")
    vectors = build_feature_vectors(
        detected.selectExpr(*sample_key, "analyte AS feature", "ln(result) AS value"),
        sample_key,
    )
    return (
        compute_pair_moments(vectors)
        .filter(f"n >= {min_samples}")
        .selectExpr(
            "first AS analyte_a",
            "second AS analyte_b",
            "n AS n_samples",
            "correlation AS log_correlation",
            "exp(mean_x - mean_y) AS typical_ratio",
        )
    )
