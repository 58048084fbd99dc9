"""Estimate provisional masses for readings above the calibrated range, using a model trained on diluted reruns.

A detector under-reads more as the signal grows, so the log ratio of true to measured mass is modelled as
proportional to the measured concentration. Each element's slope is fitted by least absolute deviations,
which is robust to dilution errors, and shrunk toward the pooled slope of all elements.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from fumetrace import schemas
from fumetrace.calculation import Calculation, CalculationStages
from fumetrace.distributed.joins import spread_join
from fumetrace.distributed.scratch import materialize
from fumetrace.distributed.series import exact_median, add_row_numbers
from fumetrace.functions.formulas import (
    clamp,
    with_columns,
    double_literal,
    aggregate_by,
)
from fumetrace.functions.times import day_start
from fumetrace.models.classifier import MODEL_NAME, QUALITY_NAME
from fumetrace.operators.cleaning import LINE_KEY
from fumetrace.operators.selection import IS_OVER_RANGE, MEASUREMENT_KEY
from fumetrace.schemas import DOUBLE, TEXT
from fumetrace.sources.filesystem import publish

# The row with a null analyte holds the fallback slope. The interval bounds are log offsets from the estimate.
MODEL_SCHEMA = schemas.table(analyte=TEXT, slope=DOUBLE, below=DOUBLE, above=DOUBLE)
ESTIMATE_COLUMNS = ("estimated_ug", "lower_ug", "upper_ug")

# Each tail of the interval excludes one in this many reruns. With too few reruns, each side spans a factor of two.
_TAIL_DIVISOR = 20
_FALLBACK_LOG_MARGIN = "ln(2)"
# Concentrations are in ug/mL. The pooled slope has the weight of one reading at _PRIOR_CONC. Readings above
# _SATURATED_CONC are treated as saturated, so their correction and weight are capped at that concentration.
_PRIOR_CONC, _SATURATED_CONC = 200, 2000
_SIGNAL_EXPR = f"least(conc, {_SATURATED_CONC})"


def over_range_readings(stages: CalculationStages) -> DataFrame:
    """Return the deduplicated, complete sample readings that exceed their ceiling and have a positive mass."""
    columns = "sample_number analyte wavelength conc total_prep_volume total_ug measured_at".split()
    return stages.distinct_lines(
        stages.candidates.filter(f"{IS_OVER_RANGE} AND total_ug > 0"), *columns
    )


def _with_reruns(stages: CalculationStages) -> DataFrame:
    """Return the over-range readings with `rerun_total_ug`, the mass of the reported reading at the same wavelength.

    The column is null unless the reported reading is more dilute and has a positive mass.
    """
    join_key = [*MEASUREMENT_KEY, "wavelength"]
    reruns = stages.chosen.selectExpr(
        *join_key, "total_prep_volume AS rerun_volume", "total_ug AS rerun_ug"
    )
    joined = spread_join(over_range_readings(stages), reruns, join_key)
    return with_columns(
        joined,
        rerun_total_ug="if(rerun_volume > total_prep_volume AND rerun_ug > 0, rerun_ug, NULL)",
    )


def _log_correction(slope_expr: str) -> str:
    return clamp(f"{slope_expr} * {_SIGNAL_EXPR}", "-ln(10)", "ln(10)")


def _fit(train_df: DataFrame) -> DataFrame:
    """Fit the model and return it with the columns of `MODEL_SCHEMA`.

    For a line through the origin, the least absolute deviations slope is a weighted median of the per-point slopes.
    """
    points = with_columns(
        train_df.filter("conc > 0"),
        shortfall="ln(rerun_total_ug) - ln(total_ug)",
        slope=f"shortfall / {_SIGNAL_EXPR}",
        weight=f"ceil({_SIGNAL_EXPR})",
    ).filter("abs(slope) < double('inf')")
    with_pooled_group = points.selectExpr(
        "explode(array(analyte, NULL)) AS analyte", "slope", "weight"
    )
    slope_weights = aggregate_by(
        with_pooled_group, ["analyte", "slope"], weight="sum(weight)"
    )
    medians = materialize(exact_median(slope_weights, ["analyte"], "slope", "weight"))
    (pooled_slope,) = (
        medians.filter("analyte IS NULL").selectExpr("nvl(max(median), 0)").first()
    )
    shrinkage_weights = aggregate_by(
        points,
        ["analyte"],
        trust=f"1 - {_PRIOR_CONC**2} / (sum(weight * weight) + {_PRIOR_CONC**2})",
    )
    shrunk_slope_expr = (
        f"trust * median + (1 - trust) * {double_literal(pooled_slope)} AS slope"
    )
    slopes = medians.join(shrinkage_weights, "analyte").selectExpr(
        "analyte", shrunk_slope_expr
    )

    fitted = spread_join(points.drop("slope"), slopes, ["analyte"])
    residuals = fitted.selectExpr(
        f"shortfall - {_log_correction('slope')} AS error", *LINE_KEY
    )
    tail_rank_expr = f"(length + 1) DIV {_TAIL_DIVISOR}"
    lower_offset, upper_offset = aggregate_by(
        add_row_numbers(residuals, [], residuals.columns),
        [],
        below=f"least(nvl(max(error) FILTER (WHERE position = {tail_rank_expr}), -{_FALLBACK_LOG_MARGIN}), 0)",
        above=f"greatest(nvl(max(error) FILTER (WHERE position = length + 1 - {tail_rank_expr}), {_FALLBACK_LOG_MARGIN}), 0)",
    ).first()
    fallback_df = train_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "NULL", double_literal(pooled_slope)
    )
    return with_columns(
        slopes.union(fallback_df),
        below=double_literal(lower_offset),
        above=double_literal(upper_offset),
    )


def estimate_masses(readings: DataFrame, folder: str) -> DataFrame:
    """Add `ESTIMATE_COLUMNS` (the estimate and its 90% interval) to over-range readings, using the model in `folder`.

    Only `analyte`, `conc` and `total_ug` are used, so a run can be scored before any sample is diluted.
    """
    model = readings.sparkSession.read.schema(MODEL_SCHEMA).json(
        f"{folder}/{MODEL_NAME}"
    )
    fallback_row = model.filter("analyte IS NULL").first()
    return with_columns(
        spread_join(readings, model.select("analyte", "slope"), ["analyte"]),
        estimated_ug=f"total_ug * exp({_log_correction(f'nvl(slope, {double_literal(fallback_row.slope)})')})",
        lower_ug=f"estimated_ug * exp({double_literal(fallback_row.below)})",
        upper_ug=f"estimated_ug * exp({double_literal(fallback_row.above)})",
    ).drop("slope")


def train_over_range_model(
    calculation: Calculation, test_from: date, folder: str
) -> DataFrame:
    """Train on the reruns of readings before `test_from`, and return every over-range reading with its estimates.

    The model and its test set metrics (error and interval coverage) are saved in `folder`.
    """
    spark = calculation.archive.spark
    is_test = f"measured_at >= {day_start(test_from)}"
    examples = materialize(
        with_columns(calculation.within_exports(_with_reruns), is_test=is_test)
    )
    publish(
        spark,
        folder,
        MODEL_NAME,
        _fit(examples.filter("rerun_total_ug IS NOT NULL AND NOT is_test")).write.json,
    )
    predictions = estimate_masses(examples, folder)
    metrics = aggregate_by(
        predictions.filter("rerun_total_ug IS NOT NULL AND is_test"),
        [],
        n_tested="count(*)",
        median_log_error="percentile_approx(abs(ln(estimated_ug / rerun_total_ug)), 0.5)",
        uncorrected_log_error="percentile_approx(abs(ln(total_ug / rerun_total_ug)), 0.5)",
        coverage="avg(int(rerun_total_ug BETWEEN lower_ug AND upper_ug))",
    )
    publish(spark, folder, QUALITY_NAME, metrics.write.json)
    return predictions.select(
        *LINE_KEY,
        "sample_number",
        "analyte",
        "total_ug",
        "rerun_total_ug",
        "is_test",
        *ESTIMATE_COLUMNS,
    )
