"""Laboratory workload and ingestion volume metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fumetrace.distributed.joins import filter_without_pushdown
from fumetrace.functions.formulas import (
    with_columns,
    aggregate_by,
    aggregate_with_subtotals,
)
from fumetrace.functions.times import month_start, year_month
from fumetrace.operators.roles import field_samples

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def count_distinct_samples(lines: DataFrame) -> DataFrame:
    """Estimate distinct sample and run counts per month and element, with subtotals.

    The input rows are scanned once and never shuffled: duplicates do not affect a HyperLogLog sketch,
    and subtotals are unions of the finest-grained sketches.
    """
    samples = filter_without_pushdown(
        field_samples(lines), "analyte IS NOT NULL", "analyte"
    )
    sketches = aggregate_by(
        with_columns(samples, month=month_start("measured_at")),
        ["month", "analyte"],
        samples=f"hll_sketch_agg(sample_id, {SKETCH_BITS})",
        runs=f"hll_sketch_agg(run_id, {SKETCH_BITS})",
    )
    return aggregate_with_subtotals(
        with_columns(sketches, year_month=year_month("month")),
        ["year_month", "analyte"],
        n_samples="hll_sketch_estimate(hll_union_agg(samples))",
        n_runs="hll_sketch_estimate(hll_union_agg(runs))",
    )


def summarize_daily_ingestion(
    clean_readings: DataFrame, late_after_hours: int = 24
) -> DataFrame:
    """Count ingested readings, distinct runs, missing masses and late arrivals per load date and role."""
    return aggregate_by(
        with_columns(clean_readings, load_date="date(loaded_at)"),
        ["load_date", "role"],
        n_readings="count(*)",
        n_runs="count(DISTINCT run_id)",
        n_without_mass="count_if(total_ug IS NULL)",
        n_late=f"count_if(loaded_at > measured_at + INTERVAL {late_after_hours} HOURS)",
    )
