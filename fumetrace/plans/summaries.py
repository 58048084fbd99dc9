"""Queries that summarise exposures and QC metrics across the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fumetrace.analytics import exposures, qc_history, uncertainty, workload
from fumetrace.calculation import Calculation
from fumetrace.schemas import REPORT_KEY


def latest_sample_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest result per sample and element across reanalyses, with the result it supersedes."""
    return exposures.get_latest_results(Calculation.over(spark, folder).exposed)


def top_exposures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 highest current results per element, separately for air and wipe samples."""
    return exposures.get_top_results(Calculation.over(spark, folder).exposed)


def limit_exceedances(spark: SparkSession, folder: str) -> DataFrame:
    """Find results that exceed their exposure limit, or may do so given their uncertainty or quantitation limit."""
    columns = "order_id sample_number result units tlv_ratio lower_ratio upper_ratio verdict".split()
    return exposures.classify_exceedances(
        Calculation.over(spark, folder).report
    ).selectExpr(*REPORT_KEY, *columns)


def order_exposure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute occupational hygiene summary statistics per order and element."""
    return Calculation.over(spark, folder).within_runs(
        lambda stages: exposures.summarize_orders(stages.exposed)
    )


def mixture_exposure_index(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each air sample's exposure-to-limit ratios to find mixtures over the limit even when no single metal is."""
    return Calculation.over(spark, folder).within_runs(
        lambda stages: exposures.compute_mixture_exposure(stages.exposed)
    )


def exceedance_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate detections and exceedances by month, sample type and element, with all subtotals."""
    return exposures.roll_up_exceedances(Calculation.over(spark, folder).exposed)


def exposure_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of all results per element, as a baseline for new samples."""
    return exposures.estimate_percentiles(Calculation.over(spark, folder).exposed)


def element_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Find correlated metals in air samples, so that one can serve as a marker for another."""
    return exposures.correlate_elements(Calculation.over(spark, folder).exposed)


def distinct_sample_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct counts of samples and runs per month and element, for workload planning."""
    return workload.count_distinct_samples(Calculation.over(spark, folder).lines)


def historical_bias_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bias and uncertainty over a rolling 90-day window of each instrument's spikes, instead of per run."""
    return qc_history.compute_rolling_bias_uncertainty(
        Calculation.over(spark, folder).instrument_spikes
    )


def historical_control_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each spike with control limits from its instrument's earlier spikes, and track consecutive failures."""
    return qc_history.build_control_chart(
        Calculation.over(spark, folder).instrument_spikes
    )


def field_blank_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise monthly field blank contamination per medium and element."""
    return qc_history.summarize_monthly_blank_contamination(
        Calculation.over(spark, folder).field_blanks
    )


def result_uncertainty_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each detected result's expanded uncertainty, with its repeatability, blank and recovery components."""
    return uncertainty.compute_uncertainty_budget(Calculation.over(spark, folder))
