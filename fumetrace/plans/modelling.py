"""Queries that fit a model to the archive.

Saved models and summaries go to `keep_in` if given, or to a scratch directory removed when the application exits.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fumetrace.analytics.exposures import get_latest_result_rows
from fumetrace.calculation import Calculation
from fumetrace.distributed.scratch import create_scratch_dir
from fumetrace.functions.formulas import text
from fumetrace.models.acceptance import detection_limits, robust_limits
from fumetrace.models.anomalies import score_runs
from fumetrace.models.censored import fit_censored_lognormal
from fumetrace.models.compliance import estimate_compliance
from fumetrace.models.dilution_need import score_registers, train_dilution_model
from fumetrace.models.emission_sources import apportion_sources
from fumetrace.models.method_comparison import build_comparison_points, fit_median_lines
from fumetrace.models.over_range import train_over_range_model
from fumetrace.models.profiles import cluster_profiles
from fumetrace.models.recovery_effects import fit_recovery_effects
from fumetrace.models.regressions import fit_drift, fit_interference
from fumetrace.models.spike_failure import train_spike_model
from fumetrace.rules import AIR_UNITS

# Drift is modelled in days since DRIFT_ORIGIN. Measurements from TEST_FROM onwards form the test set.
DRIFT_ORIGIN = date(2025, 1, 1)
TEST_FROM = date(2025, 10, 1)


def censored_exposure_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each element's exposure distribution, treating non-detects as left-censored at their limit."""
    return fit_censored_lognormal(Calculation.over(spark, folder).exposed)


def robust_recovery_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate outlier-resistant acceptance limits per medium and element from all archived spikes."""
    return robust_limits(Calculation.over(spark, folder).spikes)


def blank_detection_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate detection and quantitation limits from uncontaminated QC blanks, alongside the configured limits."""
    calculation = Calculation.over(spark, folder)
    return detection_limits(
        calculation.qc_blanks, calculation.archive["element_settings"]
    )


def recovery_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose recovery bias into instrument and digestion effects."""
    return fit_recovery_effects(Calculation.over(spark, folder).instrument_spikes)


def instrument_drift_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit long-term recovery drift per instrument and element, with a 30-day forecast."""
    return fit_drift(Calculation.over(spark, folder).instrument_spikes, DRIFT_ORIGIN)


def instrument_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate proportional and constant bias between instruments from samples measured on both."""
    calculation = Calculation.over(spark, folder)
    return fit_median_lines(
        build_comparison_points(
            calculation.masses, calculation.archive["instrument_runs"]
        )
    )


def iron_interference_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how much iron inflates one spectral line of an element relative to another."""
    candidates = Calculation.over(spark, folder).sample_readings
    return fit_interference(candidates, "Fe").withColumnRenamed(
        "coefficient", "iron_coefficient"
    )


def dilution_need_model(
    spark: SparkSession, folder: str, keep_in: str | None = None
) -> DataFrame:
    """Predict the probability that a sample exceeds the calibrated range, using only register features."""
    return train_dilution_model(
        Calculation.over(spark, folder), TEST_FROM, keep_in or create_scratch_dir(spark)
    )


def score_new_registers(
    spark: SparkSession, folder: str, keep_in: str | None = None
) -> DataFrame:
    """Train, save and reload the dilution model, then predict which samples in new registers need dilution."""
    calculation = Calculation.over(spark, folder)
    output_dir = keep_in or create_scratch_dir(spark)
    train_dilution_model(calculation, TEST_FROM, output_dir)
    return score_registers(
        calculation.archive["inbox_files"],
        calculation.archive["element_settings"],
        output_dir,
        output_dir,
    )


def spike_failure_model(
    spark: SparkSession, folder: str, keep_in: str | None = None
) -> DataFrame:
    """Predict the probability that a spike fails from the standards measured before it."""
    calculation = Calculation.over(spark, folder)
    return train_spike_model(
        calculation.spikes,
        calculation.lines,
        TEST_FROM,
        keep_in or create_scratch_dir(spark),
    )


def exposure_profile_clusters(
    spark: SparkSession, folder: str, keep_in: str | None = None
) -> DataFrame:
    """Cluster samples by metal composition to distinguish welding, galvanising and soldering."""
    return cluster_profiles(
        Calculation.over(spark, folder).exposed, keep_in or create_scratch_dir(spark)
    )


def run_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all runs by the anomaly score of their standards, spikes and blanks, even if every check passes."""
    return score_runs(Calculation.over(spark, folder))


def exposure_source_factors(
    spark: SparkSession, folder: str, keep_in: str | None = None
) -> DataFrame:
    """Apportion each sample's metals among a small number of learned emission sources."""
    return apportion_sources(
        Calculation.over(spark, folder).exposed, keep_in or create_scratch_dir(spark)
    )


def order_compliance_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability that workplace air is within its limit per order and element, including non-detects."""
    latest_results = get_latest_result_rows(
        Calculation.over(spark, folder).exposed, "order_id", "element_tlv_ratio"
    )
    return estimate_compliance(
        latest_results.filter(
            f"units = {text(AIR_UNITS)} AND result > 0 AND element_tlv_ratio > 0"
        )
    )


def over_range_estimates(
    spark: SparkSession, folder: str, keep_in: str | None = None
) -> DataFrame:
    """Predict a provisional mass and interval for each over-range reading, using a model trained on diluted reruns."""
    return train_over_range_model(
        Calculation.over(spark, folder), TEST_FROM, keep_in or create_scratch_dir(spark)
    )
