"""Audit queries for data that the report drops, duplicates or does not validate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fumetrace.audits import clocks, hindsight, lines, measurements, register, release
from fumetrace.calculation import Calculation
from fumetrace.distributed.scratch import create_scratch_dir
from fumetrace.jobs.lineage import Lineage
from fumetrace.jobs.report import validate_runs
from fumetrace.operators.requests import find_unfulfilled_lines
from fumetrace.sources.archive import Archive


def run_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Check each run for unparseable cells and missing or duplicate standards, blanks, settings and register data."""
    return validate_runs(Archive(spark, folder), create_scratch_dir(spark))


def reading_dispositions(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each sample reading was reported, or the reason it was excluded."""
    return Calculation.over(spark, folder).within_runs(lines.trace_readings)


def frequent_ignored_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent solution names that the report ignores, such as misspelt standards."""
    return lines.find_frequent_ignored_names(Calculation.over(spark, folder).lines)


def register_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find samples dropped or duplicated by the export-to-register join, and suggest corrections for typos."""
    calculation = Calculation.over(spark, folder)
    return register.reconcile_sample_numbers(
        calculation.archive["readings"], calculation.register
    )


def orders_without_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose results are null because a field blank is missing, and flag whether one was submitted."""
    calculation = Calculation.over(spark, folder)
    return register.find_uncorrected_orders(calculation.exposed, calculation.register)


def linked_run_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group runs that are connected by reanalysed orders."""
    return register.group_linked_runs(Archive(spark, folder)["sample_logins"])


def unfulfilled_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Find exposed samples whose requested element, compound or panel was not fully reported."""
    calculation = Calculation.over(spark, folder)
    return find_unfulfilled_lines(
        calculation.register, calculation.report, calculation.request_catalog
    )


def verification_brackets(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the verification standards before and after each selected reading agree."""
    return Calculation.over(spark, folder).within_exports(measurements.bracket_readings)


def carryover_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Find low sample readings taken immediately after an over-range solution."""
    return Calculation.over(spark, folder).within_exports(measurements.find_carryover)


def dilution_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether a sample's diluted rerun gives the same mass as the reported reading."""
    return Calculation.over(spark, folder).within_exports(
        measurements.compare_dilutions
    )


def spectral_line_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether an element's spectral lines agree within each measured solution."""
    calculation = Calculation.over(spark, folder)
    return measurements.compare_spectral_lines(
        calculation.sample_readings, calculation.limits
    )


def replicate_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate precision per instrument and element on real samples, which spikes cannot measure."""
    calculation = Calculation.over(spark, folder)
    instrument_runs = calculation.archive["instrument_runs"]
    return measurements.pool_replicates(
        calculation.within_exports(measurements.replicate_sets), instrument_runs
    )


def run_qc_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise all quality checks in one row per run."""
    return release.build_scorecard(Calculation.over(spark, folder))


def unverified_non_detects(spark: SparkSession, folder: str) -> DataFrame:
    """Find non-detect results whose quantitation limit was not verified by a low standard."""
    calculation = Calculation.over(spark, folder)
    return release.find_unverified_limits(
        calculation.exposed, calculation.low_standards
    )


def correction_dependent_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find results that are above or within their limit only because of the blank or recovery correction."""
    return release.find_correction_dependent_verdicts(
        Calculation.over(spark, folder).exposed
    )


def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Select a reproducible random 5% of each run's reported samples for a second analyst to recalculate."""
    return release.sample_for_recalculation(Calculation.over(spark, folder).exposed)


def strict_rules_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the archived verdicts that would change under the strict reporting rules."""
    baseline = Calculation.over(spark, folder)
    return release.compare_verdicts(baseline, baseline.rules.strict())


def qc_failure_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Find results measured around two or more consecutive spike failures on an instrument, across runs."""
    return hindsight.find_results_to_recall(Calculation.over(spark, folder))


def results_as_first_known(spark: SparkSession, folder: str) -> DataFrame:
    """Return each result as of its first reading's arrival, and whether late-arriving rows changed its verdict."""
    return hindsight.compare_first_and_final_results(Calculation.over(spark, folder))


def result_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the results and orders that depend on each reading, blank, spike and standard, using stored lineage."""
    return Lineage.store(
        Calculation.over(spark, folder), create_scratch_dir(spark)
    ).usage()


def instrument_clock_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Split runs into continuous time segments, flagging clock rollbacks and overlapping runs on an instrument."""
    archive = Archive(spark, folder)
    return clocks.audit_clocks(archive["readings"], archive["instrument_runs"])
