"""Queries for the exposure report and its intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fumetrace.calculation import Calculation
from fumetrace.distributed.scratch import create_scratch_dir
from fumetrace.jobs.report import store_report
from fumetrace.operators import (
    calibration,
    cleaning,
    limits,
    requests,
    rounding,
    selection,
    spikes,
)
from fumetrace.rules import USUAL
from fumetrace.schemas import REPORT_KEY
from fumetrace.sources.archive import Archive

_REGISTER_COLUMNS = """order_id method sample_number customer_sample_number requested_test is_blank matrix
    blank_corrected air_volume sampling_time""".split()
_READING_COLUMNS = "row_seq wavelength conc dilution prep_volume total_ug ceiling total_prep_volume measured_at".split()
_RESULT_ID_COLUMNS = (
    "run_id line_no analyte order_id matrix sample_number measured_at".split()
)
_LOW_STANDARD_COLUMNS = "sample_id nominal conc loq recovery".split()


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated, typed export rows with their mass and role."""
    return cleaning.clean_lines(Calculation.over(spark, folder).lines)


def clean_register(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated register rows, normalised for the report."""
    return Calculation.over(spark, folder).register


def calibration_ceilings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest concentration verified by a high standard, per run and element."""
    return Calculation.over(spark, folder).ceilings


def chosen_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Select the least diluted reading per sample and element after dropping over-range repeats."""
    chosen = Calculation.over(spark, folder).within_exports(
        lambda stages: stages.chosen
    )
    return chosen.selectExpr(*selection.MEASUREMENT_KEY, *_READING_COLUMNS)


def over_range_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find samples with no reading in the calibrated range, which the default report leaves unflagged or drops."""
    return Calculation.over(spark, folder).within_exports(
        lambda stages: selection.find_out_of_range(stages.candidates)
    )


def spike_recoveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each spike's blank-corrected recovery and whether it passed."""
    columns = (
        "run_id row_seq matrix analyte qc_blank_ug recovery passed measured_at".split()
    )
    return Calculation.over(spark, folder).spikes.selectExpr(*columns)


def qc_recovery_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recovery, bias and uncertainty per run, medium and element."""
    return spikes.qc_metrics(Calculation.over(spark, folder).recoveries)


def qc_blank_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return laboratory blank masses per run and element, pivoted by medium."""
    return spikes.pivot_qc_blanks(Calculation.over(spark, folder).qc_blanks)


def verification_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Check each element for drift between the start and end of its run."""
    return calibration.compare_verifications(Calculation.over(spark, folder).lines)


def low_standard_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each low standard verifies its element's quantitation limit."""
    scored = Calculation.over(spark, folder).low_standards
    return scored.selectExpr(
        "run_id", "row_seq", "analyte", *_LOW_STANDARD_COLUMNS, "acceptable"
    )


def best_low_standards(spark: SparkSession, folder: str) -> DataFrame:
    """Select the low standard that documents the quantitation limit, per run and element."""
    acceptable = calibration.filter_acceptable_low_standards(
        Calculation.over(spark, folder).low_standards
    )
    return calibration.choose_best_low_standard(
        acceptable.selectExpr("run_id", "analyte", "row_seq", *_LOW_STANDARD_COLUMNS)
    )


def sample_masses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registered sample's uncorrected mass per element, with its run's QC metrics and its limits."""
    qc_and_limit_columns = "recovery qc_uncertainty qc_bias qc_passed loq_type tlv_type tlv loq loq_per_sample not_detected".split()
    masses = limits.classify_media(Calculation.over(spark, folder).masses)
    id_columns = ["run_id", "line_no", "analyte", "test_name"]
    return masses.selectExpr(
        *id_columns, *_REGISTER_COLUMNS, *_READING_COLUMNS, *qc_and_limit_columns
    )


def field_blank_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return field blank results in mg per sample, screened for contamination."""
    columns = "total_ug loq_per_sample not_detected screen_failed screened_ug result units".split()
    return Calculation.over(spark, folder).field_blanks.selectExpr(
        *_RESULT_ID_COLUMNS, *columns
    )


def chosen_field_blanks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the field blank used to correct each order, per medium and element."""
    columns = """run_id order_id matrix analyte n_blanks blank_line_no blank_sample_number blank_ug blank_failed
        loq_per_sample""".split()
    return Calculation.over(spark, folder).chosen_blanks.selectExpr(*columns)


def exposed_sample_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return exposed sample results, corrected for blank and recovery, censored and compared with exposure limits."""
    columns = """sampling_time total_ug qc_passed tlv loq_per_sample not_detected blank_ug blank_failed
        blank_corrected_ug qc_corrected_ug sample_bias sample_uncertainty element_tlv_ratio result units""".split()
    return Calculation.over(spark, folder).exposed.selectExpr(
        *_RESULT_ID_COLUMNS, *columns
    )


def exposure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the quality-controlled report of element and compound exposures for all runs."""
    return store_report(Archive(spark, folder), create_scratch_dir(spark))


def strict_exposure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report with all four `Rules.strict` rules enabled."""
    columns = """sample_number is_blank over_range total_ug blank_ug blank_failed loq_per_sample not_detected
        result units tlv tlv_ratio""".split()
    return Calculation.over(spark, folder, USUAL.strict()).report.selectExpr(
        *REPORT_KEY, *columns
    )


def rounded_report(spark: SparkSession, folder: str) -> DataFrame:
    """Format report values as strings with two significant figures, as delivered to customers."""
    passthrough_columns = [*REPORT_KEY, "sample_number", "not_detected", "units"]
    report = Calculation.over(spark, folder).report.selectExpr(
        *passthrough_columns, *rounding.REPORT_TEXT_COLUMNS
    )
    return rounding.round_report(report).drop(*rounding.REPORT_TEXT_COLUMNS)


def requested_test_results(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the report to the element, compound or panel that each customer requested."""
    calculation = Calculation.over(spark, folder)
    columns = """order_id sample_number customer_sample_number requested_test matched_as not_detected result units
        tlv_ratio""".split()
    return requests.match_requested_results(
        calculation.report, calculation.request_catalog
    ).selectExpr(*REPORT_KEY, *columns)
