"""One worksheet per calculation step, for verifying a result by hand.

Each worksheet is named after its step and shows the step's inputs alongside its outputs for the whole
archive. Steps whose output is already a `reporting` table have no separate worksheet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fumetrace.calculation import Calculation
from fumetrace.distributed.runs import distinct_colocated
from fumetrace.functions.formulas import with_columns
from fumetrace.operators import (
    blanks,
    calibration,
    cleaning,
    compounds,
    exposure,
    limits,
    roles,
    selection,
    spikes,
)
from fumetrace.schemas import EXPORT_HEADERS, REPORT_KEY
from fumetrace.sources.archive import Archive

_RESULT_KEY = ("run_id", "line_no", "analyte")


def _readings_with_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.whitespace_to_null(Archive(spark, folder)["readings"])


def _select_line_columns(lines: DataFrame, columns: str) -> DataFrame:
    return cleaning.distinct_lines(lines, *columns.split())


def _select_control_columns(controls: DataFrame, columns: str) -> DataFrame:
    return controls.selectExpr(*cleaning.LINE_KEY, *columns.split())


def _select_result_columns(results: DataFrame, columns: str) -> DataFrame:
    return results.selectExpr(*_RESULT_KEY, *columns.split())


def _clean_lines_for_role(
    role_filter: Callable[[DataFrame], DataFrame], spark: SparkSession, folder: str
) -> DataFrame:
    return cleaning.clean_lines(role_filter(Calculation.over(spark, folder).lines))


def _in_range_readings(spark: SparkSession, folder: str) -> DataFrame:
    return selection.drop_over_range(
        selection.flag_repeat_readings(Calculation.over(spark, folder).candidates)
    )


def whitespace_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw values of each export line, with missing values as null."""
    return cleaning.distinct_lines(_readings_with_nulls(spark, folder), *EXPORT_HEADERS)


def default_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the two volume columns of each export line, with missing values defaulted to 1."""
    return _select_line_columns(
        cleaning.default_volumes(_readings_with_nulls(spark, folder)),
        "diluted_to_vol sample_prep_vol",
    )


def cast_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numeric values parsed from each export line."""
    return _select_line_columns(
        Calculation.over(spark, folder).lines,
        "wavelength conc dilution prep_volume nominal",
    )


def normalize_analyte(spark: SparkSession, folder: str) -> DataFrame:
    """Return each export line's raw analyte label and the element parsed from it."""
    labelled_df = with_columns(
        _readings_with_nulls(spark, folder), label="analyte_name"
    )
    return _select_line_columns(
        cleaning.normalize_analyte(labelled_df), "label analyte"
    )


def total_mass(spark: SparkSession, folder: str) -> DataFrame:
    """Return each export line's total mass and the three factors it is computed from."""
    return _select_line_columns(
        Calculation.over(spark, folder).lines, "dilution prep_volume conc total_ug"
    )


def decode_qc_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the collection medium parsed from the sample ID of each spike and QC blank."""
    return _select_line_columns(
        Calculation.over(spark, folder).lines.filter("qc_matrix IS NOT NULL"),
        "sample_id qc_matrix",
    )


def field_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned readings of customer samples."""
    return _clean_lines_for_role(roles.field_samples, spark, folder)


def high_standards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned readings of high standards."""
    return _clean_lines_for_role(roles.high_standards, spark, folder)


def low_standards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned readings of low standards."""
    return _clean_lines_for_role(roles.low_standards, spark, folder)


def qc_blanks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned readings of QC blanks."""
    return _clean_lines_for_role(roles.qc_blanks, spark, folder)


def qc_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned readings of QC spikes."""
    return _clean_lines_for_role(roles.qc_spikes, spark, folder)


def verification_standards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned readings of opening and closing verification standards."""
    return _clean_lines_for_role(roles.verification_standards, spark, folder)


def score_high_standards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each high standard's recovery and its candidate ceiling value."""
    scored_df = Calculation.over(spark, folder).high_standards
    return _select_control_columns(
        scored_df, "analyte nominal recovery passed worth measured_at"
    )


def attach_low_standard_loq(spark: SparkSession, folder: str) -> DataFrame:
    """Return each low standard's nominal concentration and the quantitation limit it is meant to verify."""
    return _select_control_columns(
        Calculation.over(spark, folder).low_standards, "analyte nominal loq"
    )


def acceptable_low_standards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the low standards that verify their quantitation limit."""
    acceptable_df = calibration.filter_acceptable_low_standards(
        Calculation.over(spark, folder).low_standards
    )
    return _select_control_columns(acceptable_df, "analyte nominal loq recovery")


def attach_qc_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Return the QC blank mass subtracted from each spike."""
    return _select_control_columns(
        Calculation.over(spark, folder).spikes, "matrix analyte qc_blank_ug"
    )


def gate_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return each spike's recovery, its pass flag and the value it contributes to the mean."""
    return _select_control_columns(
        Calculation.over(spark, folder).spikes, "recovery passed qc_factor"
    )


def qc_mean_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean of the passing recoveries per run, medium and element."""
    return Calculation.over(spark, folder).recoveries.selectExpr(
        *spikes.QC_KEY, "n_passed", "mean_recovery"
    )


def qc_recovery_stddev(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standard deviation of the passing recoveries per run, medium and element."""
    return Calculation.over(spark, folder).recoveries.selectExpr(
        *spikes.QC_KEY, "n_passed", "sd_recovery"
    )


def project_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sample number and total prep volume of each sample reading, including incomplete ones."""
    samples_df = selection.project_samples(
        roles.field_samples(Calculation.over(spark, folder).lines)
    )
    return _select_line_columns(
        samples_df, "sample_number dilution prep_volume total_prep_volume"
    )


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sample readings that have no missing values."""
    complete_df = Calculation.over(spark, folder).sample_readings
    return _select_line_columns(
        complete_df, "sample_number analyte wavelength conc dilution prep_volume"
    )


def attach_ceiling(spark: SparkSession, folder: str) -> DataFrame:
    """Return each complete sample reading with its applicable calibration ceiling."""
    return Calculation.over(spark, folder).within_exports(
        lambda stages: distinct_colocated(
            stages.candidates.select(*cleaning.LINE_KEY, "analyte", "conc", "ceiling")
        )
    )


def flag_repeat_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each complete sample reading, flagged if its sample and element have multiple readings."""
    flagged_df = selection.flag_repeat_readings(
        Calculation.over(spark, folder).sample_readings
    )
    return _select_line_columns(flagged_df, "sample_number analyte is_repeat")


def drop_over_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sample readings that remain after dropping over-range repeats."""
    return _select_line_columns(
        _in_range_readings(spark, folder),
        "sample_number analyte conc ceiling is_repeat",
    )


def least_diluted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the least diluted remaining reading per sample and element, applying each selection step separately."""
    columns = [*selection.MEASUREMENT_KEY, "row_seq", "total_prep_volume", "total_ug"]
    return selection.choose_least_diluted(
        _in_range_readings(spark, folder).selectExpr(*columns)
    )


def join_login(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export line joined to each register line, per element."""
    calculation = Calculation.over(spark, folder)
    return _select_result_columns(
        selection.join_login(calculation.register, calculation.chosen),
        "sample_number row_seq total_ug",
    )


def attach_qc_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spike statistics joined to each registered sample and element."""
    return _select_result_columns(
        Calculation.over(spark, folder).masses, "matrix mean_recovery sd_recovery"
    )


def qc_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recovery, uncertainty and bias for each registered sample and element."""
    return _select_result_columns(
        Calculation.over(spark, folder).masses,
        "recovery qc_uncertainty qc_bias qc_passed",
    )


def classify_media(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quantitation and exposure limit types for each register line's medium."""
    classified_df = limits.classify_media(Calculation.over(spark, folder).register)
    return classified_df.selectExpr(
        "run_id", "line_no", "matrix", "loq_type", "tlv_type"
    )


def attach_test_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reported test name for each registered sample and element."""
    return _select_result_columns(Calculation.over(spark, folder).masses, "test_name")


def attach_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quantitation and exposure limits for each registered sample and element."""
    return _select_result_columns(
        Calculation.over(spark, folder).masses, "matrix loq tlv"
    )


def sample_loq(spark: SparkSession, folder: str) -> DataFrame:
    """Return each selected reading's dilution-adjusted quantitation limit and whether its uncorrected mass is below it."""
    columns = "loq dilution prep_volume loq_per_sample total_ug not_detected"
    return _select_result_columns(Calculation.over(spark, folder).masses, columns)


def split_field_blanks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each register line, labelled as an exposed sample or a field blank."""
    exposed_df, blanks_df = blanks.split_field_blanks(
        Calculation.over(spark, folder).register
    )
    combined_df = with_columns(exposed_df, treated_as="'exposed'").union(
        with_columns(blanks_df, treated_as="'blank'")
    )
    return combined_df.selectExpr("run_id", "line_no", "is_blank", "treated_as")


def screen_field_blanks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each field blank's mass before and after screening."""
    return _select_result_columns(
        Calculation.over(spark, folder).field_blanks,
        "total_ug screen_failed screened_ug",
    )


def blank_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each field blank's result and the values it is derived from."""
    columns = "total_ug loq_per_sample not_detected result units"
    return _select_result_columns(Calculation.over(spark, folder).field_blanks, columns)


def attach_field_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Return the values each exposed result inherits from its order's field blank."""
    return _select_result_columns(
        Calculation.over(spark, folder).exposed,
        "order_id matrix blank_ug blank_failed loq_per_sample",
    )


def blank_correct(spark: SparkSession, folder: str) -> DataFrame:
    """Return each exposed sample's mass before and after field blank subtraction."""
    return _select_result_columns(
        Calculation.over(spark, folder).exposed, "total_ug blank_ug blank_corrected_ug"
    )


def recovery_correct(spark: SparkSession, folder: str) -> DataFrame:
    """Return each exposed sample's mass before and after recovery correction, prior to censoring."""
    uncensored_df = exposure.recovery_correct(Calculation.over(spark, folder).exposed)
    return _select_result_columns(
        uncensored_df, "blank_corrected_ug recovery qc_corrected_ug"
    )


def censor_below_loq(spark: SparkSession, folder: str) -> DataFrame:
    """Return each corrected mass after censoring at the quantitation limit."""
    return _select_result_columns(
        Calculation.over(spark, folder).exposed,
        "loq_per_sample not_detected qc_corrected_ug",
    )


def sample_error(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bias and uncertainty of each exposed sample's mass."""
    return _select_result_columns(
        Calculation.over(spark, folder).exposed,
        "qc_corrected_ug sample_bias sample_uncertainty",
    )


def reporting_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return each exposed sample's mass and the result converted to reporting units."""
    return _select_result_columns(
        Calculation.over(spark, folder).exposed, "matrix qc_corrected_ug result units"
    )


def element_tlv_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Return each exposed result as a fraction of its element's exposure limit."""
    return _select_result_columns(
        Calculation.over(spark, folder).exposed, "result tlv element_tlv_ratio"
    )


def combine_blanks_and_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the separately calculated element results for field blanks and exposed samples."""
    calculation = Calculation.over(spark, folder)
    combined_df = blanks.combine_blanks_and_samples(
        calculation.field_blanks, calculation.exposed
    )
    return _select_result_columns(
        combined_df, "is_blank blank_ug not_detected result units"
    )


def expand_compounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the additional compounds reported for each registered sample and element."""
    calculation = Calculation.over(spark, folder)
    expanded_df = compounds.expand_compounds(
        calculation.masses, calculation.archive["compound_conversions"]
    )
    return _select_result_columns(expanded_df, "test_name conversion_factor")


def append_compounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report's element and compound rows with their conversion factors."""
    calculation = Calculation.over(spark, folder)
    combined_df = compounds.append_compounds(
        calculation.masses, calculation.archive["compound_conversions"]
    )
    return combined_df.selectExpr(*REPORT_KEY, "conversion_factor")


def scale_compounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the values of each compound row that are scaled by its conversion factor."""
    compounds_df = Calculation.over(spark, folder).report.filter("is_compound")
    return _select_result_columns(
        compounds_df, "test_name conversion_factor loq loq_per_sample result"
    )


def reported_tlv_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reported result as a fraction of its row's exposure limit."""
    return Calculation.over(spark, folder).report.selectExpr(
        *REPORT_KEY, "result", "tlv", "tlv_ratio"
    )
