"""Compute reported exposures from measured sample masses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fumetrace.functions.formulas import with_columns, text
from fumetrace.operators.blanks import (
    BLANK_KEY,
    IS_FIELD_BLANK,
    attach_field_blank,
    blank_results,
)
from fumetrace.operators.limits import by_medium
from fumetrace.rules import AIR_UNITS, USUAL, WIPE_UNITS, Rules

IS_ABOVE_LIMIT = "(NOT not_detected AND element_tlv_ratio > 1)"

_BLANK_RESULT_COLUMNS = ("loq_per_sample", "not_detected", "result", "units")
_CORRECTION_COLUMNS = (
    "blank_ug",
    "blank_failed",
    "blank_corrected_ug",
    "qc_corrected_ug",
    "sample_bias",
    "sample_uncertainty",
    "element_tlv_ratio",
)


def blank_correct(exposed: DataFrame) -> DataFrame:
    """Add `blank_corrected_ug`, which may be negative and is null when there is no field blank."""
    return with_columns(exposed, blank_corrected_ug="total_ug - blank_ug")


def recovery_correct(exposed: DataFrame) -> DataFrame:
    """Add `qc_corrected_ug`, the blank-corrected mass divided by recovery to compensate for digestion losses."""
    return with_columns(
        exposed, qc_corrected_ug="try_divide(blank_corrected_ug, recovery)"
    )


def censor_below_loq(exposed: DataFrame) -> DataFrame:
    """Replace corrected masses below the quantitation limit with that limit and flag them as `not_detected`."""
    is_below_loq = "(qc_corrected_ug < loq_per_sample) IS TRUE"
    return with_columns(
        exposed,
        not_detected=is_below_loq,
        qc_corrected_ug=f"if({is_below_loq}, loq_per_sample, qc_corrected_ug)",
    )


def sample_error(exposed: DataFrame) -> DataFrame:
    """Add `sample_bias` and `sample_uncertainty`, in micrograms of the element."""
    return with_columns(
        exposed,
        sample_bias="qc_corrected_ug * qc_bias",
        sample_uncertainty="qc_corrected_ug * qc_uncertainty",
    )


def reporting_units(exposed: DataFrame) -> DataFrame:
    """Add `result` and `units`: mass per air volume for filters (ug/L equals mg/m^3), and mass for wipes."""
    return with_columns(
        exposed,
        result=by_medium("try_divide(qc_corrected_ug, air_volume)", "qc_corrected_ug"),
        units=by_medium(text(AIR_UNITS), text(WIPE_UNITS)),
    )


def element_tlv_ratio(exposed: DataFrame) -> DataFrame:
    """Add `element_tlv_ratio`, the result as a fraction of the element's exposure limit."""
    return with_columns(exposed, element_tlv_ratio="try_divide(result, tlv)")


def classify_result(ratio_expr: str) -> str:
    """Return SQL that classifies a result as `no_result`, `not_detected`, `above` or `detected`, given its TLV ratio."""
    return f"""CASE
        WHEN result IS NULL THEN 'no_result'
        WHEN not_detected THEN 'not_detected'
        WHEN {ratio_expr} > 1 THEN 'above'
        ELSE 'detected' END"""


def compute_exposed_results(
    exposed: DataFrame,
    chosen_blanks: DataFrame,
    rules: Rules = USUAL,
    key: Sequence[str] = BLANK_KEY,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Apply blank and recovery corrections to exposed samples, censor at the LOQ and compute the TLV ratio."""
    return (
        attach_field_blank(exposed, chosen_blanks, rules, key, carried)
        .transform(blank_correct)
        .transform(recovery_correct)
        .transform(censor_below_loq)
        .transform(sample_error)
        .transform(reporting_units)
        .transform(element_tlv_ratio)
    )


def compute_element_results(
    masses: DataFrame, chosen_blanks: DataFrame, rules: Rules = USUAL
) -> DataFrame:
    """Compute results for both exposed samples and field blanks.

    Equivalent to processing the two separately and unioning them, but scans `masses` only once:
    blanks go through the exposed sample transformations and have their own values restored at the end.
    """
    with_blank_values = with_columns(
        blank_results(masses),
        _as_blank=f"if({IS_FIELD_BLANK}, struct({', '.join(_BLANK_RESULT_COLUMNS)}), NULL)",
    )
    restore_exprs = {
        column: f"if({IS_FIELD_BLANK}, _as_blank.{column}, {column})"
        for column in _BLANK_RESULT_COLUMNS
    }
    nullify_exprs = {
        column: f"if({IS_FIELD_BLANK}, NULL, {column})"
        for column in _CORRECTION_COLUMNS
    }
    return with_columns(
        compute_exposed_results(with_blank_values, chosen_blanks, rules),
        **restore_exprs,
        **nullify_exprs,
    ).drop("_as_blank")
