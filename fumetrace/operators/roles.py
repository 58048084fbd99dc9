"""Classify readings as field samples or laboratory solutions by `sample_id`.

The filters depend only on `sample_id`, so they work on raw, parsed and stored lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fumetrace.functions.cells import has_value
from fumetrace.functions.formulas import with_columns, text, texts
from fumetrace.rules import USUAL, Rules

MEDIA_SUFFIX_LENGTH = 3

# Sample numbers never start with a letter. No letter sorts before `A`, so most rows skip the regex.
_STARTS_WITH_LETTER = r"sample_id >= 'A' AND sample_id RLIKE r'\A\p{L}'"
IS_SAMPLE = f"(sample_id IS NOT NULL AND NOT ({_STARTS_WITH_LETTER}) AND {has_value('sample_id')})"


def has_prefix(prefix: str) -> str:
    """Return a predicate that `sample_id` starts with `prefix` (case-sensitive)."""
    return f"startswith(sample_id, {text(prefix)})"


def is_high(rules: Rules = USUAL) -> str:
    """Return a predicate for high standards, which verify the top of the calibrated range."""
    return has_prefix(rules.high_prefix)


def is_low(rules: Rules = USUAL) -> str:
    """Return a predicate for low standards, which verify the quantitation limit."""
    return has_prefix(rules.low_prefix)


def is_qc_blank(rules: Rules = USUAL) -> str:
    """Return a predicate for QC blanks, which are laboratory media with nothing added."""
    return has_prefix(rules.qc_blank_prefix)


def is_spike(rules: Rules = USUAL) -> str:
    """Return a predicate for spikes, which are laboratory media with a known mass added."""
    return f"({has_prefix(rules.spike_prefix)} AND NOT {is_qc_blank(rules)})"


def is_verification(rules: Rules = USUAL) -> str:
    """Return a predicate for verification standards, which are measured at the start and end of a run."""
    return f"(sample_id IN ({texts([rules.opening_check, rules.closing_check])}))"


def is_control(rules: Rules = USUAL) -> str:
    """Return a predicate for the controls used to compute results: high standards, spikes and QC blanks."""
    return f"({is_high(rules)} OR {has_prefix(rules.spike_prefix)} OR {is_qc_blank(rules)})"


def assign_roles(readings: DataFrame, rules: Rules = USUAL) -> DataFrame:
    """Add `role`. Lines with role `other`, such as rinses and misspelt names, are excluded from the report."""
    role_expr = f"""CASE
        WHEN {IS_SAMPLE} THEN 'sample'
        WHEN {is_high(rules)} THEN 'high'
        WHEN {is_qc_blank(rules)} THEN 'qc_blank'
        WHEN {is_spike(rules)} THEN 'spike'
        WHEN {is_low(rules)} THEN 'low'
        WHEN {is_verification(rules)} THEN 'verification'
        ELSE 'other' END"""
    return with_columns(readings, role=role_expr)


def decode_qc_matrix(readings: DataFrame, rules: Rules = USUAL) -> DataFrame:
    """Add `qc_matrix`, decoded from the `sample_id` suffix of spikes and QC blanks. Unknown suffixes are kept as is."""
    suffix_expr = f"right(sample_id, {MEDIA_SUFFIX_LENGTH})"
    when_clauses = " ".join(
        f"WHEN {suffix_expr} = {text(suffix)} THEN {text(medium)}"
        for suffix, medium in rules.media_suffixes
    )
    is_qc = f"{is_spike(rules)} OR {is_qc_blank(rules)}"
    return with_columns(
        readings,
        qc_matrix=f"CASE WHEN NOT ({is_qc}) THEN NULL {when_clauses} ELSE {suffix_expr} END",
    )


def field_samples(readings: DataFrame) -> DataFrame:
    """Filter readings to customer samples, including field blanks."""
    return readings.filter(IS_SAMPLE)


def high_standards(readings: DataFrame, rules: Rules = USUAL) -> DataFrame:
    """Filter readings to high standards."""
    return readings.filter(is_high(rules))


def low_standards(readings: DataFrame, rules: Rules = USUAL) -> DataFrame:
    """Filter readings to low standards."""
    return readings.filter(is_low(rules))


def qc_blanks(readings: DataFrame, rules: Rules = USUAL) -> DataFrame:
    """Filter readings to QC blanks."""
    return readings.filter(is_qc_blank(rules))


def qc_spikes(readings: DataFrame, rules: Rules = USUAL) -> DataFrame:
    """Filter readings to spikes."""
    return readings.filter(is_spike(rules))


def verification_standards(readings: DataFrame, rules: Rules = USUAL) -> DataFrame:
    """Filter readings to the opening and closing verification standards."""
    return readings.filter(is_verification(rules))
