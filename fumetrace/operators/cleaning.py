"""Parse and normalize raw export lines and register lines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from fumetrace.distributed.runs import repartition_by_run_chunk, estimate_num_partitions
from fumetrace.functions.cells import (
    parse_decimal,
    null_if_not_finite,
    has_value,
    parse_truncated_int,
    null_if_missing_token,
)
from fumetrace.functions.formulas import with_columns
from fumetrace.operators.roles import assign_roles, decode_qc_matrix
from fumetrace.rules import USUAL, Rules
from fumetrace.schemas import CLEAN_READINGS, EXPORT_HEADERS, SAMPLE_LOGINS

LINE_KEY = ("run_id", "row_seq")
TOTAL_PREP_VOLUME = "(bigint(dilution) * prep_volume)"
TOTAL_MASS = f"({TOTAL_PREP_VOLUME} * conc)"

_VOLUME_COLUMNS = ("diluted_to_vol", "sample_prep_vol")


def whitespace_to_null(
    readings: DataFrame, columns: Iterable[str] = tuple(EXPORT_HEADERS)
) -> DataFrame:
    """Replace whitespace-only values and missing-value tokens with null. Other values are not trimmed."""
    return with_columns(
        readings,
        **{column: f"if({has_value(column)}, {column}, NULL)" for column in columns},
    )


def default_volumes(readings: DataFrame) -> DataFrame:
    """Default a missing dilution or digest volume to 1. Runs before casting, so unparseable text is not defaulted."""
    return with_columns(
        readings, **{column: f"coalesce({column}, '1')" for column in _VOLUME_COLUMNS}
    )


def cast_measurements(readings: DataFrame) -> DataFrame:
    """Cast measurements to numbers. Volumes are truncated toward zero; invalid or non-finite values become null."""
    typed = with_columns(
        readings,
        wavelength=parse_decimal("wavelength"),
        conc=parse_decimal("conc_calib"),
        nominal=parse_decimal("description"),
        dilution=parse_truncated_int("diluted_to_vol"),
        prep_volume=parse_truncated_int("sample_prep_vol"),
    ).drop("conc_calib", "description", *_VOLUME_COLUMNS)
    return with_columns(
        typed,
        wavelength=null_if_not_finite("wavelength"),
        conc=null_if_not_finite("conc"),
        nominal=null_if_not_finite("nominal"),
    )


def normalize_analyte(readings: DataFrame) -> DataFrame:
    """Replace the spectral line label with its element symbol, `analyte`: `K 766.490` becomes `K`."""
    symbol_expr = "nullif(btrim(trim(left(analyte_name, 2)), '.'), '')"
    return with_columns(readings, analyte=symbol_expr).drop("analyte_name")


def total_mass(readings: DataFrame) -> DataFrame:
    """Add `total_ug`, the mass of the element in the whole undiluted digest."""
    return with_columns(readings, total_ug=TOTAL_MASS)


def parse_readings(readings: DataFrame, rules: Rules = USUAL) -> DataFrame:
    """Parse export lines and assign their roles without a shuffle. Extra columns are preserved.

    Duplicate lines are not removed: they do not affect min and max aggregates, and steps that count
    call `distinct_lines` on only the rows and columns they need. `sample_id` is left unchanged so
    that role filters can be pushed down to the file scan.
    """
    return (
        whitespace_to_null(readings, ["analyte_name", *_VOLUME_COLUMNS])
        .transform(default_volumes)
        .transform(cast_measurements)
        .transform(normalize_analyte)
        .transform(total_mass)
        .transform(assign_roles, rules)
        .transform(decode_qc_matrix, rules)
    )


def distinct_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Select the line key and `columns`, then deduplicate. Duplicates are combined map-side before the shuffle."""
    return lines.selectExpr(*LINE_KEY, *columns).distinct()


def clean_lines(lines: DataFrame) -> DataFrame:
    """Project parsed lines to the published schema, set missing `sample_id` values to null and deduplicate.

    The lines are counted first to size the partitions, which bounds the rows each task holds in memory.
    """
    projected = whitespace_to_null(lines, ["sample_id"]).selectExpr(
        *CLEAN_READINGS.names
    )
    num_partitions = estimate_num_partitions(lines.sparkSession, lines.count())
    return (
        repartition_by_run_chunk(projected, "row_seq", num_partitions)
        .distinct()
        .drop("_stretch")
    )


def normalize_login(logins: DataFrame) -> DataFrame:
    """Rename register columns to match the report, convert missing values to null and deduplicate."""
    return logins.selectExpr(
        "run_id",
        "line_no",
        "order_id",
        f"{null_if_missing_token('sample_details_method')} AS method",
        f"{null_if_missing_token('sample_number')} AS sample_number",
        f"{null_if_missing_token('customer_sample_number')} AS customer_sample_number",
        f"{null_if_missing_token('test')} AS requested_test",
        "is_blank",
        f"{null_if_missing_token('matrix')} AS matrix",
        f"{null_if_missing_token('blank_corrected')} AS blank_corrected",
        f"{null_if_not_finite('volume')} AS air_volume",
        f"{null_if_not_finite('sampling_time')} AS sampling_time",
        f"* EXCEPT ({', '.join(SAMPLE_LOGINS.names)})",
    ).distinct()
