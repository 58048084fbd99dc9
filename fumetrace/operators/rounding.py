"""Round results to significant figures and format them for customer reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from fumetrace.functions.formulas import with_columns

# Values are first rounded to this many digits so that floating-point error cannot affect how ties round.
GUARD_DIGITS = 12

REPORT_TEXT_COLUMNS = {
    "result": "result_text",
    "loq_per_sample": "loq_text",
    "tlv_ratio": "tlv_ratio_text",
}


def _rounding_steps(column: str, sig_figs: int) -> dict[str, str]:
    """Build expressions for a number's significant `_digits` and `_width`, the places before the decimal point."""
    divisor = 10 ** (GUARD_DIGITS - sig_figs)
    return {
        # The lambda breaks up whole-stage codegen, whose generated method would be too large for the JVM to compile.
        "_size": f"get(filter(array(abs({column})), size -> size < double('inf')), 0)",
        "_shift": f"{GUARD_DIGITS - 1} - int(floor(log10(_size)))",
        # Scale by two factors, because a single power of ten overflows for the smallest doubles.
        "_guarded": "floor(_size * pow(10, _shift DIV 2) * pow(10, _shift - _shift DIV 2) + 0.5)",
        # Round half away from zero. A carry, as in 9.96, makes the string one digit longer.
        "_digits": f"string((_guarded + {divisor // 2}) DIV {divisor})",
        "_width": f"{GUARD_DIGITS - sig_figs} - _shift + length(_digits)",
    }


def _format_decimal(column: str) -> str:
    """Return SQL that formats `_digits` with a sign, zero padding and a decimal point."""
    unsigned_expr = f"""CASE
        WHEN _size = 0 THEN '0'
        WHEN _width <= 0 THEN '0.' || repeat('0', -_width) || rtrim('0', _digits)
        WHEN _width > 1 AND {column} > 0 THEN rpad(_digits, _width, '0')
        WHEN _width >= length(rtrim('0', _digits)) THEN rpad(_digits, _width, '0') || '.0'
        ELSE left(_digits, _width) || '.' || rtrim('0', substr(_digits, _width + 1)) END"""
    return f"if({column} < 0, '-', '') || {unsigned_expr}"


def round_report(
    report: DataFrame,
    columns: Mapping[str, str] = REPORT_TEXT_COLUMNS,
    figures: int = 2,
) -> DataFrame:
    """Add a rounded string column for each entry in `columns`, which maps numeric columns to output names.

    Rounded values of 10 or more are formatted as integers, and zero as `0`. All others use the shortest
    plain decimal with a digit on each side of the point. Null, NaN and infinity produce null.
    """
    if not 1 <= figures <= GUARD_DIGITS:
        raise ValueError(f"figures must be from 1 to {GUARD_DIGITS}")
    for source_col, target_col in columns.items():
        rounding_exprs = _rounding_steps(source_col, figures)
        report = with_columns(
            report, **rounding_exprs, **{target_col: _format_decimal(source_col)}
        ).drop(*rounding_exprs)
    return report
