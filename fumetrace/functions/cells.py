"""SQL expressions for parsing raw text cells as missing values and numbers. Invalid input yields null, never an error."""

from __future__ import annotations

from fumetrace.functions.formulas import text, texts

# Missing-value tokens. Matching is case-sensitive because `Na` is sodium.
MISSING_TOKENS = ("", "N/A", "NA", "NaN")

# A cast alone would also accept `1d`, `0x1p3` and `Infinity`.
_DECIMAL_PATTERN = text(
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_INTEGER_PATTERN = text(r"\A *+[+-]?+[0-9]++ *+\z")
_WHITESPACE_PATTERN = text(r"\A\s*+\z")


def has_value(cell: str) -> str:
    """Return true if the cell has a value, false for ASCII whitespace or a missing token, and null for null."""
    # The two comparisons short-circuit the regex for nearly all cells.
    is_whitespace = (
        f"{cell} < '!' AND ({cell} = ' ' OR {cell} RLIKE {_WHITESPACE_PATTERN})"
    )
    return f"(NOT ({cell} IN ({texts(MISSING_TOKENS)}) OR {is_whitespace}))"


def null_if_missing_token(cell: str) -> str:
    """Replace missing-value tokens with null. Whitespace is preserved."""
    return f"if({cell} IN ({texts(MISSING_TOKENS)}), NULL, {cell})"


def parse_decimal(cell: str) -> str:
    """Parse a decimal with optional sign, exponent and surrounding spaces as a double. Overflow yields infinity."""
    return f"if({cell} RLIKE {_DECIMAL_PATTERN}, try_cast({cell} AS DOUBLE), NULL)"


def parse_truncated_int(cell: str) -> str:
    """Apply `parse_decimal` and truncate to INT, or null on overflow. Plain one- or two-digit values skip the regex."""
    ends_in_digit = f"contains('0123456789', substr({cell}, 2))"
    is_short = f"octet_length({cell}) <= 2 AND {cell} >= '0' AND {cell} <= '99' AND {ends_in_digit}"
    return f"if({is_short}, try_cast({cell} AS INT), try_cast({parse_decimal(cell)} AS INT))"


def parse_integer(cell: str, sql_type: str) -> str:
    """Parse ASCII digits with optional sign and surrounding spaces as `sql_type`. Overflow yields null."""
    return f"if({cell} RLIKE {_INTEGER_PATTERN}, try_cast({cell} AS {sql_type}), NULL)"


def null_if_not_finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def null_if_nan(value: str) -> str:
    """Replace NaN with null, since Spark would otherwise treat it as greater than any limit."""
    return f"nanvl({value}, NULL)"


def truncate_toward_zero(column: str) -> str:
    """Drop the fractional part, keeping the result as a double to avoid overflow."""
    return f"({column} - {column} % 1)"
