"""Writing values into formulas, and applying formulas to tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL_LABEL = "ALL"


def text(value: str) -> str:
    """A string literal, whatever characters the value holds."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def texts(values: Iterable[str]) -> str:
    """String literals separated by commas."""
    return ", ".join(map(text, values))


def quote_identifier(name: str) -> str:
    """A reference to the column of this name, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """A literal of exactly this double. A bare `0.9` would be a decimal in SQL."""
    return f"double('{float(value)!r}')"


def all_not_null(*columns: str) -> str:
    """True where none of the columns is null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def clamp(value: str, low: str, high: str) -> str:
    """The value, moved into the range from `low` to `high`. Null stays null."""
    return f"if(({value}) IS NULL, NULL, greatest({low}, least({value}, {high})))"


def with_columns(rows: DataFrame, /, **formulas: str) -> DataFrame:
    """Append one column per formula, in place of any column of that name.

    A formula sees the columns of `rows`, and the new columns that precede it under new names.
    """
    replaced = ", ".join(name for name in formulas if name in rows.columns)
    kept = f"* EXCEPT ({replaced})" if replaced else "*"
    return rows.selectExpr(
        kept, *(f"{formula} AS {name}" for name, formula in formulas.items())
    )


def _to_aliased_columns(formulas: Mapping[str, str]) -> list[Column]:
    return [F.expr(f"{formula} AS {name}") for name, formula in formulas.items()]


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by `keys` and add one column per aggregate formula."""
    return rows.groupBy(*keys).agg(*_to_aliased_columns(aggregates))


def aggregate_with_subtotals(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """`summarize` by every subset of `keys`, which are texts and never null. A totalled key reads `ALL`."""
    return (
        rows.cube(*keys)
        .agg(*_to_aliased_columns(aggregates))
        .fillna(TOTAL_LABEL, subset=list(keys))
    )
