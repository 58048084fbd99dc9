"""Running aggregates over ordered series of any length.

A window function sorts an entire series in one task. This module instead range-partitions the rows
into equal-sized slices, evaluates windows within each slice, and combines the results with the
partial aggregates from the other slices of the same series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fumetrace.distributed.scratch import materialize
from fumetrace.functions.formulas import with_columns, aggregate_by

# SQL templates for merging two partial aggregates, either of which may be null.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of a SQL expression over preceding rows, following rows or the whole series. Null for an empty frame."""

    aggregate: Literal["sum", "min", "max"]
    value: str
    span: Literal["before", "after", "whole"] = "before"


def _build_window_clause(span: str, keys: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    if span == "whole":
        return f"OVER ({partition_clause})"
    # Spark updates a growing frame incrementally but recomputes a shrinking one, so "after" reverses the sort order.
    sort_order = ", ".join(
        name if span == "before" else f"{name} DESC" for name in order
    )
    return f"OVER ({partition_clause} ORDER BY {sort_order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def scan_series(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **wanted: RunningAggregate,
) -> DataFrame:
    """Add one column per `RunningAggregate`. `order` must be unique within a series; keys may be null."""
    sliced_df = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_keys = ["_slice", *keys]
    slice_key_struct = f"struct({', '.join(slice_keys)})"

    partial_aggs = {}
    carry_exprs = []
    output_exprs = []
    for name, spec in wanted.items():
        partial_aggs[name] = f"{spec.aggregate}({spec.value})"
        carry_exprs.append(
            f"{spec.aggregate}({name}) {_build_window_clause(spec.span, keys, ['_slice'])} AS {name}"
        )
        combine_template = (
            "coalesce({0}, {1})"
            if spec.span == "whole"
            else _COMBINE_TEMPLATES[spec.aggregate]
        )
        local_expr = (
            f"{partial_aggs[name]} {_build_window_clause(spec.span, slice_keys, order)}"
        )
        output_exprs.append(
            f"{combine_template.format(f'_carry.{name}', local_expr)} AS {name}"
        )

    carry_df = (
        aggregate_by(sliced_df, slice_keys, **partial_aggs)
        .selectExpr(
            f"{slice_key_struct} AS _piece",
            f"struct({', '.join(carry_exprs)}) AS _carry",
            f"count(*) {_build_window_clause('whole', keys, [])} AS _n_slices",
        )
        .filter("_n_slices > 1")
    )
    # Only a slice's first and last series can cross its boundaries, so at most two rows per slice are broadcast.
    joined_df = sliced_df.join(
        F.broadcast(carry_df), F.expr(f"{slice_key_struct} = _piece"), "left"
    )
    return joined_df.selectExpr(*rows.columns, *output_exprs)


def scan_short_series(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **wanted: RunningAggregate,
) -> DataFrame:
    """Like `scan_series`, but use plain window functions. Each series must fit in a single task."""
    window_exprs = {
        name: f"{spec.aggregate}({spec.value}) {_build_window_clause(spec.span, keys, order)}"
        for name, spec in wanted.items()
    }
    return with_columns(rows, **window_exprs)


def as_of(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    scan: Callable[..., DataFrame] = scan_series,
    **wanted: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the events in each row's series, up to and including the row's time.

    Both inputs must have `keys` and `time_col`. The aggregates read the other event columns, which `rows` must not have.
    Pass `scan` to replace `scan_series` when the series are known to be short.
    """
    timeline = with_columns(rows, _is_row="true").unionByName(
        with_columns(events, _is_row="false"), allowMissingColumns=True
    )
    # Rows with equal timestamps may be in any order. Salting with a hash lets a skewed timestamp span several slices.
    salted_df = with_columns(timeline, _lot=f"hash({', '.join(timeline.columns)})")
    scanned_df = scan(salted_df, keys, [time_col, "_is_row", "_lot"], **wanted)
    return scanned_df.filter("_is_row").select(*rows.columns, *wanted)


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based `position` in its series and the series `length`."""
    scanned_df = scan_series(
        rows,
        keys,
        order,
        position=RunningAggregate("sum", "1"),
        length=RunningAggregate("sum", "1", "whole"),
    )
    return with_columns(scanned_df, position="coalesce(position, 0) + 1")


def exact_median(
    counts: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute the exact `median` per group without shuffling a whole group into one task.

    `counts` must have one row per group and distinct non-null `value_col`, with its frequency in `weight_col`.
    """
    cumulative_df = scan_series(
        counts,
        keys,
        [value_col],
        _below=RunningAggregate("sum", weight_col),
        _total=RunningAggregate("sum", weight_col, "whole"),
    )
    middle_df = cumulative_df.filter(
        f"_total BETWEEN 2 * coalesce(_below, 0) AND 2 * (coalesce(_below, 0) + {weight_col})"
    )
    return aggregate_by(
        middle_df, keys, median=f"(min({value_col}) + max({value_col})) / 2"
    )
