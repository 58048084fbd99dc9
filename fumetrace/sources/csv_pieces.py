"""Split large CSV files at record boundaries, so that a year's cumulative export can be read in parallel.

Quoted fields may contain line breaks, so a task cannot find record boundaries from its own bytes
alone. However, a line can start in only two parser states: between records or inside quotes. Each
byte range is therefore summarized for both states, and running sums over these summaries (one small
row per range) give each range's actual state and the number of preceding records, without heuristics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fumetrace.distributed.series import RunningAggregate, scan_short_series
from fumetrace.functions import csv_text
from fumetrace.functions.formulas import with_columns, text

# A split covers the bytes [`start`, `stop`). `n_before` counts the preceding records, including the header,
# and `head_stop` is the end offset of the file's first split. Both are 0 for the first split itself.
SPLIT_COLUMNS = ("start", "stop", "head_stop", "n_before")
# Sentinel appended to complete lines. It parses as a separate record unless the lines end inside quotes.
_PROBE_CHAR = text("?")


def as_single_splits(files_df: DataFrame) -> DataFrame:
    """Add `SPLIT_COLUMNS` so that each file is a single split covering all of its `n_bytes`."""
    return with_columns(
        files_df, start="0L", stop="n_bytes", head_stop="0L", n_before="0L"
    )


def compute_byte_ranges(files_df: DataFrame, split_bytes: int) -> DataFrame:
    """Divide each file into [`start`, `stop`) ranges. The first is one byte, so only the header line starts in it."""
    starts_expr = f"array_prepend(sequence(1L, n_bytes, {split_bytes}L), 0L)"
    stop_expr = f"if(start = 0, 1, least(start + {split_bytes}, n_bytes))"
    return with_columns(
        files_df.selectExpr("*", f"explode({starts_expr}) AS start"), stop=stop_expr
    )


def _record_boundary_state_expr(prefix: str) -> str:
    """Return a SQL struct with the record count of `prefix` + `lines` and whether the last record ends inside quotes."""
    is_open_expr = f"int(element_at(found, -1) != {_PROBE_CHAR})"
    state_expr = f"named_struct('is_open', {is_open_expr}, 'n_records', size(found) - 1 + {is_open_expr})"
    return f"transform(array({csv_text.records(f'{text(prefix)} || lines || {_PROBE_CHAR}')}), found -> {state_expr})[0]"


def align_splits_to_records(ranges_df: DataFrame) -> DataFrame:
    """Convert the output of `compute_byte_ranges` into record-aligned splits that together cover each file.

    Each input range must carry the complete `lines` that start in it, decoded as one character per byte, and
    their `first_byte` offset. The first split extends past any leading whitespace, so it determines the file's status.
    """
    file_columns = ranges_df.drop("lines", "first_byte", *SPLIT_COLUMNS).columns
    quote = '"'
    summaries_df = with_columns(
        ranges_df,
        outside=_record_boundary_state_expr(""),
        inside=_record_boundary_state_expr(quote),
        n_overhanging=f"length({csv_text.leading_record(f'{text(quote)} || lines')}) - 1",
        has_text=f"NOT {csv_text.is_empty_file('lines')}",
    ).drop("lines")

    def add_running_aggregates(
        df: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        return scan_short_series(df, ["file_name", "kind"], ["start"], **aggregates)

    # A range preserves the quote state, toggles it, or resets it (same end state from either start state).
    # Only the toggles since the last reset count.
    toggles_df = add_running_aggregates(
        summaries_df,
        n_turns=RunningAggregate("sum", "outside.is_open"),
        follows_text=RunningAggregate("max", "has_text"),
    )
    resets_df = add_running_aggregates(
        toggles_df,
        n_settled=RunningAggregate(
            "max", "if(outside.is_open = inside.is_open, n_turns, NULL)"
        ),
    )
    states_df = with_columns(
        resets_df,
        is_inside="(nvl(n_turns, 0) - nvl(n_settled, 0)) % 2 = 1",
        n_started="if(is_inside, inside.n_records - 1, outside.n_records)",
    )
    counts_df = add_running_aggregates(
        states_df, n_before=RunningAggregate("sum", "n_started")
    )
    split_starts_df = with_columns(
        counts_df.filter("start = 0 OR follows_text AND n_started > 0"),
        start="first_byte + if(is_inside, n_overhanging, 0)",
    )
    split_bounds_df = add_running_aggregates(
        split_starts_df,
        next_start=RunningAggregate("min", "start", "after"),
        second_start=RunningAggregate("min", "nullif(start, 0)", "whole"),
    )
    return split_bounds_df.selectExpr(
        *file_columns,
        "start",
        "nvl(next_start, n_bytes) AS stop",
        "if(start = 0, 0, second_start) AS head_stop",
        "nvl(n_before, 0) AS n_before",
    )
