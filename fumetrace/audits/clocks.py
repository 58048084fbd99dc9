"""Timestamp audits: detect clock rollbacks and runs that overlap on the same instrument.

Overlaps are counted with running totals over each instrument's timeline instead of a self-join on
sessions. A year-long run, or a clock reset that puts thousands of runs on one day, therefore adds no cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fumetrace.distributed.joins import spread_join
from fumetrace.distributed.scratch import materialize
from fumetrace.distributed.series import RunningAggregate, as_of, scan_series
from fumetrace.functions.formulas import with_columns, aggregate_by
from fumetrace.functions.times import MICROS_PER_SECOND, epoch_micros
from fumetrace.operators.cleaning import distinct_lines

SESSION_KEY = ["run_id", "first_row_seq"]
_INSTRUMENT_TIME_KEY = ["instrument_id", "time"]


def sessionize_readings(readings: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Split each run's readings, in export order, into sessions at clock rollbacks and gaps over `max_gap_minutes`."""
    lines = distinct_lines(readings, "measured_at")
    line_struct = "struct(row_seq, measured_at)"
    previous_micros = epoch_micros("previous.measured_at")
    with_previous = scan_series(
        lines,
        ["run_id"],
        ["row_seq"],
        previous=RunningAggregate("max", line_struct),
        n_before=RunningAggregate("sum", "1"),
        final=RunningAggregate("max", line_struct, "whole"),
        n_lines=RunningAggregate("sum", "1", "whole"),
    )
    is_same_session = f"step BETWEEN 0 AND {max_gap_minutes * 60 * MICROS_PER_SECOND}"
    session_starts = with_columns(
        with_previous, step=f"{epoch_micros('measured_at')} - {previous_micros}"
    ).filter(f"({is_same_session}) IS NOT TRUE")
    next_session_agg = RunningAggregate("min", "struct(n_before, previous)", "after")
    return with_columns(
        scan_series(
            materialize(session_starts),
            ["run_id"],
            ["row_seq"],
            following=next_session_agg,
        ),
        first_row_seq="row_seq",
        last_row_seq="nvl(following.previous, final).row_seq",
        stretch_start="measured_at",
        stretch_end="nvl(following.previous, final).measured_at",
        n_readings="nvl(following.n_before, n_lines) - nvl(n_before, 0)",
        set_back_seconds=f"greatest(-step, 0) / {MICROS_PER_SECOND}",
    ).select(
        *SESSION_KEY,
        "last_row_seq",
        "stretch_start",
        "stretch_end",
        "n_readings",
        "set_back_seconds",
    )


def _build_occupancy_events(intervals: DataFrame) -> DataFrame:
    """Flag whether a run acquires (`takes`) or releases (`leaves`) its instrument at each session boundary `time`.

    When a run reacquires the instrument after a pause, `paused_at` is the time it was last released.
    """
    endpoints = intervals.selectExpr(
        "run_id", "instrument_id", "stack(2, start, 1, end, -1) AS (time, change)"
    )
    deltas = aggregate_by(
        endpoints, ["run_id", *_INSTRUMENT_TIME_KEY], change="sum(change)"
    )
    return with_columns(
        scan_series(
            deltas,
            ["run_id"],
            ["time"],
            depth=RunningAggregate("sum", "change"),
            previous=RunningAggregate("max", "time"),
        ),
        takes="nvl(depth, 0) = 0",
        leaves="depth + change <=> 0",
        paused_at="if(takes, previous, NULL)",
    )


def _build_occupancy_timeline(occupancy_events: DataFrame) -> DataFrame:
    """Compute a struct of running `totals` for each instrument and `time`.

    Its fields are the timestamp's `rank`, the number of acquisitions before it (`taken`), the number of
    releases up to and including it (`left`), and the cumulative time with two or more active runs (`crowded`).
    """
    running_counts = scan_series(
        aggregate_by(
            occupancy_events,
            _INSTRUMENT_TIME_KEY,
            n_taking="count_if(takes)",
            n_leaving="count_if(leaves)",
        ),
        ["instrument_id"],
        ["time"],
        rank=RunningAggregate("sum", "1"),
        taken=RunningAggregate("sum", "n_taking"),
        left=RunningAggregate("sum", "n_leaving"),
        previous=RunningAggregate("max", "time"),
    )
    overlap_durations = with_columns(
        running_counts, piece="if(taken - left > 1, time - previous, 0)"
    )
    running_totals = scan_series(
        overlap_durations,
        ["instrument_id"],
        ["time"],
        crowded=RunningAggregate("sum", "piece"),
    ).fillna(0)
    totals_expr = "struct(rank, taken, left + n_leaving AS left, crowded + piece AS crowded) AS totals"
    return materialize(running_totals.selectExpr(*_INSTRUMENT_TIME_KEY, totals_expr))


def _join_timeline_totals(
    df: DataFrame, timeline: DataFrame, **time_cols: str
) -> DataFrame:
    """For each `output_col=time_col` argument, join the timeline totals at `time_col` as `output_col`."""
    for output_col, time_col in time_cols.items():
        df = spread_join(
            df,
            timeline.toDF("instrument_id", time_col, output_col),
            ["instrument_id", time_col],
        )
    return df


def _count_contained_pauses(intervals: DataFrame, pauses: DataFrame) -> DataFrame:
    """Count the run pauses that start and end strictly within each session.

    The most significant bit in which two ranks differ is set only in the later one. A pause therefore
    shares exactly one bit-prefix bucket with each session that starts before it. Within a bucket, a
    running count by end time gives the pauses that end before the session does.
    """

    def explode_prefix_buckets(
        df: DataFrame, rank_col: str, bound_expr: str, bit_value: int, *columns: str
    ) -> DataFrame:
        exploded = df.selectExpr(
            "*", f"explode(sequence(0, length(bin({bound_expr})) - 1)) AS bit"
        )
        bucket_exprs = (
            "instrument_id",
            "bit",
            f"shiftright({rank_col}, bit + 1) AS leading",
        )
        return exploded.filter(f"bit_get({rank_col}, bit) = {bit_value}").selectExpr(
            *bucket_exprs, *columns
        )

    bucket_counts = as_of(
        explode_prefix_buckets(
            intervals,
            "first.rank",
            "first.rank ^ last.rank",
            0,
            *SESSION_KEY,
            "end - 1 AS time",
        ),
        explode_prefix_buckets(
            pauses, "paused.rank", "paused.rank", 1, "time", "1 AS one"
        ),
        ["instrument_id", "bit", "leading"],
        "time",
        n_pauses=RunningAggregate("sum", "one"),
    )
    return aggregate_by(bucket_counts, SESSION_KEY, n_pauses="sum(n_pauses)")


def audit_clocks(
    readings: DataFrame, instrument_runs: DataFrame, max_gap_minutes: int = 30
) -> DataFrame:
    """Return each run's sessions with the number of other runs overlapping on the instrument and the overlap duration.

    Sessions that only share an endpoint do not overlap, and runs with an unknown instrument have no overlaps.
    """
    run_instruments = instrument_runs.select("run_id", "instrument_id")
    sessions = materialize(
        spread_join(
            sessionize_readings(readings, max_gap_minutes), run_instruments, ["run_id"]
        )
    )
    intervals = sessions.filter(
        "instrument_id IS NOT NULL AND stretch_start < stretch_end"
    ).selectExpr(
        *SESSION_KEY,
        "instrument_id",
        f"{epoch_micros('stretch_start')} AS start",
        f"{epoch_micros('stretch_end')} AS end",
    )
    occupancy_events = materialize(_build_occupancy_events(intervals))
    timeline = _build_occupancy_timeline(occupancy_events)
    overlapping = materialize(
        _join_timeline_totals(intervals, timeline, first="start", last="end").filter(
            "last.crowded > first.crowded"
        )
    )
    pauses = _join_timeline_totals(
        occupancy_events.filter("paused_at IS NOT NULL"), timeline, paused="paused_at"
    )
    # Count the occupancy intervals that intersect the session, then subtract its own and one per
    # contained pause, since a run that pauses and resumes would otherwise be double-counted.
    overlap_stats = overlapping.join(
        _count_contained_pauses(overlapping, pauses), SESSION_KEY, "left"
    ).selectExpr(
        *SESSION_KEY,
        "last.taken - first.left - 1 - nvl(n_pauses, 0) AS n_overlapping_runs",
        f"(last.crowded - first.crowded) / {MICROS_PER_SECOND} AS overlap_seconds",
    )
    leading_cols = [*SESSION_KEY, "last_row_seq", "instrument_id"]
    audited = sessions.join(overlap_stats, SESSION_KEY, "left").fillna(
        0, subset=["n_overlapping_runs", "overlap_seconds"]
    )
    return audited.selectExpr(*leading_cols, f"* EXCEPT ({', '.join(leading_cols)})")
