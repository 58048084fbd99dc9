"""Streaming jobs that monitor each spectrometer across runs.

Both jobs deduplicate each micro-batch and merge only the new lines into their stored aggregates. They
read the stored rows for the affected days and rewrite only those that change.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame

from fumetrace import schemas
from fumetrace.distributed.scratch import materialize, releasing_tables
from fumetrace.functions.formulas import with_columns, aggregate_by, text
from fumetrace.functions.times import day_start
from fumetrace.operators.calibration import score_high_standards
from fumetrace.operators.cleaning import parse_readings
from fumetrace.operators.instruments import on_known_instruments
from fumetrace.operators.roles import IS_SAMPLE, high_standards
from fumetrace.schemas import BOOLEAN, DATE, LONG, TIME
from fumetrace.sources.revisions import KeyedTable, VersionedTable
from fumetrace.sources.run_tables import RunRanges, compute_covering_ranges
from fumetrace.streaming.base import Ledger, LiveJob

_TIMED_LINES_SCHEMA = schemas.table(run_id=LONG, row_seq=LONG, measured_at=TIME)
_STANDARD_COUNT_AGGS = {"n_standards": "count(*)", "n_failed": "count_if(NOT passed)"}
_SESSION_COUNT_AGGS = {
    "n_readings": "count(*)",
    "n_sample_readings": "count_if(is_sample)",
    "n_opening_checks": "count_if(is_opening_check)",
}
_SESSION_MERGE_AGGS = {
    "session_start": "min(session_start)",
    "session_end": "max(session_end)",
    **{name: f"sum({name})" for name in _SESSION_COUNT_AGGS},
}


def _compute_date_ranges(df: DataFrame, day: str) -> list[tuple[date, ...]]:
    """Return a few inclusive date ranges that cover the `day` column, for use as a scan filter."""
    ranges = compute_covering_ranges(df, f"unix_date({day})")
    return [
        tuple(date(1970, 1, 1) + timedelta(days) for days in bounds)
        for bounds in ranges
    ]


def _explode_days_expr(start: str, end: str) -> str:
    return f"explode(sequence(date({start}), date({end}))) AS day"


class StandardFailureRates(LiveJob):
    """Tracks each instrument's high standard failure rate over sliding `period` windows that start every midnight."""

    period = "7 days"

    @cached_property
    def ledger(self) -> Ledger:
        """The deduplicated high standards received so far."""
        return Ledger(
            self.spark,
            f"{self.folder}/lines",
            schemas.table(_TIMED_LINES_SCHEMA, passed=BOOLEAN),
        )

    @cached_property
    def table(self) -> KeyedTable:
        """The stored counts per instrument and period."""
        schema = schemas.table(
            instrument_id=LONG,
            period_start=DATE,
            **dict.fromkeys(_STANDARD_COUNT_AGGS, LONG),
        )
        return KeyedTable(
            self.spark,
            f"{self.folder}/current",
            schema,
            ["instrument_id", "period_start"],
        )

    def stored_tables(self) -> list[VersionedTable]:
        return [self.ledger, self.table]

    def prepare(self, readings: DataFrame) -> DataFrame:
        standards = parse_readings(
            high_standards(readings, self.rules), self.rules
        ).filter("analyte IS NOT NULL")
        return score_high_standards(standards, self.rules).selectExpr(
            *self.ledger.schema.names
        )

    def absorb(self, batch: DataFrame, runs: RunRanges, batch_id: int) -> None:
        new_lines = self.ledger.admit(batch, runs, batch_id)
        standards = on_known_instruments(
            new_lines, runs.select(self.archive["instrument_runs"])
        )
        windowed = with_columns(
            standards,
            period_start=f"date(window(measured_at, '{self.period}', '1 day').start)",
        )
        new_counts = aggregate_by(windowed, self.table.key, **_STANDARD_COUNT_AGGS)
        date_ranges = _compute_date_ranges(windowed, "period_start")
        date_predicates = (
            f"period_start BETWEEN '{first}' AND '{last}'"
            for first, last in date_ranges
        )
        candidates = self.table.read(before=batch_id).filter(
            " OR ".join(["false", *date_predicates])
        )
        stored_counts = candidates.join(new_counts, self.table.key, "left_semi")
        sum_aggs = {name: f"sum({name})" for name in _STANDARD_COUNT_AGGS}
        self.table.replace(
            aggregate_by(
                stored_counts.unionByName(new_counts), self.table.key, **sum_aggs
            ),
            revision=batch_id,
        )

    def current(self) -> DataFrame:
        return with_columns(self.table.read(), failure_rate="n_failed / n_standards")


class InstrumentSessions(LiveJob):
    """Sessionizes each instrument's readings, splitting on pauses longer than `gap`. A late line can merge two sessions."""

    gap = "30 minutes"

    @cached_property
    def ledger(self) -> Ledger:
        """The deduplicated lines received so far."""
        schema = schemas.table(
            _TIMED_LINES_SCHEMA, is_sample=BOOLEAN, is_opening_check=BOOLEAN
        )
        return Ledger(self.spark, f"{self.folder}/lines", schema)

    @cached_property
    def table(self) -> KeyedTable:
        """The stored sessions."""
        count_fields = dict.fromkeys(_SESSION_COUNT_AGGS, LONG)
        schema = schemas.table(
            instrument_id=LONG, session_start=TIME, session_end=TIME, **count_fields
        )
        return KeyedTable(
            self.spark, f"{self.folder}/current", schema, schema.names[:3]
        )

    def stored_tables(self) -> list[VersionedTable]:
        return [self.ledger, self.table]

    def prepare(self, readings: DataFrame) -> DataFrame:
        opening_check_expr = f"sample_id <=> {text(self.rules.opening_check)}"
        return with_columns(
            readings, is_sample=IS_SAMPLE, is_opening_check=opening_check_expr
        ).selectExpr(*self.ledger.schema.names)

    def absorb(self, batch: DataFrame, runs: RunRanges, batch_id: int) -> None:
        new_lines = self.ledger.admit(batch, runs, batch_id)
        with releasing_tables():
            self._fold(
                materialize(
                    self._stretches(
                        new_lines, runs.select(self.archive["instrument_runs"])
                    )
                ),
                batch_id,
            )

    def _fold(self, partial_sessions: DataFrame, batch_id: int) -> None:
        """Merge new partial sessions with each other and with stored sessions within `gap`, and upsert the result."""
        windows = with_columns(
            partial_sessions,
            earliest=f"session_start - INTERVAL {self.gap}",
            latest=f"session_end + INTERVAL {self.gap}",
        ).selectExpr(
            "instrument_id",
            "earliest",
            "latest",
            _explode_days_expr("earliest", "latest"),
        )
        date_predicates = (
            f"session_end >= {day_start(first)} AND session_start < {day_start(last + timedelta(1))}"
            for first, last in _compute_date_ranges(windows, "day")
        )
        stored_sessions = self.table.read(before=batch_id).filter(
            " OR ".join(["false", *date_predicates])
        )
        adjacent_sessions = (
            stored_sessions.selectExpr(
                "*", _explode_days_expr("session_start", "session_end")
            )
            .join(windows, ["instrument_id", "day"])
            .filter("session_end >= earliest AND session_start <= latest")
            .select(*stored_sessions.columns)
            .distinct()
        )
        intervals = adjacent_sessions.unionByName(partial_sessions)
        self.table.replace(self._unite(intervals), keys=intervals, revision=batch_id)

    def current(self) -> DataFrame:
        unchecked_expr = "n_sample_readings > 0 AND n_opening_checks = 0"
        return with_columns(self.table.read(), unchecked=unchecked_expr).drop(
            "n_opening_checks"
        )

    def _stretches(self, lines: DataFrame, instrument_runs: DataFrame) -> DataFrame:
        """Aggregate lines into partial sessions by tumbling window. A window is `gap` long, so it never spans two sessions.

        Lines are pre-aggregated per run, so the instrument join sees one row per run and window at any line count.
        """
        per_run = aggregate_by(
            with_columns(lines, slot=f"window(measured_at, '{self.gap}').start"),
            ["run_id", "slot"],
            session_start="min(measured_at)",
            session_end="max(measured_at)",
            **_SESSION_COUNT_AGGS,
        )
        with_instrument = on_known_instruments(per_run, instrument_runs)
        return aggregate_by(
            with_instrument, ["instrument_id", "slot"], **_SESSION_MERGE_AGGS
        ).drop("slot")

    def _unite(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals that overlap or are within `gap`. An instrument has at most two per slot at any line count."""
        window_spec = "PARTITION BY instrument_id ORDER BY session_start, session_end"
        max_previous_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        with_gap_flag = with_columns(
            intervals,
            after_pause=f"session_start > {max_previous_end} + INTERVAL {self.gap}",
        )
        with_session_no = with_columns(
            with_gap_flag, session_no=f"count_if(after_pause) OVER ({window_spec})"
        )
        return aggregate_by(
            with_session_no, ["instrument_id", "session_no"], **_SESSION_MERGE_AGGS
        )
