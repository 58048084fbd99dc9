"""Streaming join of incoming sample logins and readings to track pending samples."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from fumetrace import schemas
from fumetrace.distributed.joins import null_safe_join, spread_join
from fumetrace.distributed.runs import RunSet
from fumetrace.distributed.scratch import materialize, releasing_tables
from fumetrace.functions.cells import null_if_missing_token
from fumetrace.functions.formulas import with_columns, aggregate_by
from fumetrace.operators.roles import field_samples
from fumetrace.schemas import BOOLEAN, LONG, TEXT, TIME
from fumetrace.sources.revisions import KeyedTable, VersionedTable
from fumetrace.sources.run_tables import RunRanges
from fumetrace.streaming.base import Ledger, LiveJob

_SAMPLE_KEY = ("run_id", "sample_number")
_REGISTERED_SCHEMA = schemas.table(run_id=LONG, line_no=LONG, sample_number=TEXT)
_MEASURED_SCHEMA = schemas.table(
    run_id=LONG, row_seq=LONG, sample_number=TEXT, measured_at=TIME, loaded_at=TIME
)
STATUS_SCHEMA = schemas.table(
    _REGISTERED_SCHEMA,
    n_readings=LONG,
    first_measured_at=TIME,
    last_loaded_at=TIME,
    pending=BOOLEAN,
)


class PendingSamples(LiveJob):
    """Track each sample login as `pending` until its sample has a reading. Logins and readings may arrive in any order."""

    streamed = ("readings", "sample_logins")

    @cached_property
    def registered(self) -> Ledger:
        """State table of the sample logins ingested so far."""
        return Ledger(
            self.spark,
            f"{self.folder}/registered",
            _REGISTERED_SCHEMA,
            position="line_no",
        )

    @cached_property
    def measured(self) -> Ledger:
        """State table of the sample readings ingested so far."""
        return Ledger(self.spark, f"{self.folder}/measured", _MEASURED_SCHEMA)

    @cached_property
    def table(self) -> KeyedTable:
        """Output table with the current status of each sample login."""
        return KeyedTable(
            self.spark, f"{self.folder}/current", STATUS_SCHEMA, ["run_id", "line_no"]
        )

    def stored_tables(self) -> list[VersionedTable]:
        return [self.registered, self.measured, self.table]

    def prepare(self, readings: DataFrame, logins: DataFrame) -> DataFrame:
        measured_df = with_columns(
            field_samples(readings), sample_number="sample_id"
        ).selectExpr(*_MEASURED_SCHEMA.names)
        registered_df = with_columns(
            logins, sample_number=null_if_missing_token("sample_number")
        ).selectExpr(*_REGISTERED_SCHEMA.names)
        return measured_df.unionByName(registered_df, allowMissingColumns=True)

    def absorb(self, batch: DataFrame, runs: RunRanges, batch_id: int) -> None:
        new_logins = self.registered.admit(
            batch.filter("line_no IS NOT NULL"), runs, batch_id
        )
        new_readings = self.measured.admit(
            batch.filter("row_seq IS NOT NULL"), runs, batch_id
        )
        with releasing_tables():
            affected_keys = materialize(
                new_logins.select(*_SAMPLE_KEY)
                .union(new_readings.select(*_SAMPLE_KEY))
                .distinct()
            )
            self.table.replace(
                self._status(affected_keys, runs),
                revision=batch_id,
                rebalance=runs.is_scattered(),
            )

    def _status(self, affected_keys: DataFrame, runs: RunRanges) -> DataFrame:
        """Compute the status of each login for the affected samples. Readings are aggregated before any shuffle."""
        active_runs = RunSet(affected_keys)
        reading_stats = aggregate_by(
            active_runs.within(self.measured.read(runs)),
            _SAMPLE_KEY,
            n_readings="count(*)",
            first_measured_at="min(measured_at)",
            last_loaded_at="max(loaded_at)",
        )
        affected_stats = spread_join(
            reading_stats, affected_keys, _SAMPLE_KEY, "left_semi"
        )
        affected_logins = null_safe_join(
            active_runs.within(self.registered.read(runs)),
            affected_keys,
            _SAMPLE_KEY,
            "left_semi",
        )
        return with_columns(
            spread_join(affected_logins, affected_stats, _SAMPLE_KEY),
            n_readings="coalesce(n_readings, 0)",
            pending="n_readings IS NULL",
        )

    def current(self) -> DataFrame:
        return self.table.read()
