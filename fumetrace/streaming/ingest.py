"""Streaming ingestion of export lines."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from fumetrace.operators.cleaning import parse_readings, whitespace_to_null
from fumetrace.schemas import CLEAN_READINGS
from fumetrace.sources.revisions import VersionedTable
from fumetrace.sources.run_tables import RunRanges
from fumetrace.streaming.base import Ledger, LiveJob


class ReadingIngest(LiveJob):
    """Maintains a deduplicated table of clean readings, regardless of late or repeated delivery."""

    @cached_property
    def ledger(self) -> Ledger:
        """The table of deduplicated clean readings."""
        return Ledger(self.spark, f"{self.folder}/lines", CLEAN_READINGS)

    def stored_tables(self) -> list[VersionedTable]:
        return [self.ledger]

    def prepare(self, readings: DataFrame) -> DataFrame:
        return whitespace_to_null(parse_readings(readings, self.rules), ["sample_id"])

    def absorb(self, batch: DataFrame, runs: RunRanges, batch_id: int) -> None:
        self.ledger.admit(batch, runs, batch_id)

    def current(self) -> DataFrame:
        return self.ledger.read()
