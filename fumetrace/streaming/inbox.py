"""Streaming job that reports a run's results as soon as both of its files are in the inbox."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from fumetrace import schemas
from fumetrace.distributed.joins import spread_join
from fumetrace.functions.formulas import aggregate_by
from fumetrace.jobs.files import build_report_from_records
from fumetrace.operators.limits import validate_configuration
from fumetrace.sources import inbox
from fumetrace.sources.revisions import AppendOnlyTable, KeyedTable, VersionedTable
from fumetrace.sources.run_tables import RunRanges
from fumetrace.streaming.base import LiveJob


def _select_file_statuses(records: DataFrame) -> DataFrame:
    return records.filter("record_no = 0").selectExpr(
        "run_id", "kind", "file_id", "arrived_at", "status"
    )


class InboxReports(LiveJob):
    """Keeps results in sync with each run's current files, and deletes them if either current file is invalid."""

    streamed = ("inbox_files",)

    @cached_property
    def records(self) -> AppendOnlyTable:
        """Records of every file received. Each file is parsed once and stored for pairing with the run's other file."""
        return AppendOnlyTable(
            self.spark, f"{self.folder}/records", inbox.RECORDS_SCHEMA
        )

    @cached_property
    def report(self) -> KeyedTable:
        """Results for the runs that have both a valid export and a valid register."""
        extra_fields = dict.fromkeys(
            inbox.EXTRAS_COLUMN_BY_KIND.values(), schemas.EXTRA_CELLS
        )
        schema = schemas.table(schemas.get_report_schema(self.rules), **extra_fields)
        return KeyedTable(self.spark, f"{self.folder}/report", schema, ["run_id"])

    def stored_tables(self) -> list[VersionedTable]:
        return [self.records, self.report]

    def prepare(self, files: DataFrame) -> DataFrame:
        validate_configuration(
            self.archive["element_settings"], self.archive["compound_conversions"]
        )
        return inbox.validate_files(files)

    def absorb(self, batch: DataFrame, runs: RunRanges, batch_id: int) -> None:
        self.records.append(inbox.read_records(batch), batch_id, runs.is_scattered())
        stored_records = self.records.read(runs)
        current_files = inbox.get_current_files(
            _select_file_statuses(stored_records).filter(inbox.IS_KNOWN_KIND)
        )
        new_files = _select_file_statuses(self.records.written_in(batch_id))
        changed_runs = (
            current_files.join(new_files, "file_id", "left_semi")
            .select("run_id")
            .distinct()
        )
        files_to_report = current_files.join(changed_runs, "run_id", "left_semi")
        records = spread_join(stored_records, files_to_report, ["file_id"], "left_semi")
        results = build_report_from_records(records, self.archive, self.rules)
        self.report.replace(results, changed_runs, batch_id, rebalance=False)

    def current(self) -> DataFrame:
        """Return each run's current files, `ready` flag and stored result counts."""
        count_aggs = {
            "n_report_rows": "count(*)",
            "n_results": "count(result)",
            "n_not_detected": "count_if(not_detected)",
        }
        return (
            inbox.pair_files(_select_file_statuses(self.records.read()))
            .drop("export_status", "register_status")
            .join(
                aggregate_by(self.report.read(), ["run_id"], **count_aggs),
                "run_id",
                "left",
            )
            .fillna(0, subset=list(count_aggs))
        )

    def quarantine(self) -> DataFrame:
        """Return all rejected files and malformed records received so far, with their rejection reason."""
        return inbox.get_quarantined_records(self.records.read()).distinct()
