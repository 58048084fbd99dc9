"""Backfill the report for a large archive in batches, so that an interruption loses at most one batch."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame

from fumetrace import schemas
from fumetrace.calculation import Calculation
from fumetrace.distributed.joins import spread_join
from fumetrace.distributed.scratch import materialize_with_metrics
from fumetrace.functions.formulas import with_columns, aggregate_by
from fumetrace.operators.limits import validate_configuration
from fumetrace.rules import USUAL, Rules
from fumetrace.sources.archive import Archive
from fumetrace.sources.revisions import AppendOnlyTable, KeyedTable
from fumetrace.sources.run_tables import RunRanges

_COUNT_COLUMNS = ("n_readings", "n_register_lines", "n_report_rows", "n_results")
MANIFEST_SCHEMA = schemas.table(
    run_id=schemas.LONG,
    **dict.fromkeys(_COUNT_COLUMNS, schemas.LONG),
    run_status=schemas.TEXT,
)


def _count_lines(lines: DataFrame, position_col: str, output_col: str) -> DataFrame:
    """Return the exact count of distinct positions per run, using 64-bit bitmaps to reduce shuffle size."""
    with_bits = with_columns(
        lines,
        word=f"shiftright({position_col}, 6)",
        bit=f"shiftleft(1L, int({position_col} & 63))",
    )
    bitmaps = aggregate_by(with_bits, ["run_id", "word"], bits="bit_or(bit)")
    return aggregate_by(
        bitmaps, ["run_id"], **{output_col: "nvl(sum(bit_count(bits)), 0)"}
    )


def _build_manifest_entries(
    runs: DataFrame, readings: DataFrame, logins: DataFrame, stored_report: DataFrame
) -> DataFrame:
    """Return the input counts, output counts and status of each run."""
    for counts in (
        _count_lines(readings, "row_seq", "n_readings"),
        _count_lines(logins, "line_no", "n_register_lines"),
        aggregate_by(
            stored_report,
            ["run_id"],
            n_report_rows="count(*)",
            n_results="count(result)",
        ),
    ):
        runs = runs.join(counts, "run_id", "left")
    status_expr = """CASE
        WHEN n_readings IS NULL THEN 'no_export'
        WHEN n_register_lines IS NULL THEN 'no_register'
        WHEN n_report_rows IS NULL THEN 'no_rows'
        ELSE 'reported' END"""
    return with_columns(runs, run_status=status_expr).fillna(
        0, subset=list(_COUNT_COLUMNS)
    )


class Backfill:
    """Resumable backfill that maintains a `report` table and a `manifest` of completed runs.

    A run is added to the manifest only after its rows are written. If the job stops between the two
    writes, the run is reprocessed and its new rows replace the stored ones.
    """

    def __init__(self, archive: Archive, folder: str, rules: Rules = USUAL) -> None:
        self.archive = archive
        self.rules = rules
        self.report = KeyedTable(
            archive.spark,
            f"{folder}/report",
            schemas.get_report_schema(rules),
            ["run_id"],
        )
        self.manifest = AppendOnlyTable(
            archive.spark, f"{folder}/manifest", MANIFEST_SCHEMA
        )

    def run(self, portions: int, stop_after: int | None = None) -> DataFrame:
        """Process the pending runs and return the manifest.

        `portions` is the number of batches for the whole archive, including those already completed.
        If `stop_after` is set, process at most that many batches and leave the rest for the next call.
        """
        validate_configuration(
            self.archive["element_settings"], self.archive["compound_conversions"]
        )
        pending_runs, batch_ranges = self._plan(
            max(1, portions - self.manifest.next_revision())
        )
        for ranges in batch_ranges[:stop_after]:
            self._report_portion(ranges.select(pending_runs), ranges)
        return self.manifest.read()

    def _plan(self, portions: int) -> tuple[DataFrame, list[RunRanges]]:
        """Return the pending runs and ranges that split them about evenly. Unlike hashes, ranges allow predicate pushdown."""
        runs = (
            self.archive["readings"]
            .select("run_id")
            .union(self.archive["sample_logins"].select("run_id"))
        )
        percentiles = ", ".join(f"{i} / {portions}" for i in range(1, portions + 1))
        pending_runs, metrics = materialize_with_metrics(
            runs.distinct().join(self.manifest.read(), "run_id", "left_anti"),
            low="min(run_id)",
            high="max(run_id)",
            cuts=f"percentile_approx(run_id, array({percentiles}))",
        )
        min_id, max_id, split_points = metrics.values()
        bounds = (
            sorted(
                {
                    min_id - 1,
                    max_id,
                    *(point for point in split_points if min_id <= point <= max_id),
                }
            )
            if split_points
            else []
        )
        return pending_runs, [
            RunRanges(((lower + 1, upper),)) for lower, upper in pairwise(bounds)
        ]

    def _report_portion(self, runs: DataFrame, ranges: RunRanges) -> None:
        readings, logins = (
            ranges.select(self.archive[table])
            for table in ("readings", "sample_logins")
        )
        pending_logins = spread_join(logins, runs, ["run_id"], "left_semi")
        calculation = Calculation(
            self.archive.replacing(readings=readings, sample_logins=pending_logins),
            self.rules,
        )
        revision = self.report.next_revision()
        self.report.replace(calculation.report, runs, revision, rebalance=False)
        self.manifest.append(
            _build_manifest_entries(
                runs, readings, logins, self.report.written_in(revision)
            )
        )
