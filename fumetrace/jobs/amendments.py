"""Apply late amendments to the sample register and reissue the affected results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fumetrace import schemas
from fumetrace.calculation import Calculation
from fumetrace.distributed.joins import last_per_group, full_join_colocated
from fumetrace.distributed.runs import (
    RunSet,
    repartition_by_run_chunk,
    estimate_num_partitions,
)
from fumetrace.distributed.scratch import materialize
from fumetrace.functions.formulas import with_columns, double_literal
from fumetrace.operators.limits import validate_configuration
from fumetrace.rules import USUAL, Rules
from fumetrace.sources.archive import Archive
from fumetrace.sources.revisions import KeyedTable
from fumetrace.sources.run_tables import RunRanges

RELATIVE_TOLERANCE = 1e-9

# Evaluates to the rejection reason for an invalid amendment, or null for a valid one.
AMENDMENT_REJECTION_REASON = """CASE
    WHEN amended_at IS NULL THEN 'no_time'
    WHEN (change_type IN ('upsert', 'delete')) IS NOT TRUE THEN 'unknown_change_type' END"""

_REGISTER_LINE_KEY = ["run_id", "line_no"]
_PRECEDENCE = "struct(amended_at, amendment_id)"
_COMPARED_COLUMNS = ("result", "units", "not_detected")


class AmendedRegister:
    """A persisted copy of the archive's sample register into which amendments are merged.

    Each line records the amendment that last set it, and deleted lines are kept as tombstones. Merging
    is therefore idempotent and order-independent: an older amendment never overwrites a newer one.
    """

    def __init__(self, archive: Archive, folder: str) -> None:
        self.archive = archive
        self.lines = KeyedTable(
            archive.spark,
            f"{folder}/register",
            schemas.LOGIN_AMENDMENTS,
            _REGISTER_LINE_KEY,
        )
        self.quarantine = KeyedTable(
            archive.spark,
            f"{folder}/invalid_amendments",
            schemas.table(schemas.LOGIN_AMENDMENTS, reason=schemas.TEXT),
            ["run_id", "amendment_id"],
        )

    def merge(self, amendments: DataFrame) -> None:
        """Ingest new register lines from the archive, then `apply` the amendments."""
        self.adopt_new_lines()
        self.apply(amendments)

    def adopt_new_lines(self) -> None:
        """Insert the archive's register lines that are not yet stored. Amended and deleted lines count as stored."""
        new_lines = self.archive["sample_logins"].to(schemas.LOGIN_AMENDMENTS)
        if self.lines.revisions():
            new_lines = materialize(
                new_lines.join(self.lines.read(), _REGISTER_LINE_KEY, "left_anti")
            )
            if new_lines.isEmpty():
                return
        self.lines.replace(new_lines.distinct())

    def apply(self, amendments: DataFrame) -> None:
        """Apply valid amendments and quarantine invalid ones. Only changed lines are written."""
        run_ranges = RunRanges.covering(amendments)
        validated_df = with_columns(amendments, reason=AMENDMENT_REJECTION_REASON)
        self.quarantine.replace(
            validated_df.filter("reason IS NOT NULL").distinct(),
            rebalance=run_ranges.is_scattered(),
        )

        latest_df = last_per_group(
            validated_df.filter("reason IS NULL"), _REGISTER_LINE_KEY, [_PRECEDENCE]
        )
        amended_lines = self.lines.read(run_ranges).filter("amendment_id IS NOT NULL")
        applied_df = amended_lines.selectExpr(
            *_REGISTER_LINE_KEY, f"{_PRECEDENCE} AS applied"
        )
        updates_df = latest_df.join(applied_df, _REGISTER_LINE_KEY, "left").filter(
            f"applied IS NULL OR {_PRECEDENCE} > applied"
        )
        self.lines.replace(updates_df, rebalance=run_ranges.is_scattered())

    def read(self, run_ranges: RunRanges | None = None) -> DataFrame:
        """Return the non-deleted lines in the `sample_logins` schema, plus the `amendment_id` that last set each."""
        active_lines = self.lines.read(run_ranges).filter(
            "change_type IS DISTINCT FROM 'delete'"
        )
        return active_lines.selectExpr(*schemas.SAMPLE_LOGINS.names, "amendment_id")


def changed_results(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Return the report rows that were added or removed, or whose result, units or detection status changed."""
    reports = {"old": old_report, "new": new_report}
    compared_struct = f"struct({', '.join(_COMPARED_COLUMNS)})"
    num_partitions = estimate_num_partitions(
        new_report.sparkSession, max(report.count() for report in reports.values())
    )
    old_df, new_df = (
        repartition_by_run_chunk(
            report.selectExpr(*schemas.REPORT_KEY, f"{compared_struct} AS {side}"),
            "line_no",
            num_partitions,
        )
        for side, report in reports.items()
    )
    tolerance = f"{double_literal(RELATIVE_TOLERANCE)} * greatest(abs(old.result), abs(new.result))"
    change_kind = f"""CASE
        WHEN old IS NULL THEN 'added'
        WHEN new IS NULL THEN 'removed'
        WHEN old.units != new.units OR old.not_detected != new.not_detected
            OR isnull(old.result) != isnull(new.result) OR abs(new.result - old.result) > {tolerance} THEN 'changed' END"""
    value_exprs = (
        f"{side}.{name} AS {side}_{name}"
        for name in _COMPARED_COLUMNS
        for side in reports
    )
    joined_df = full_join_colocated(old_df, new_df, schemas.REPORT_KEY, "_stretch")
    return joined_df.selectExpr(
        *schemas.REPORT_KEY, f"{change_kind} AS change_kind", *value_exprs
    ).filter("change_kind IS NOT NULL")


class AmendedReport:
    """A persisted report that is kept in sync with an `AmendedRegister`.

    Report revision n reflects the register as of revision n. If the job is interrupted between the
    two writes, the next call detects that the report is stale and catches up.
    """

    def __init__(self, archive: Archive, folder: str, rules: Rules = USUAL) -> None:
        self.archive = archive
        self.rules = rules
        self.register = AmendedRegister(archive, folder)
        self.report = KeyedTable(
            archive.spark,
            f"{folder}/amended_report",
            schemas.get_report_schema(rules),
            ["run_id"],
        )

    def reissue(self, amendments: DataFrame) -> DataFrame:
        """Merge amendments, recalculate only the affected runs, and return the diff from `changed_results`.

        Register lines newly added to the archive are reported first, so they do not count as changes.
        """
        validate_configuration(
            self.archive["element_settings"], self.archive["compound_conversions"]
        )
        if not self.report.revisions():
            self.report.replace(
                Calculation(self.archive, self.rules).report, rebalance=False
            )
        was_in_sync = self.report.next_revision() >= self.register.lines.next_revision()
        self.register.adopt_new_lines()
        # An interrupted job leaves unreported changes pending. They must be included in the returned revision.
        if was_in_sync:
            self._catch_up()
        self.register.apply(amendments)
        return self.changes_in(self._catch_up())

    def _catch_up(self) -> int:
        """Recalculate the runs with unreported register changes and return the revision that both tables are then at."""
        revision = self.register.lines.revisions()[-1]
        if not (pending_revisions := range(self.report.next_revision(), revision + 1)):
            return revision
        affected_runs = RunSet(self.register.lines.written_in(*pending_revisions))
        run_ranges = RunRanges.covering(affected_runs.ids)
        readings, logins = map(
            affected_runs.within,
            (
                run_ranges.select(self.archive["readings"]),
                self.register.read(run_ranges),
            ),
        )
        calculation = Calculation(
            self.archive.replacing(readings=readings, sample_logins=logins), self.rules
        )
        self.report.replace(
            calculation.report, affected_runs.ids, revision, rebalance=False
        )
        return revision

    def changes_in(self, revision: int) -> DataFrame:
        """Return the changes made by a report revision, so that a lost diff can be regenerated."""
        return changed_results(
            self.report.replaced_in(revision), self.report.written_in(revision)
        )
