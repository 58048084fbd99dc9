"""Move long-inactive runs from the live archive to cold storage.

Runs that share an order move together or not at all. Each move is logged, copied and verified before its
rows are removed from the live archive. Every step is an idempotent revision, so the job can be interrupted
at any point. No files are deleted: a removed run is excluded from all later reads and compactions.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from functools import partial, reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from fumetrace import schemas
from fumetrace.audits.register import group_linked_runs
from fumetrace.distributed.joins import spread_join
from fumetrace.distributed.scratch import materialize_with_metrics
from fumetrace.functions.formulas import with_columns, aggregate_by
from fumetrace.schemas import LONG, TEXT, TIME
from fumetrace.sources.archive import Archive, get_stored_table
from fumetrace.sources.filesystem import exists, touch
from fumetrace.sources.revisions import AppendOnlyTable, KeyedTable
from fumetrace.sources.run_tables import RunRanges

# Tables to move, each mapped to the SQL expression for its activity timestamp.
ACTIVITY_TIME_EXPRS = {
    "readings": "loaded_at",
    "sample_logins": "NULL",
    "login_amendments": "amended_at",
}
MANIFEST_SCHEMA = schemas.table(run_id=LONG, last_activity=TIME, decision=TEXT)
# The runs in a move, with each live table's next revision at the time the move was logged.
_MOVES_SCHEMA = schemas.table(run_id=LONG, **dict.fromkeys(ACTIVITY_TIME_EXPRS, LONG))


class VerificationError(RuntimeError):
    """Raised when a cold copy differs from the live rows. The copy is not committed and is retried on restart."""


def init_live_archive(source: Archive, live_folder: str) -> None:
    """Write the tables eligible for retirement as the first revision of a live archive. Repeated calls are no-ops."""
    for name in ACTIVITY_TIME_EXPRS:
        get_stored_table(source.spark, live_folder, name).replace(
            source[name], revision=0
        )


def classify_runs_for_retirement(
    tables: dict[str, DataFrame], cutoff: datetime
) -> DataFrame:
    """Return each run's `last_activity`, `group_run_id` and `decision`: `undated`, `active`, `linked` or `retired`.

    An inactive run is `linked` if shared orders connect it to an undated or active run.
    """
    activity_dfs = (
        df.selectExpr("run_id", f"{ACTIVITY_TIME_EXPRS[name]} AS moment")
        for name, df in tables.items()
    )
    runs = aggregate_by(
        reduce(DataFrame.union, activity_dfs), ["run_id"], last_activity="max(moment)"
    )
    grouped_runs = with_columns(
        runs.join(
            group_linked_runs(tables["sample_logins"]).select("run_id", "group_run_id"),
            "run_id",
            "left",
        ),
        group_run_id="nvl(group_run_id, run_id)",
        reason=f"""CASE WHEN last_activity IS NULL THEN 'undated'
            WHEN last_activity >= TIMESTAMP_NTZ '{cutoff.isoformat()}' THEN 'active' END""",
    )
    group_status = aggregate_by(
        grouped_runs, ["group_run_id"], is_held="count(reason) > 0"
    )
    decision_expr = "nvl(reason, if(is_held, 'linked', 'retired'))"
    return with_columns(
        spread_join(grouped_runs, group_status, ["group_run_id"]),
        decision=decision_expr,
    )


def _verify_copy(name: str, original: DataFrame, copy: DataFrame) -> None:
    """Compare row counts and summed checksums per run. Rows are also hashed as JSON so that nulls affect the checksum."""
    checksum_expr = (
        "cast(xxhash64(to_json(struct(*)), struct(*)) AS DECIMAL(19)) AS checksum"
    )
    signed_checksums = original.selectExpr("run_id", "1 AS sign", checksum_expr).union(
        copy.selectExpr("run_id", "-1", checksum_expr)
    )
    comparison = aggregate_by(
        signed_checksums,
        ["run_id"],
        differs="sum(sign) != 0 OR sum(sign * checksum) != 0",
    )
    if mismatch := comparison.filter("differs").first():
        raise VerificationError(
            f"the cold copy of run {mismatch.run_id} differs from its rows in {name}"
        )


class Retirement:
    """Move runs from the `live` to the `cold` tables and record decisions in `manifest`. `Archive` can open either folder."""

    def __init__(self, spark: SparkSession, live_folder: str, cold_folder: str) -> None:
        self.spark, self.cold_folder = spark, cold_folder
        self.live = {
            name: get_stored_table(spark, live_folder, name)
            for name in ACTIVITY_TIME_EXPRS
        }
        self.cold = {
            name: get_stored_table(spark, cold_folder, name)
            for name in ACTIVITY_TIME_EXPRS
        }
        self.manifest = KeyedTable(
            spark, f"{cold_folder}/manifest", MANIFEST_SCHEMA, ["run_id"]
        )
        self._moves = AppendOnlyTable(spark, f"{cold_folder}/moves", _MOVES_SCHEMA)

    def run(
        self, cutoff: datetime, portions: int = 1, stop_after: int | None = None
    ) -> None:
        """Resume any interrupted move, then retire the runs last active before `cutoff`, in `portions` batches.

        If `stop_after` is set, perform at most that many table writes and leave the rest for the next call.
        """
        if not all(table.revisions() for table in self.live.values()):
            raise FileNotFoundError("the live folder holds no stored archive")
        for _ in islice(self._steps(cutoff, portions), stop_after):
            pass

    def outcome(self) -> DataFrame:
        """Return the manifest with each run's current row counts in the live and cold archives."""
        location_dfs = (
            table.read().selectExpr("run_id", f"{tables is self.live} AS is_live")
            for tables in (self.live, self.cold)
            for table in tables.values()
        )
        count_exprs = {
            "n_live_rows": "count_if(is_live)",
            "n_cold_rows": "count_if(NOT is_live)",
        }
        row_counts = aggregate_by(
            reduce(DataFrame.union, location_dfs), ["run_id"], **count_exprs
        )
        return (
            self.manifest.read()
            .join(row_counts, "run_id", "left")
            .fillna(0, subset=list(count_exprs))
        )

    def _steps(self, cutoff: datetime, portions: int) -> Iterator[None]:
        for move_id in self._moves.revisions()[-1:]:
            if not exists(self.spark, self._done_marker(move_id)):
                yield from self._carry_out(move_id)
        percentiles = ", ".join(f"{i} / {portions}" for i in range(1, portions + 1))
        classified_runs, metrics = materialize_with_metrics(
            classify_runs_for_retirement(
                {name: table.read() for name, table in self.live.items()}, cutoff
            ),
            cuts=f"percentile_approx(group_run_id, array({percentiles})) FILTER (WHERE decision = 'retired')",
            last="max(group_run_id) FILTER (WHERE decision = 'retired')",
        )
        self.manifest.replace(classified_runs)
        pending_runs, (split_points, max_group_id) = (
            classified_runs.filter("decision = 'retired'"),
            metrics.values(),
        )
        # Batching by group ID range keeps linked runs in the same move and lets its scans skip most other runs.
        for upper_bound in (
            sorted({*split_points[:-1], max_group_id}) if split_points else []
        ):
            next_revisions = {
                name: f"{live_table.next_revision()}L"
                for name, live_table in self.live.items()
            }
            self._moves.append(
                with_columns(
                    pending_runs.filter(f"group_run_id <= {upper_bound}"),
                    **next_revisions,
                )
            )
            yield from self._carry_out(self._moves.revisions()[-1])
            pending_runs = pending_runs.filter(f"group_run_id > {upper_bound}")

    def _carry_out(self, move_id: int) -> Iterator[None]:
        """Move the runs' rows as of the time the move was logged. Rows that arrived later stay in the live archive."""
        move_entries = self._moves.written_in(move_id)
        runs = move_entries.select("run_id")
        ranges = RunRanges.covering(move_entries)
        revisions = move_entries.first()
        for name, live_table in self.live.items():
            rows_to_move = spread_join(
                live_table.read(ranges, before=revisions[name]),
                runs,
                ["run_id"],
                "left_semi",
            )
            # Append rather than overwrite, because late-arriving rows for a retired run are added by a later move.
            self.cold[name].add(
                rows_to_move, move_id, check=partial(_verify_copy, name, rows_to_move)
            )
            yield
        for name, live_table in self.live.items():
            live_table.replace(
                spread_join(
                    live_table.read_since(revisions[name], ranges),
                    runs,
                    ["run_id"],
                    "left_semi",
                ),
                runs,
            )
            yield
        touch(self.spark, self._done_marker(move_id))

    def _done_marker(self, move_id: int) -> str:
        return f"{self.cold_folder}/moves/done/{move_id}"
