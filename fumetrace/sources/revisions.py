"""Versioned tables with numbered revisions, for jobs that must recover after a restart.

Each revision is written to its own directory and is committed only once its marker file exists. Files
are immutable, so a crash cannot corrupt stored data, and a partially written attempt is never read.
Each table supports only one writer at a time.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fumetrace import schemas
from fumetrace.distributed.joins import spread_join
from fumetrace.distributed.runs import RunSet
from fumetrace.functions.formulas import aggregate_by
from fumetrace.sources.filesystem import list_names, make_folder, touch
from fumetrace.sources.run_tables import RUN_BLOCK, RunRanges, write_by_run


class VersionedTable(ABC):
    """Base table. `rows/` holds all write attempts, `finished/` marks commits, and `compacted/` marks full snapshots."""

    # Secondary sort columns for a run's rows within a file.
    sorted_by: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema

    @abstractmethod
    def read(
        self, runs: RunRanges | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to `runs` or as it was before revision `before`."""

    def revisions(self) -> list[int]:
        """Return the committed revision numbers in ascending order."""
        return list(self._marked("finished"))

    def next_revision(self) -> int:
        """Return the revision number following the last committed one."""
        return max(self.revisions(), default=-1) + 1

    def written_in(self, *revisions: int) -> DataFrame:
        """Return the rows written by the given revisions."""
        attempts = self._marked("finished")
        return self._scan(
            "rows", self.schema, [attempts[revision] for revision in revisions]
        ).drop("_revision")

    def n_pieces(self) -> int:
        """Return the number of revisions that a read has to merge."""
        return len(self._attempts(None))

    def compact(self) -> None:
        """Write a full snapshot for later reads to start from. Call this periodically as revisions accumulate."""
        if revisions := self.revisions():
            attempt = _new_attempt_id(revisions[-1])
            self._write(self.read(), "rows", attempt)
            self._mark("compacted", attempt)

    def _marked(self, marker_dir: str) -> dict[int, str]:
        attempts = list_names(self.spark, f"{self.folder}/{marker_dir}")
        return dict(
            sorted((int(attempt.partition("-")[0]), attempt) for attempt in attempts)
        )

    def _mark(self, marker_dir: str, attempt: str) -> None:
        touch(self.spark, f"{self.folder}/{marker_dir}/{attempt}")

    def _attempts(self, before: int | None) -> list[str]:
        """Return the attempt IDs of the latest snapshot, if any, and subsequent commits, all prior to `before`."""
        snapshots, commits = (
            [
                entry
                for entry in self._marked(marker_dir).items()
                if before is None or entry[0] < before
            ]
            for marker_dir in ("compacted", "finished")
        )
        deltas = [
            commit
            for commit in commits
            if not snapshots or commit[0] > snapshots[-1][0]
        ]
        return [attempt for _, attempt in snapshots[-1:] + deltas]

    def _begin(self, revision: int | None) -> str | None:
        """Return a new attempt ID for the given or next revision, or None if it is already committed."""
        if revision is None:
            return _new_attempt_id(self.next_revision())
        return None if revision in self.revisions() else _new_attempt_id(revision)

    def _write(
        self, df: DataFrame, part: str, attempt: str, rebalance: bool = True
    ) -> None:
        path = f"{self.folder}/{part}/attempt={attempt}"
        if "run_id" in df.columns:
            write_by_run(df, path, rebalance, self.sorted_by)
        else:
            df.write.parquet(path)

    def _scan(
        self,
        part: str,
        schema: StructType,
        attempts: Sequence[str],
        runs: RunRanges | None = None,
    ) -> DataFrame:
        """Read the rows that `attempts` wrote to the `part` subdirectory, adding a `_revision` column."""
        base_path = f"{self.folder}/{part}"
        paths = [f"{base_path}/attempt={attempt}" for attempt in attempts]
        reader = self.spark.read.schema(
            schemas.table(schema, attempt=schemas.TEXT, **{RUN_BLOCK: schemas.LONG})
        )
        df = (
            reader.option("basePath", base_path).parquet(*paths)
            if paths
            else reader.parquet().limit(0)
        )
        revision_expr = "bigint(substring_index(attempt, '-', 1)) AS _revision"
        return (runs.select(df) if runs else df).selectExpr(
            f"* EXCEPT (attempt, {RUN_BLOCK})", revision_expr
        )


def _new_attempt_id(revision: int) -> str:
    return f"{revision}-{uuid4().hex}"


class AppendOnlyTable(VersionedTable):
    """A versioned table in which each revision appends rows."""

    def append(
        self, df: DataFrame, revision: int | None = None, rebalance: bool = True
    ) -> None:
        """Append rows as the given or next revision. Does nothing if that revision is already committed."""
        if attempt := self._begin(revision):
            self._write(df.selectExpr(*self.schema.names), "rows", attempt, rebalance)
            self._mark("finished", attempt)

    def read(
        self, runs: RunRanges | None = None, before: int | None = None
    ) -> DataFrame:
        return self._scan("rows", self.schema, self._attempts(before), runs).drop(
            "_revision"
        )


class KeyedTable(VersionedTable):
    """A merge-on-read table in which each revision replaces all rows for a set of keys. Keys must not be null.

    The cost of a revision depends only on the rows it writes. It records their keys in `keys/`, and
    reads filter out rows superseded by a later revision.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, key: Sequence[str]
    ) -> None:
        super().__init__(spark, folder, schema)
        self.key = list(key)

    def replace(
        self,
        df: DataFrame,
        keys: DataFrame | None = None,
        revision: int | None = None,
        rebalance: bool = True,
    ) -> None:
        """Upsert `df` as the given or next revision, replacing all existing rows for `keys`.

        `keys` defaults to the keys in `df`, and must include every key in `df` that already has rows. Keys with no
        new rows are deleted. Does nothing if the revision is already committed. For `rebalance`, see `write_by_run`.
        """
        if attempt := self._begin(revision):
            self._write(df.selectExpr(*self.schema.names), "rows", attempt, rebalance)
            if self.revisions():
                replaced_keys = (
                    self._scan("rows", self.schema, [attempt]) if keys is None else keys
                )
                self._write(
                    replaced_keys.select(*self.key).distinct(),
                    "keys",
                    attempt,
                    rebalance,
                )
            self._mark("finished", attempt)

    def add(
        self,
        df: DataFrame,
        revision: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Append `df` as the given or next revision, keeping any existing rows with the same keys.

        `check` is called with the rows read back from storage. If it raises, the revision is not committed.
        """
        if attempt := self._begin(revision):
            self._write(df.selectExpr(*self.schema.names), "rows", attempt)
            make_folder(self.spark, f"{self.folder}/keys/attempt={attempt}")
            if check:
                check(self._scan("rows", self.schema, [attempt]).to(self.schema))
            self._mark("finished", attempt)

    def replaced_in(self, revision: int) -> DataFrame:
        """Return the rows that `revision` replaced or deleted. Not supported for the first revision."""
        keys = self._keys([self._marked("finished")[revision]])
        runs = RunRanges.covering(keys) if "run_id" in self.key else None
        previous_df = self.read(runs, before=revision)
        if self.key == ["run_id"]:
            return RunSet(keys).within(previous_df)
        return spread_join(previous_df, keys, self.key, "left_semi")

    def read(
        self, runs: RunRanges | None = None, before: int | None = None
    ) -> DataFrame:
        return self._combine(self._attempts(before), runs)

    def read_large(self) -> DataFrame:
        """Read a large table whose key includes `run_id`, shuffling only the runs that have replaced keys."""
        attempts = self._attempts(None)
        if len(attempts) < 2:
            return self.read()
        keys = self._keys(attempts[1:])
        updated_runs = RunSet(keys)
        previous_df, latest_df = (
            self._scan("rows", self.schema, subset)
            for subset in (attempts[:-1], attempts[-1:])
        )
        retained_df = self._drop_replaced(updated_runs.within(previous_df), keys)
        return (
            latest_df.unionByName(updated_runs.outside(previous_df))
            .unionByName(retained_df)
            .to(self.schema)
        )

    def read_since(self, revision: int, runs: RunRanges | None = None) -> DataFrame:
        """Return the current rows that were written in `revision` or later."""
        return self._combine(
            [
                attempt
                for number, attempt in self._marked("finished").items()
                if number >= revision
            ],
            runs,
        )

    def _combine(self, attempts: Sequence[str], runs: RunRanges | None) -> DataFrame:
        df = self._scan("rows", self.schema, attempts, runs)
        if len(attempts) > 1:
            df = self._drop_replaced(df, self._keys(attempts[1:], runs))
        return df.to(self.schema)

    def _drop_replaced(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        latest_revisions = aggregate_by(keys, self.key, _latest="max(_revision)")
        return (
            spread_join(df, latest_revisions, self.key)
            .filter("_latest IS NULL OR _revision >= _latest")
            .drop("_latest")
        )

    def _keys(
        self, attempts: Sequence[str], runs: RunRanges | None = None
    ) -> DataFrame:
        return self._scan(
            "keys", schemas.select_fields(self.schema, *self.key), attempts, runs
        )
