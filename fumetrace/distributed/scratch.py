"""Materialize intermediate tables in the shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from fumetrace.functions.formulas import aggregate_by
from fumetrace.sources.filesystem import make_temporary_folder, remove_temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_lock = Lock()
_active_write_counts: Counter[SparkSession] = Counter()
_previous_cleanup_settings: dict[SparkSession, str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_tables: ContextVar[list[DataFrame]] = ContextVar("scoped_tables")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty subdirectory of the checkpoint directory that lasts for the application's lifetime."""
    return make_temporary_folder(spark, shared_folder(spark))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files on completion instead of waiting for garbage collection.

    The setting is session-wide, so with concurrent writes the last thread to finish restores it.
    """
    with _cleanup_lock:
        if not _active_write_counts[spark]:
            _previous_cleanup_settings[spark] = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        _active_write_counts[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            _active_write_counts[spark] -= 1
            if not _active_write_counts[spark]:
                del _active_write_counts[spark]
                spark.conf.set(
                    _SHUFFLE_CLEANUP_SETTING, _previous_cleanup_settings.pop(spark)
                )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating lineage and giving the planner size statistics."""
    spark = rows.sparkSession
    path = create_scratch_dir(spark)
    with _shuffle_cleanup_enabled(spark):
        rows.write.mode("append").parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    _scoped_tables.get([]).append(materialized_df)
    return materialized_df


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files of tables returned by `materialize`, which must not be read again. Other tables are ignored."""
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            remove_temporary_folder(table.sparkSession, path)


@contextmanager
def releasing_tables() -> Iterator[None]:
    """Release all tables materialized inside the `with` block on exit."""
    intermediate_dfs: list[DataFrame] = []
    token = _scoped_tables.set(intermediate_dfs)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        release_materialized(*intermediate_dfs)


def materialize_step(step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `step`, then release the intermediate tables it materialized."""
    intermediate_dfs: list[DataFrame] = []
    token = _scoped_tables.set(intermediate_dfs)
    try:
        result_df = step()
    finally:
        _scoped_tables.reset(token)
    materialized_df = materialize(result_df)
    release_materialized(*intermediate_dfs)
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and return the result together with a dict of table-level aggregates."""
    materialized_df = materialize(rows)
    (metrics,) = aggregate_by(materialized_df, [], **aggregates).collect()
    return materialized_df, metrics.asDict()
