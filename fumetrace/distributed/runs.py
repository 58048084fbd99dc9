"""Colocate each run's rows in one partition so that downstream joins and aggregations need no shuffle.

Spark reuses a partitioning by ID whenever the ID expression is one of the keys. `spread_join` and
`aggregate_colocated` therefore add the run partition key to any keys that start with `run_id`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fumetrace.distributed.joins import run_route, spread_join
from fumetrace.distributed.scratch import materialize
from fumetrace.functions.formulas import with_columns, aggregate_by

RUN_PARTITION_KEY = run_route("run_id")

_LINES_PER_PARTITION = 500_000
_LARGEST_RUNS_PER_PARTITION_KEY = 20
_MAX_NAMED_RUNS = 1000
_MAX_BROADCAST_RUNS = 1_000_000
_CHUNK_BITS = 15


def estimate_num_partitions(spark: SparkSession, n_lines: int) -> int:
    """Return a partition count that bounds the lines per partition and is a multiple of the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * (n_lines // (num_cores * _LINES_PER_PARTITION) + 1)


class RunSizes:
    """Identifies runs too large to colocate and estimates the partition count for the remaining runs.

    A run is large if it has more than `max_lines` rows in `lines`, or if the runs sharing its partition key
    total many times that limit. Only `run_id` is read. A small number of large runs is selected with an
    IN filter, which is pushed down to the file scans. Otherwise their IDs are materialized and joined.
    """

    def __init__(self, lines: DataFrame, max_lines: int) -> None:
        counts = aggregate_by(lines, ["run_id"], n="count(*)")
        lines_per_key = (
            f"sum(if(n > {max_lines}, 0, n)) OVER (PARTITION BY {RUN_PARTITION_KEY})"
        )
        is_large = f"n > {max_lines} OR {lines_per_key} > {_LARGEST_RUNS_PER_PARTITION_KEY * max_lines}"
        masked_counts = with_columns(counts, run_id=f"if({is_large}, run_id, NULL)")
        self._sizes = aggregate_by(masked_counts, ["run_id"], n="sum(n)")
        # Normal-sized runs are grouped under a null run_id, which sorts first.
        sizes_by_run = dict(self._sizes.orderBy("run_id").take(_MAX_NAMED_RUNS + 2))
        self.partitions = estimate_num_partitions(
            lines.sparkSession, sizes_by_run.pop(None, 0)
        )
        self.any_large = bool(sizes_by_run)
        self._named = (
            ", ".join(map(str, sizes_by_run))
            if len(sizes_by_run) <= _MAX_NAMED_RUNS
            else None
        )
        if self._named is None:
            self._sizes = materialize(self._sizes)

    def ordinary(self, df: DataFrame) -> DataFrame:
        """Return the rows of runs that fit in a single task."""
        return self._select(df, "NOT IN", "left_anti") if self.any_large else df

    def large(self, df: DataFrame) -> DataFrame:
        """Return the rows of runs that are too large to colocate."""
        return self._select(df, "IN", "left_semi") if self.any_large else df.limit(0)

    def _select(self, df: DataFrame, operator: str, join_type: str) -> DataFrame:
        if self._named is None:
            return spread_join(df, self._sizes, ["run_id"], join_type)
        return df.filter(f"run_id {operator} ({self._named})")


class RunSet:
    """The materialized distinct run IDs of a DataFrame, used to filter other tables.

    The IDs are broadcast if their count is within a limit, to avoid shuffling the filtered tables.
    """

    def __init__(self, df: DataFrame) -> None:
        self.ids = materialize(df.select("run_id").distinct())
        self.size = self.ids.count()

    def within(self, df: DataFrame) -> DataFrame:
        """Return the rows whose run is in this set."""
        return self._select(df, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose run is not in this set."""
        return self._select(df, "left_anti")

    def _select(self, df: DataFrame, join_type: str) -> DataFrame:
        if self.size > _MAX_BROADCAST_RUNS:
            return spread_join(df, self.ids, ["run_id"], join_type)
        return df.join(
            F.broadcast(self.ids.toDF("_listed")), F.expr("run_id = _listed"), join_type
        )


def repartition_by_run(df: DataFrame, num_partitions: int) -> DataFrame:
    """Shuffle all rows of a run into one partition, using the same assignment for every table."""
    return df.repartitionById(num_partitions, F.expr(RUN_PARTITION_KEY))


def repartition_by_run_chunk(
    lines: DataFrame, position: str, num_partitions: int
) -> DataFrame:
    """Repartition by chunks of consecutive lines within a run, so that long runs are split across tasks.

    Joins and aggregations need no further shuffle if their keys include the added `_stretch` column.
    """
    chunk_key = f"{RUN_PARTITION_KEY} + (hash(shiftright(bigint({position}), {_CHUNK_BITS})) & {2**29 - 1})"
    return with_columns(lines, _stretch=chunk_key).repartitionById(
        num_partitions, F.col("_stretch")
    )


def distinct_colocated(df: DataFrame) -> DataFrame:
    """Deduplicate a DataFrame with a `run_id` column, avoiding a shuffle if it comes from `repartition_by_run`."""
    return with_columns(df, _route=RUN_PARTITION_KEY).distinct().drop("_route")
