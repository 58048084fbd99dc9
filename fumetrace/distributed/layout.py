"""Repartitioning strategies for cases where Spark's default size-based partitioning is unsuitable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fumetrace.distributed.series import RunningAggregate, scan_series
from fumetrace.functions.formulas import with_columns

_ROWS_PER_FIXED_PARTITION = 100_000


def repartition_without_coalescing(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition to the configured shuffle partition count, preventing AQE from coalescing partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_by_cost(
    df: DataFrame, cost_expr: str, keys: Sequence[str], cost_per_task: int
) -> DataFrame:
    """Balance partitions by the sum of `cost_expr`, which must be positive. `keys` must uniquely identify rows.

    Rows are sorted by descending cost and split by cumulative cost, so a task exceeds its share by
    at most one row. There is at least one task per core, and more as the total cost grows.
    """
    cumulative_df = scan_series(
        with_columns(df, _rank=f"-({cost_expr})"),
        [],
        ["_rank", *keys],
        _before=RunningAggregate("sum", cost_expr),
    )
    (total_cost,) = cumulative_df.selectExpr(f"nvl(sum({cost_expr}), 1)").first()
    num_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism, total_cost // cost_per_task + 1
    )
    partition_id = F.expr(f"int(nvl(_before, 0) / {total_cost} * {num_tasks})")
    return cumulative_df.repartitionById(num_tasks, partition_id).drop(
        "_rank", "_before"
    )


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], num_rows: int
) -> DataFrame:
    """Repartition and sort so that the layout depends only on the data, not on input files or the cluster.

    MLlib generates random numbers and sums per partition, so a seeded fit is reproducible only on the same layout.
    """
    return df.repartition(
        num_rows // _ROWS_PER_FIXED_PARTITION + 1, *keys
    ).sortWithinPartitions(*keys)
