"""Joins, filters and per-group row selection optimized for skewed keys and expensive columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fumetrace.functions.formulas import aggregate_by

# Consecutive runs are grouped into blocks. Stored tables have one directory per block.
RUN_BLOCK_BITS = 20


def run_route(run_id: str) -> str:
    """Return a SQL expression for a run's partition key.

    Each block has its own range of 1024 consecutive keys. This fills partitions evenly and limits
    each task to rows from a few directories, regardless of archive size.
    """
    block = f"int(shiftright(bigint({run_id}), {RUN_BLOCK_BITS}) & {2**20 - 1})"
    return f"({block} * 1024 + (hash(bigint({run_id})) & 1023))"


def _with_derived_keys(keys: Sequence[str], by_run: bool) -> list[str]:
    """Append a hash of the first key, independent of its integer width, and the run partition key if `by_run`."""
    if by_run:
        return [*keys, f"hash(bigint({keys[0]}))", run_route(keys[0])]
    return [*keys, f"hash(string({keys[0]}))"]


def spread_join(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join rows to a per-key summary so that adaptive query execution (AQE) can split skewed keys.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. A summary grouped by the join keys violates the first condition,
    and grouping the result by more keys violates the second. An extra join key derived from the
    first key restores both. There is no broadcast hint: summaries grow with the archive, so Spark decides
    based on their size. Two DataFrames from `repartition_by_run` are joined without a shuffle.
    """
    right_keys = [f"_their_{key}" for key in keys]
    value_cols = [name for name in summary.columns if name not in keys]
    right_df = summary.selectExpr(
        *(f"{key} AS {alias}" for key, alias in zip(keys, right_keys)), *value_cols
    )
    join_keys = (
        _with_derived_keys(names, by_run=keys[0] == "run_id")
        for names in (keys, right_keys)
    )
    join_condition = " AND ".join(
        f"{left} = {right}" for left, right in zip(*join_keys)
    )
    return rows.join(right_df, F.expr(join_condition), how).drop(*right_keys)


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join with null-safe equality. Key columns appear once, and skew is handled as in `spread_join`."""
    key_list = ", ".join(keys)
    left_df, right_df = (
        df.selectExpr(f"struct({key_list}) AS _key", f"* EXCEPT ({key_list})")
        for df in (rows, other)
    )
    return left_df.join(right_df, "_key", how).selectExpr("_key.*", "* EXCEPT (_key)")


def full_join_colocated(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    partition_col: str | None = None,
) -> DataFrame:
    """Perform a null-safe full outer join on keys that include `run_id`. Key columns appear once.

    No shuffle is needed if both sides come from `repartition_by_run` or are co-partitioned by `partition_col`.
    That column must be non-null and determined by the keys. It is dropped from the result.
    """
    right_aliases = {key: f"_their_{key}" for key in (*keys, partition_col) if key}
    partition_exprs = (
        (partition_col, right_aliases[partition_col])
        if partition_col
        else map(run_route, ("run_id", right_aliases["run_id"]))
    )
    join_condition = " AND ".join(
        [
            *(f"{key} <=> {right_aliases[key]}" for key in keys),
            " = ".join(partition_exprs),
        ]
    )
    joined_df = rows.join(
        other.withColumnsRenamed(right_aliases), F.expr(join_condition), "full"
    )
    coalesced_keys = (f"coalesce({key}, {right_aliases[key]}) AS {key}" for key in keys)
    return joined_df.selectExpr(
        *coalesced_keys,
        f"* EXCEPT ({', '.join([*right_aliases, *right_aliases.values()])})",
    )


def aggregate_colocated(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Like `aggregate_by`, but avoid a shuffle if the first key is `run_id` and the rows come from `repartition_by_run`."""
    if keys[0] != "run_id":
        return aggregate_by(rows, keys, **aggregates)
    keyed_df = rows.withColumn("_route", F.expr(run_route("run_id")))
    return aggregate_by(keyed_df, [*keys, "_route"], **aggregates).drop("_route")


def _select_row_per_group(
    agg_func: str,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, str],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    fields = ", ".join([*order, *(name for name in value_cols if name not in order)])
    grouped_df = aggregate_colocated(
        rows, keys, _picked=f"{agg_func}(struct({fields}))", **aggregates
    )
    return grouped_df.selectExpr(
        *keys, *(f"_picked.{name}" for name in value_cols), *aggregates
    )


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the first row of each group by `order`, along with any additional group aggregates.

    Uses an aggregation instead of a ranking window, so each map task shuffles at most one row per
    group, regardless of group size. The `order` expressions sort ascending, with nulls first.
    """
    return _select_row_per_group("min", rows, keys, order, aggregates)


def last_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the last row of each group by `order`. See `first_per_group`."""
    return _select_row_per_group("max", rows, keys, order, aggregates)


def filter_without_pushdown(
    rows: DataFrame, condition: str, *barrier_cols: str
) -> DataFrame:
    """Filter on expensive columns without evaluating them twice.

    Spark pushes a regular filter below the projection by inlining the column expressions into it.
    Exploding an array of zero or one elements selects the same rows but cannot be pushed down.
    This also blocks pushdown of later filters on `barrier_cols`, such as those inferred from joins.
    """
    column_list = ", ".join(barrier_cols)
    return rows.selectExpr(
        f"* EXCEPT ({column_list})",
        f"inline(if({condition}, array(struct({column_list})), NULL))",
    )
