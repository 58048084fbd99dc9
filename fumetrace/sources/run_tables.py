"""Parquet tables partitioned so that a few runs can be read without a full scan.

Partitioning by run would create billions of small files. Instead, each partition holds a block of
consecutive runs, and its files are sorted by run so that Parquet statistics enable data skipping.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fumetrace import schemas
from fumetrace.distributed.joins import RUN_BLOCK_BITS
from fumetrace.functions.formulas import with_columns, aggregate_by
from fumetrace.sources.filesystem import publish

RUN_BLOCK = "run_block"

# The mask does not change the result. Without it, Spark treats the block as part of the partitioning
# expression and reshuffles runs that are already co-located.
_RUN_BLOCK_EXPR = f"shiftright(run_id & {-(2**RUN_BLOCK_BITS)}, {RUN_BLOCK_BITS})"
_WRITERS_PER_BLOCK = 32
_BLOCKS_WITHOUT_SHUFFLE = 2
_MAX_RANGES = 16
_MAX_RUN_GROUPS = 4096

# High-cardinality columns, for which dictionary encoding overflows and saves no space.
_MEASUREMENT_COLUMNS = (
    """conc total_ug blank_corrected_ug qc_corrected_ug sample_bias sample_uncertainty
    element_tlv_ratio result tlv_ratio""".split()
)


def compute_covering_ranges(
    rows: DataFrame, value_expr: str
) -> tuple[tuple[int, int], ...]:
    """Return a few inclusive ranges that cover every integer value of `value_expr`, excluding the widest gaps."""
    for bucket_bits in (6, 18, 30, 52):
        bucketed = rows.selectExpr(
            f"bigint({value_expr}) AS value",
            f"shiftright(bigint({value_expr}), {bucket_bits}) AS part",
        )
        bounds = aggregate_by(
            bucketed, ["part"], low="min(value)", high="max(value)"
        ).take(_MAX_RUN_GROUPS + 1)
        if len(bounds) <= _MAX_RUN_GROUPS:
            break
    if not bounds:
        return ()
    bounds.sort()
    gaps = nlargest(
        _MAX_RANGES - 1, pairwise(bounds), key=lambda pair: pair[1].low - pair[0].high
    )
    gaps = sorted(
        (left.high, right.low) for left, right in gaps if right.low > left.high + 1
    )
    starts = [bounds[0].low, *(low for _, low in gaps)]
    ends = [*(high for high, _ in gaps), bounds[-1].high]
    return tuple(zip(starts, ends))


@dataclass(frozen=True)
class RunRanges:
    """A short list of inclusive run ID ranges, used for predicate pushdown into file scans."""

    ranges: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, *run_ids: int) -> RunRanges:
        """Create ranges that match exactly the given run IDs."""
        return cls(tuple((run_id, run_id) for run_id in run_ids))

    @classmethod
    def covering(cls, rows: DataFrame) -> RunRanges:
        """Create ranges that cover every run in `rows`, excluding the widest gaps between them."""
        return cls(compute_covering_ranges(rows, "run_id"))

    def select(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` to the run IDs within the ranges."""
        ranges_by_column = {"run_id": self.ranges} | (
            {RUN_BLOCK: self._block_ranges()} if RUN_BLOCK in rows.columns else {}
        )
        for column, ranges in ranges_by_column.items():
            predicate = " OR ".join(
                f"({column} >= {low} AND {column} <= {high})" for low, high in ranges
            )
            rows = rows.filter(predicate or "false")
        return rows

    def is_scattered(self) -> bool:
        """Return whether the runs may span too many partition directories to write without a shuffle."""
        return (
            sum(high - low + 1 for low, high in self._block_ranges())
            > _BLOCKS_WITHOUT_SHUFFLE
        )

    def _block_ranges(self) -> list[tuple[int, int]]:
        return sorted(
            {
                (low >> RUN_BLOCK_BITS, high >> RUN_BLOCK_BITS)
                for low, high in self.ranges
            }
        )


def rebalance_by_block(rows: DataFrame) -> DataFrame:
    """Shuffle rows by their output partition directory into evenly sized tasks."""
    salted = with_columns(
        rows,
        _block=_RUN_BLOCK_EXPR,
        _writer=f"pmod(hash(run_id), {_WRITERS_PER_BLOCK})",
    )
    return salted.hint("rebalance", "_block", "_writer").drop("_block", "_writer")


def with_run_block(rows: DataFrame) -> DataFrame:
    """Add the `RUN_BLOCK` column if missing. An existing one is kept so that Spark retains any known sort order."""
    return (
        rows
        if RUN_BLOCK in rows.columns
        else with_columns(rows, **{RUN_BLOCK: _RUN_BLOCK_EXPR})
    )


def _parquet_options(rows: DataFrame, then_by: Sequence[str]) -> dict[str, str]:
    """Return writer options that disable statistics and dictionary encoding where they only add overhead.

    Unsorted string and double columns have similar ranges on every page, so their statistics allow little skipping.
    """
    unsorted_columns = (
        name
        for name, dtype in rows.dtypes
        if dtype in ("string", "double") and name not in then_by
    )
    options = [
        "parquet.size.statistics.enabled",
        *(f"parquet.column.statistics.enabled#{name}" for name in unsorted_columns),
        *(
            f"parquet.enable.dictionary#{name}"
            for name in _MEASUREMENT_COLUMNS
            if name in rows.columns
        ),
    ]
    return dict.fromkeys(options, "false")


def write_by_run(
    rows: DataFrame,
    path: str,
    rebalance: bool = True,
    then_by: Sequence[str] = (),
    append: bool = False,
) -> None:
    """Write a new table, or `append` to an existing one, with each file sorted by run and then by `then_by`.

    Rebalancing shuffles rows by partition directory so that tasks do not each write to every directory, and
    splits runs that are too large for one task. It is unnecessary when each task already holds only a
    few run blocks, as in a micro-batch or the results of a `Calculation`.
    """
    rows = with_run_block(rebalance_by_block(rows) if rebalance else rows)
    writer = rows.sortWithinPartitions(RUN_BLOCK, "run_id", *then_by).write.partitionBy(
        RUN_BLOCK
    )
    writer.options(**_parquet_options(rows, then_by)).parquet(
        path, mode="append" if append else "error"
    )


def read_by_run(
    spark: SparkSession, path: str, schema: StructType, runs: RunRanges | None = None
) -> DataFrame:
    """Read a table written by `write_by_run`, optionally filtered to `runs`."""
    rows = spark.read.schema(
        schemas.table(schema, **{RUN_BLOCK: schemas.LONG})
    ).parquet(path)
    return (runs.select(rows) if runs else rows).drop(RUN_BLOCK)


def publish_by_run(
    rows: DataFrame, folder: str, name: str, rebalance: bool = True
) -> DataFrame:
    """Publish `rows` as the table `<folder>/<name>`, replacing any previous version, and read it back."""
    return publish_parts_by_run([rows], folder, name, rebalance)


def publish_parts_by_run(
    parts: Sequence[DataFrame], folder: str, name: str, rebalance: bool = True
) -> DataFrame:
    """Publish DataFrames with the same columns as one table, which becomes visible only after all are written.

    The parts are written separately because Spark would sort their entire union, but skips an already sorted part.
    """
    spark = parts[0].sparkSession

    def write_parts(path: str) -> None:
        for index, part in enumerate(parts):
            write_by_run(part, path, rebalance, append=index > 0)

    return read_by_run(
        spark,
        publish(spark, folder, name, write_parts),
        parts[0].drop(RUN_BLOCK).schema,
    )
