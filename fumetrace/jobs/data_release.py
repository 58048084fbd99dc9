"""Publish the latest results for external research, anonymized so that no group identifies a single customer.

A cell contains the results for one element, unit and period. It is released only if it has enough
distinct orders. Results are grouped by month, and those in small cells are generalized to quarter and
then to year; the rest are suppressed. The release has no identifiers, and values have two significant figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fumetrace import schemas
from fumetrace.analytics.exposures import get_latest_result_rows
from fumetrace.calculation import Calculation
from fumetrace.distributed.joins import spread_join
from fumetrace.distributed.scratch import materialize
from fumetrace.distributed.series import add_row_numbers
from fumetrace.functions.formulas import with_columns, aggregate_by, text
from fumetrace.functions.times import month_start, year_month
from fumetrace.operators.rounding import round_report
from fumetrace.rules import USUAL, Rules
from fumetrace.schemas import BOOLEAN, LONG, TEXT
from fumetrace.sources.archive import Archive
from fumetrace.sources.filesystem import publish

RELEASE_TABLE = "release"
WITHHELD_TABLE = "withheld"
RELEASE_SCHEMA = schemas.table(
    analyte=TEXT,
    units=TEXT,
    period=TEXT,
    n_orders=LONG,
    order_no=LONG,
    not_detected=BOOLEAN,
    result_text=TEXT,
)

_RESULT_TYPE_KEY = ["analyte", "units"]
_CELL_KEY = [*_RESULT_TYPE_KEY, "period"]
_MONTH_KEY = [*_RESULT_TYPE_KEY, "month"]
_YEAR_EXPR = "substring_index(string(month), '-', 1)"
_PERIOD_EXPRS = (
    year_month("month"),
    f"{_YEAR_EXPR} || '-Q' || quarter(month)",
    _YEAR_EXPR,
)


def _assign_periods(order_months: DataFrame, min_orders: int) -> DataFrame:
    """Return the finest releasable `period` for each result type and `month`, or null if there is none.

    All orders in a month get the same period, so this table scales with the number of months, not orders.
    """
    month_periods = materialize(
        with_columns(order_months.select(*_MONTH_KEY).distinct(), period="string(NULL)")
    )
    for period_expr in _PERIOD_EXPRS:
        candidates = with_columns(month_periods, tried=period_expr)
        unassigned = spread_join(
            order_months, candidates.filter("period IS NULL"), _MONTH_KEY, "inner"
        )
        cell_counts = aggregate_by(
            unassigned,
            [*_RESULT_TYPE_KEY, "tried"],
            n_orders="count(DISTINCT order_id)",
        )
        with_counts = spread_join(candidates, cell_counts, [*_RESULT_TYPE_KEY, "tried"])
        assigned = with_columns(
            with_counts,
            period=f"nvl(period, if(n_orders >= {min_orders}, tried, NULL))",
        )
        month_periods = materialize(assigned.select(*month_periods.columns))
    return month_periods


def release_results(
    archive: Archive,
    output_folder: str,
    min_orders: int = 5,
    secret: str = "",
    rules: Rules = USUAL,
) -> DataFrame:
    """Write the `release` table and the `withheld` counts per element and unit, and return the release.

    Orders within a cell are ranked by a hash of the order ID, cell key and `secret`, so their numbers cannot
    be linked across cells. With a secret, the numbers cannot be recomputed even if the IDs are known.
    """
    latest = get_latest_result_rows(
        Calculation(archive, rules).exposed, "order_id"
    ).filter("result > 0")
    month_expr = f"{month_start('measured_at')} AS month"
    results = materialize(
        latest.selectExpr(
            "order_id", *_RESULT_TYPE_KEY, month_expr, "not_detected", "result"
        )
    )
    order_months = materialize(results.select("order_id", *_MONTH_KEY).distinct())
    month_periods = _assign_periods(order_months, min_orders)
    with_periods = spread_join(results, month_periods, _MONTH_KEY)

    hash_expr = f"unhex(sha2(to_json(struct({text(secret)} AS secret, order_id, {', '.join(_CELL_KEY)})), 256))"
    releasable = spread_join(
        order_months, month_periods.filter("period IS NOT NULL"), _MONTH_KEY, "inner"
    )
    cell_orders = with_columns(
        releasable.select("order_id", *_CELL_KEY).distinct(), lot=hash_expr
    )
    numbered = add_row_numbers(cell_orders, _CELL_KEY, ["lot"]).withColumnsRenamed(
        {"position": "order_no", "length": "n_orders"}
    )
    released = round_report(
        spread_join(with_periods, numbered, ["order_id", *_CELL_KEY], "inner"),
        {"result": "result_text"},
    )
    # Partition and sort by published columns only, so that file layout and row order leak no information.
    sorted_release = (
        released.select(*RELEASE_SCHEMA.names)
        .hint("rebalance", *RELEASE_SCHEMA.names)
        .sortWithinPartitions(*RELEASE_SCHEMA.names)
    )
    publish(archive.spark, output_folder, RELEASE_TABLE, sorted_release.write.parquet)
    withheld_counts = aggregate_by(
        with_periods, _RESULT_TYPE_KEY, n_withheld="count_if(period IS NULL)"
    )
    publish(archive.spark, output_folder, WITHHELD_TABLE, withheld_counts.write.parquet)
    return read_release(archive.spark, output_folder)


def read_release(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the release written by `release_results`."""
    return spark.read.schema(RELEASE_SCHEMA).parquet(f"{output_folder}/{RELEASE_TABLE}")
