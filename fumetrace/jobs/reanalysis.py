"""Plan reanalysis runs for samples whose requested results have no passing spike."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fumetrace import schemas
from fumetrace.calculation import Calculation
from fumetrace.distributed.joins import spread_join
from fumetrace.distributed.scratch import materialize
from fumetrace.distributed.series import add_row_numbers
from fumetrace.functions.formulas import all_not_null, with_columns, aggregate_by
from fumetrace.operators.blanks import IS_EXPOSED, IS_FIELD_BLANK
from fumetrace.operators.requests import match_requested_results
from fumetrace.schemas import LONG, TEXT
from fumetrace.sources.filesystem import publish

PLAN_TABLE = "reanalysis_plan"
PLAN_SCHEMA = schemas.table(
    order_id=LONG, sample_number=TEXT, reason=TEXT, batch_no=LONG, batch_position=LONG
)

_SAMPLE_KEY = ["order_id", "sample_number"]
_BATCHES_PER_FOLDER = 10_000


class BatchPlacement(NamedTuple):
    """Assignment of `n_orders` orders of one `size`, from rank `first_rank`, to batches from `first_batch`, `per_batch` in each."""

    size: int
    first_rank: int
    n_orders: int
    first_batch: int
    per_batch: int


def first_fit_decreasing(
    counts_by_size: Mapping[int, int], capacity: int
) -> Iterator[BatchPlacement]:
    """Bin-pack orders, given as counts per size, largest first into the first batch with enough free capacity.

    Consecutive batches with the same free capacity are handled as one range, so the running time
    depends on the capacity rather than the number of orders.
    """
    batch_ranges = [(1, sum(counts_by_size.values()), capacity)]
    for size in sorted(counts_by_size, reverse=True):
        n_placed, updated_ranges = 0, []
        for first_batch, n_batches, free_slots in batch_ranges:
            while n_batches and (
                per_batch := min(free_slots // size, counts_by_size[size] - n_placed)
            ):
                n_used = min(n_batches, (counts_by_size[size] - n_placed) // per_batch)
                yield BatchPlacement(
                    size, n_placed + 1, n_used * per_batch, first_batch, per_batch
                )
                updated_ranges.append(
                    (first_batch, n_used, free_slots - per_batch * size)
                )
                first_batch = first_batch + n_used
                n_batches = n_batches - n_used
                n_placed = n_placed + n_used * per_batch
            if n_batches:
                updated_ranges.append((first_batch, n_batches, free_slots))
        batch_ranges = updated_ranges


def find_samples_to_reanalyze(calculation: Calculation) -> DataFrame:
    """Return samples with a requested element that never passed QC (`no_qc`), plus their orders' field blanks (`blank`)."""
    has_sample_key = all_not_null(*_SAMPLE_KEY)
    flagged = match_requested_results(
        calculation.report.filter(has_sample_key),
        calculation.request_catalog,
        keep_others=True,
    )
    element_status = aggregate_by(
        flagged,
        [*_SAMPLE_KEY, "analyte"],
        ordered="bool_or(matched_as IS NOT NULL)",
        backed=f"bool_or(qc_passed) FILTER (WHERE {IS_EXPOSED})",
    )
    no_qc_samples = materialize(
        element_status.filter("ordered AND NOT backed").select(*_SAMPLE_KEY).distinct()
    )
    blanks = calculation.register.filter(
        f"{IS_FIELD_BLANK} AND {has_sample_key}"
    ).select(*_SAMPLE_KEY)
    related_blanks = spread_join(
        blanks, no_qc_samples.select("order_id").distinct(), ["order_id"], "left_semi"
    )
    combined = with_columns(no_qc_samples, lacks_qc="true").union(
        with_columns(related_blanks, lacks_qc="false")
    )
    return aggregate_by(
        combined, _SAMPLE_KEY, reason="if(bool_or(lacks_qc), 'no_qc', 'blank')"
    )


def pack_orders(samples: DataFrame, capacity: int = 100) -> DataFrame:
    """Add `batch_no` and `batch_position`. Orders are never split; an order larger than `capacity` gets its own batch."""
    samples = materialize(samples)
    order_sizes = aggregate_by(
        samples, ["order_id"], size=f"least(count(*), {capacity})"
    )
    ranked_orders = add_row_numbers(order_sizes, ["size"], ["order_id"])
    # Safe to collect and broadcast: there are at most `capacity` sizes, and so at most 2 * capacity**2 placements.
    counts_by_size = dict(order_sizes.groupBy("size").count().collect())
    placement_schema = schemas.table(**dict.fromkeys(BatchPlacement._fields, LONG))
    placements = samples.sparkSession.createDataFrame(
        list(first_fit_decreasing(counts_by_size, capacity)), placement_schema
    )
    order_batches = (
        ranked_orders.join(F.broadcast(placements), "size")
        .filter("position - first_rank BETWEEN 0 AND n_orders - 1")
        .selectExpr(
            "order_id",
            "first_batch + (position - first_rank) DIV per_batch AS batch_no",
        )
    )
    numbered = add_row_numbers(
        spread_join(samples, order_batches, ["order_id"]), ["batch_no"], _SAMPLE_KEY
    )
    return numbered.withColumnRenamed("position", "batch_position").drop("length")


def plan_reanalysis(
    calculation: Calculation, output_folder: str, capacity: int = 100
) -> DataFrame:
    """Write the plan partitioned by batch range, overwriting any existing plan, and return it."""
    batched_samples = pack_orders(find_samples_to_reanalyze(calculation), capacity)
    plan = with_columns(
        batched_samples, batch_block=f"batch_no DIV {_BATCHES_PER_FOLDER}"
    )
    sorted_plan = plan.hint("rebalance", "batch_block").sortWithinPartitions(
        "batch_block", "batch_no", "batch_position"
    )
    publish(
        plan.sparkSession,
        output_folder,
        PLAN_TABLE,
        sorted_plan.write.partitionBy("batch_block").parquet,
    )
    return read_plan(plan.sparkSession, output_folder)


def read_plan(
    spark: SparkSession, output_folder: str, batch_no: int | None = None
) -> DataFrame:
    """Read the stored plan, optionally filtered to a single batch."""
    plan = spark.read.schema(schemas.table(PLAN_SCHEMA, batch_block=LONG)).parquet(
        f"{output_folder}/{PLAN_TABLE}"
    )
    if batch_no is not None:
        plan = plan.filter(
            f"batch_block = {batch_no // _BATCHES_PER_FOLDER} AND batch_no = {batch_no}"
        )
    return plan.drop("batch_block")
