"""Track the export lines that each result depends on, so that a faulty line can be traced to affected customers.

A long run has thousands of spikes that each apply to thousands of results, so those pairs are never
stored. Each result references its reading and field blank directly. Shared controls are stored once
per run, element and medium, and joined at query time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fumetrace import schemas
from fumetrace.calculation import Calculation, CalculationStages
from fumetrace.distributed.joins import first_per_group, spread_join
from fumetrace.distributed.runs import (
    distinct_colocated,
    repartition_by_run_chunk,
    estimate_num_partitions,
)
from fumetrace.distributed.scratch import materialize
from fumetrace.functions.formulas import with_columns, aggregate_by
from fumetrace.operators.blanks import choose_field_blank, split_field_blanks
from fumetrace.operators.calibration import CALIBRATION_KEY
from fumetrace.operators.cleaning import LINE_KEY
from fumetrace.operators.exposure import IS_ABOVE_LIMIT, compute_exposed_results
from fumetrace.operators.spikes import QC_KEY
from fumetrace.schemas import BOOLEAN, DOUBLE, LONG, TEXT
from fumetrace.sources.run_tables import RunRanges, publish_by_run, read_by_run

RESULTS_TABLE = "lineage_results"
CONTROLS_TABLE = "lineage_controls"

_RESULT_SCHEMA = schemas.table(
    run_id=LONG,
    line_no=LONG,
    analyte=TEXT,
    order_id=LONG,
    sample_number=TEXT,
    result=DOUBLE,
    units=TEXT,
)
_TRACED_RESULTS_SCHEMA = schemas.table(
    _RESULT_SCHEMA,
    is_above=BOOLEAN,
    matrix=TEXT,
    row_seq=LONG,
    blank_row_seq=LONG,
    blank_sample_number=TEXT,
)
# Results join to controls on `basis`: the calibration ceiling per element, or the spike recovery per element and `medium`.
_CONTROL_JOIN_KEY = ["run_id", "analyte", "basis", "medium"]
_CONTROLS_SCHEMA = schemas.table(
    run_id=LONG,
    analyte=TEXT,
    basis=TEXT,
    medium=TEXT,
    row_seq=LONG,
    sample_id=TEXT,
    used_as=TEXT,
)
_READING_BASIS = "'reading', '', row_seq, sample_number"
_ORDER_BASES = (
    "'field_blank', '', blank_row_seq, blank_sample_number",
    "'ceiling', '', NULL, NULL",
    "'recovery', matrix, NULL, NULL",
)


def _unpivot_bases(*basis_exprs: str) -> str:
    return f"stack({len(basis_exprs)}, {', '.join(basis_exprs)}) AS (basis, medium, own_row_seq, own_id)"


def _build_traced_results(stages: CalculationStages) -> DataFrame:
    blanks = choose_field_blank(
        stages.field_blanks, stages.rules, carried=["row_seq AS blank_row_seq"]
    )
    exposed, _ = split_field_blanks(stages.masses)
    blank_cols = ["blank_row_seq", "blank_sample_number"]
    results = compute_exposed_results(
        exposed, stages.as_lookup(blanks), stages.rules, carried=blank_cols
    ).filter("result IS NOT NULL")
    return with_columns(results, is_above=f"{IS_ABOVE_LIMIT} IS TRUE").select(
        *_TRACED_RESULTS_SCHEMA.names
    )


def _get_applied_controls(stages: CalculationStages) -> DataFrame:
    """Return the standard that sets each calibration ceiling, the passing spikes, and the QC blank subtracted from them."""
    standards = first_per_group(
        stages.high_standards, CALIBRATION_KEY, ["-worth", "row_seq"]
    )
    spikes = stages.spikes.filter("passed")
    first_blanks = first_per_group(
        stages.qc_blanks.withColumnRenamed("qc_matrix", "matrix"), QC_KEY, ["row_seq"]
    )
    blanks = spread_join(
        first_blanks, distinct_colocated(spikes.select(*QC_KEY)), QC_KEY, "inner"
    )
    ceiling_controls, spike_controls, blank_controls = (
        with_columns(
            df, basis=f"'{basis}'", medium=medium_expr, used_as=f"'{used_as}'"
        ).select(*_CONTROLS_SCHEMA.names)
        for df, basis, medium_expr, used_as in (
            (standards, "ceiling", "''", "ceiling"),
            (spikes, "recovery", "matrix", "spike"),
            (blanks, "recovery", "matrix", "qc_blank"),
        )
    )
    return ceiling_controls.union(spike_controls).union(blank_controls)


def _join_source_lines(bases: DataFrame, controls: DataFrame) -> DataFrame:
    """Return one row per basis and source export line, with the line's `row_seq`, `sample_id` and `used_as`."""
    resolved = with_columns(
        spread_join(bases, controls, _CONTROL_JOIN_KEY),
        row_seq="nvl(own_row_seq, row_seq)",
        sample_id="nvl(own_id, sample_id)",
        used_as="nvl(used_as, basis)",
    )
    return resolved.filter("row_seq IS NOT NULL")


def _count_by_reading(results: DataFrame) -> DataFrame:
    """Count results and orders per selected reading, using a single shuffle for both counts."""
    readings = results.selectExpr(
        *LINE_KEY, "sample_number AS sample_id", "analyte", "order_id", "is_above"
    )
    num_partitions = estimate_num_partitions(results.sparkSession, results.count())
    counts = aggregate_by(
        repartition_by_run_chunk(
            readings.filter("row_seq IS NOT NULL"), "row_seq", num_partitions
        ),
        [*LINE_KEY, "sample_id", "analyte", "_stretch"],
        n_results="count(*)",
        n_orders="count(DISTINCT order_id)",
        n_above="count_if(is_above)",
    )
    return with_columns(counts, used_as="'reading'")


def _count_by_basis(results: DataFrame) -> DataFrame:
    """Count results and orders per field blank, ceiling and recovery, pre-aggregating by order."""
    group_cols = [
        "run_id",
        "analyte",
        "matrix",
        "order_id",
        "blank_row_seq",
        "blank_sample_number",
    ]
    order_counts = aggregate_by(
        results, group_cols, n_results="count(*)", n_above="count_if(is_above)"
    )
    return aggregate_by(
        order_counts.selectExpr("*", _unpivot_bases(*_ORDER_BASES)),
        [*_CONTROL_JOIN_KEY, "own_row_seq", "own_id"],
        n_results="sum(n_results)",
        n_orders="count(DISTINCT order_id)",
        n_above="sum(n_above)",
    )


@dataclass(frozen=True)
class Lineage:
    """Query interface for the lineage tables stored in `folder`.

    `used_as` gives a line's role in a result: `reading`, `field_blank`, `ceiling`, `spike` or `qc_blank`.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def store(cls, calculation: Calculation, folder: str) -> Lineage:
        """Write the lineage of all exposed sample results, overwriting any existing lineage."""
        publish_by_run(
            calculation.within_runs(_build_traced_results),
            folder,
            RESULTS_TABLE,
            rebalance=False,
        )
        publish_by_run(
            calculation.within_runs(_get_applied_controls),
            folder,
            CONTROLS_TABLE,
            rebalance=False,
        )
        return cls(calculation.archive.spark, folder)

    def usage(self) -> DataFrame:
        """Count the dependent results, orders and above-limit results for each export line and role."""
        results = self._results()
        output_cols = [
            *LINE_KEY,
            *"used_as sample_id analyte n_results n_orders n_above".split(),
        ]
        shared_line_counts = _join_source_lines(
            _count_by_basis(results), self._controls()
        )
        return (
            _count_by_reading(results)
            .select(*output_cols)
            .union(shared_line_counts.select(*output_cols))
        )

    def lines_behind(self, order_id: int, readings: DataFrame) -> DataFrame:
        """Return the raw lines in `readings` that an order's results depend on, with one row per line and role."""
        bases = materialize(self._bases().filter(F.col("order_id") == order_id))
        ranges = RunRanges.covering(bases)
        source_lines = _join_source_lines(
            bases.select(*_CONTROL_JOIN_KEY, "own_row_seq", "own_id").distinct(),
            self._controls(ranges),
        )
        return spread_join(
            ranges.select(readings),
            source_lines.select(*LINE_KEY, "used_as"),
            LINE_KEY,
            "inner",
        ).distinct()

    def results_resting_on(self, lines: DataFrame) -> DataFrame:
        """Return the results that depend on each (`run_id`, `row_seq`) line, with its role. Only those runs are scanned."""
        line_keys = lines.select(*LINE_KEY).distinct()
        ranges = RunRanges.covering(line_keys)
        dependencies = _join_source_lines(
            self._bases(ranges),
            spread_join(self._controls(ranges), line_keys, LINE_KEY, "left_semi"),
        )
        return spread_join(dependencies, line_keys, LINE_KEY, "left_semi").select(
            *LINE_KEY, "used_as", *_RESULT_SCHEMA.names[1:]
        )

    def _results(self, ranges: RunRanges | None = None) -> DataFrame:
        return read_by_run(
            self.spark, f"{self.folder}/{RESULTS_TABLE}", _TRACED_RESULTS_SCHEMA, ranges
        )

    def _bases(self, ranges: RunRanges | None = None) -> DataFrame:
        return self._results(ranges).selectExpr(
            *_RESULT_SCHEMA.names,
            "is_above",
            _unpivot_bases(_READING_BASIS, *_ORDER_BASES),
        )

    def _controls(self, ranges: RunRanges | None = None) -> DataFrame:
        return read_by_run(
            self.spark, f"{self.folder}/{CONTROLS_TABLE}", _CONTROLS_SCHEMA, ranges
        )
