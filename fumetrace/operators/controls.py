"""Extract laboratory controls from the export lines in a single scan."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fumetrace.distributed.joins import first_per_group
from fumetrace.operators.cleaning import LINE_KEY
from fumetrace.operators.roles import is_control
from fumetrace.rules import USUAL, Rules

# Lines read directly from export files have no `measured_at` column.
CONTROL_COLUMNS = (
    "sample_id",
    "qc_matrix",
    "analyte",
    "nominal",
    "total_ug",
    "measured_at",
)


def control_lines(lines: DataFrame, rules: Rules = USUAL) -> DataFrame:
    """Return high standard, spike and QC blank lines, with only the columns the calculation needs."""
    columns = [name for name in CONTROL_COLUMNS if name in lines.columns]
    return lines.filter(f"{is_control(rules)} AND run_id IS NOT NULL").selectExpr(
        *LINE_KEY, *columns
    )


def deduplicate_controls(controls: DataFrame) -> DataFrame:
    """Deduplicate control lines by line key and drop those without an analyte.

    Each row is packed into a single value for the aggregation. This blocks predicate pushdown and
    column pruning from later steps, so ceilings, spikes and QC blanks all reuse one scan of the readings.
    """
    return first_per_group(controls, LINE_KEY, order=[]).filter("analyte IS NOT NULL")
