"""Reconciliation checks between sample registers and instrument exports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fumetrace.distributed.components import find_component_roots
from fumetrace.distributed.joins import spread_join
from fumetrace.distributed.scratch import materialize
from fumetrace.functions.formulas import all_not_null, with_columns, aggregate_by
from fumetrace.operators.blanks import IS_FIELD_BLANK
from fumetrace.operators.cleaning import distinct_lines
from fumetrace.operators.roles import field_samples


def reconcile_sample_numbers(lines: DataFrame, register: DataFrame) -> DataFrame:
    """Find sample numbers that are missing from the export or the register, or are registered more than once.

    For an unregistered number, suggest an unmeasured number from the same run that has the same digits.
    """
    sample_keys = ["run_id", "sample_number"]
    measured = distinct_lines(field_samples(lines), "sample_id AS sample_number")
    registered = register.select(*sample_keys, "line_no").filter(
        "sample_number IS NOT NULL"
    )
    combined = measured.unionByName(registered, allowMissingColumns=True)
    classified = with_columns(
        aggregate_by(
            combined, sample_keys, n_lines="count(line_no)", n_readings="count(row_seq)"
        ),
        finding="""CASE
            WHEN n_lines = 0 THEN 'not_registered'
            WHEN n_readings = 0 THEN 'not_measured'
            WHEN n_lines > 1 THEN 'registered_again' END""",
        digits="regexp_replace(sample_number, '[^0-9]+', '')",
    )
    findings = materialize(classified.filter("finding IS NOT NULL"))
    unmeasured = findings.filter("finding = 'not_measured' AND digits != ''")
    suggestions = aggregate_by(
        unmeasured, ["run_id", "digits"], twin="min(sample_number)"
    )
    return spread_join(findings, suggestions, ["run_id", "digits"]).selectExpr(
        *sample_keys,
        "finding",
        "n_lines",
        "n_readings",
        "if(finding = 'not_registered', twin, NULL) AS suggested_number",
    )


def find_uncorrected_orders(exposed: DataFrame, register: DataFrame) -> DataFrame:
    """Find orders and media with null results due to a missing field blank, and the reason it is missing."""
    order_keys = ["run_id", "order_id"]
    medium_keys = ["run_id", "order_id", "matrix"]
    counts = {
        "n_results": "count(*)",
        "n_lines": "count(DISTINCT line_no)",
        "n_analytes": "count(DISTINCT analyte)",
    }
    affected = aggregate_by(
        exposed.filter(f"blank_ug IS NULL AND {all_not_null(*medium_keys)}"),
        medium_keys,
        **counts,
    )
    submitted_blanks = register.filter(IS_FIELD_BLANK)
    same_medium = submitted_blanks.selectExpr(
        *medium_keys, "'not_measured' AS same_medium"
    ).distinct()
    any_medium = submitted_blanks.selectExpr(
        *order_keys, "'other_medium' AS any_medium"
    ).distinct()
    with_reasons = spread_join(
        spread_join(affected, same_medium, medium_keys), any_medium, order_keys
    )
    return with_reasons.selectExpr(
        *medium_keys,
        *counts,
        "coalesce(same_medium, any_medium, 'not_submitted') AS reason",
    )


def group_linked_runs(logins: DataFrame) -> DataFrame:
    """Group runs into connected components by shared orders, using the lowest run ID as the group ID.

    Each run of an order is linked only to that order's first run, so the edge count is linear, not quadratic.
    """
    run_orders = logins.select("run_id", "order_id").distinct()
    with_first_run = spread_join(
        run_orders,
        aggregate_by(run_orders, ["order_id"], first_run="min(run_id)"),
        ["order_id"],
    )
    edges = materialize(
        aggregate_by(with_first_run, ["run_id", "first_run"], orders="count(*)")
    )
    roots = find_component_roots(edges, "run_id", "first_run").withColumnRenamed(
        "node", "run_id"
    )
    runs = aggregate_by(
        edges, ["run_id"], new_orders="sum(if(run_id = first_run, orders, 0))"
    )
    grouped_runs = with_columns(
        runs.join(roots, "run_id", "left"), group_run_id="coalesce(root, run_id)"
    )
    group_counts = aggregate_by(
        grouped_runs, ["group_run_id"], n_runs="count(*)", n_orders="sum(new_orders)"
    )
    return spread_join(grouped_runs, group_counts, ["group_run_id"]).select(
        "run_id", "group_run_id", "n_runs", "n_orders"
    )
