"""Match results to the customer's requested test: an element, a compound or a panel of elements."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from fumetrace.functions.formulas import with_columns, aggregate_by
from fumetrace.operators.blanks import IS_EXPOSED


def _normalize_request_name(column: str) -> str:
    """Return SQL that trims a name and lowercases only its ASCII letters, with `lower` as a fast path for pure ASCII."""
    ascii_lower_expr = f"translate({column}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"trim(if(length({column}) = octet_length({column}), lower({column}), {ascii_lower_expr}))"


def request_catalog(
    settings: DataFrame, conversions: DataFrame, panels: DataFrame
) -> DataFrame:
    """Build a lookup from each orderable name (`request`) to its element symbols or compound, one row per `item`.

    If a name appears in several tables, elements take precedence over compounds, and compounds over panels.
    """
    names = (
        settings.selectExpr(
            _normalize_request_name("test"), "element", "'element'", "1"
        )
        .union(
            conversions.selectExpr(
                _normalize_request_name("to_analyte"), "to_analyte", "'compound'", "2"
            )
        )
        .union(
            panels.selectExpr(
                _normalize_request_name("panel"), "element", "'panel'", "3"
            )
        )
        .toDF("request", "item", "matched_as", "precedence")
    )
    ranked = with_columns(
        names, prevails="precedence = min(precedence) OVER (PARTITION BY request)"
    )
    return (
        ranked.filter("prevails AND request IS NOT NULL")
        .drop("precedence", "prevails")
        .distinct()
    )


def match_requested_results(
    report: DataFrame, catalog: DataFrame, keep_others: bool = False
) -> DataFrame:
    """Return the report rows that match their `requested_test`, with the match type in `matched_as`.

    If `keep_others` is set, unmatched rows are also returned, with a null `matched_as`.
    """
    keyed_report = with_columns(
        report,
        request=_normalize_request_name("requested_test"),
        item="if(is_compound, test_name, analyte)",
    )
    keyed_catalog = with_columns(catalog, is_compound="matched_as = 'compound'")
    join_type = "left" if keep_others else "inner"
    return keyed_report.join(
        keyed_catalog, ["request", "item", "is_compound"], join_type
    ).drop("request", "item")


def find_unfulfilled_lines(
    register: DataFrame, report: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return exposed register lines that have fewer results than ordered, or an unknown requested test."""
    line_key = ["run_id", "line_no"]
    ordered_counts = aggregate_by(
        catalog,
        ["request", "matched_as"],
        n_ordered="if(matched_as = 'panel', count(item), 1)",
    )
    delivered_counts = aggregate_by(
        match_requested_results(report, catalog), line_key, n_results="count(result)"
    )
    detail_columns = ["order_id", "sample_number", "requested_test"]
    return (
        with_columns(
            register.filter(IS_EXPOSED),
            request=_normalize_request_name("requested_test"),
        )
        .join(ordered_counts, "request", "left")
        .join(delivered_counts, line_key, "left")
        .selectExpr(
            *line_key,
            *detail_columns,
            "n_ordered",
            "coalesce(n_results, 0) AS n_delivered",
        )
        .filter("n_ordered IS NULL OR n_ordered > n_delivered")
    )
