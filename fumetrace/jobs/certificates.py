"""Generate one certificate per customer order, with the latest results for its samples across all runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fumetrace.calculation import Calculation
from fumetrace.distributed.joins import last_per_group
from fumetrace.functions.formulas import with_columns, aggregate_by
from fumetrace.operators.limits import validate_configuration
from fumetrace.operators.requests import match_requested_results
from fumetrace.operators.rounding import round_report
from fumetrace.operators.selection import IS_OVER_RANGE
from fumetrace.rules import USUAL, Rules
from fumetrace.sources.archive import Archive
from fumetrace.sources.filesystem import publish

CERTIFICATES_TABLE = "certificates"
# Result qualifier codes: B = contaminated field blank, E = over-range estimate, Q = no passing spike.
QUALIFIERS = {"B": "blank_failed", "E": IS_OVER_RANGE, "Q": "NOT qc_passed"}

_SAMPLE_KEY = ["order_id", "sample_number"]
_TEST_KEY = ["analyte", "is_compound", "test_name"]
_SOURCE_LINE_KEY = ["run_id", "line_no"]


def _build_certificates(requested_results: DataFrame) -> DataFrame:
    """Return one row per order with nested `samples` and their `results`. Reanalyses are deduplicated before nesting."""
    qualifiers_expr = " || ".join(
        f"if({condition}, '{code}', '')" for code, condition in QUALIFIERS.items()
    )
    display_cols = ["customer_sample_number", "units"]
    results = requested_results.filter(
        "order_id IS NOT NULL AND result IS NOT NULL"
    ).selectExpr(
        *_SAMPLE_KEY,
        *_TEST_KEY,
        *_SOURCE_LINE_KEY,
        *display_cols,
        "measured_at",
        "result",
        "not_detected",
        f"{qualifiers_expr} AS qualifiers",
    )
    latest = last_per_group(
        results, [*_SAMPLE_KEY, *_TEST_KEY], ["measured_at", "run_id", "~line_no"]
    )
    formatted = with_columns(
        round_report(latest, {"result": "digits"}),
        result_text="if(not_detected, '<', '') || digits",
    )
    result_fields = ", ".join(
        [*_TEST_KEY, *_SOURCE_LINE_KEY, *display_cols, "result_text", "qualifiers"]
    )
    samples = aggregate_by(
        formatted,
        _SAMPLE_KEY,
        results=f"sort_array(collect_list(struct({result_fields})))",
    )
    return aggregate_by(
        samples,
        ["order_id"],
        samples="sort_array(collect_list(struct(sample_number, results)))",
    )


def issue_certificates(
    archive: Archive, output_folder: str, rules: Rules = USUAL
) -> DataFrame:
    """Write one JSON document per order, overwriting previous output, and read the documents back.

    The latest measurement is kept for each sample and test, with ties broken by highest run and then
    lowest line. Only results that the customer requested are included, at two significant figures.
    """
    validate_configuration(archive["element_settings"], archive["compound_conversions"])
    calculation = Calculation(archive, rules)
    certificates = _build_certificates(
        match_requested_results(calculation.report, calculation.request_catalog)
    )
    output_path = publish(
        archive.spark, output_folder, CERTIFICATES_TABLE, certificates.write.json
    )
    return archive.spark.read.json(output_path, certificates.schema, mode="FAILFAST")


def flatten_certificates(certificates: DataFrame) -> DataFrame:
    """Flatten certificates to one row per result, numbered in document order."""
    entries_expr = "flatten(transform(samples, s -> transform(s.results, result -> (s.sample_number AS sample, result))))"
    return certificates.selectExpr(
        "order_id", f"posexplode({entries_expr}) AS (place, entry)"
    ).selectExpr(
        "order_id",
        "place + 1L AS entry_no",
        "entry.sample AS sample_number",
        *(
            f"entry.result.{name}"
            for name in ("customer_sample_number", *_TEST_KEY, *_SOURCE_LINE_KEY)
        ),
        *(f"entry.result.{name}" for name in ("result_text", "units", "qualifiers")),
    )
