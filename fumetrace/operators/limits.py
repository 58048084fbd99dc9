"""Quantitation limits (LOQ) and exposure limits (TLV) per element and medium.

The configuration tables are joined without a broadcast hint. Spark broadcasts them because their
files are below the auto-broadcast threshold, and falls back to a shuffle join if they ever exceed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fumetrace.functions.cells import null_if_nan
from fumetrace.functions.formulas import (
    with_columns,
    double_literal,
    aggregate_by,
    text,
)
from fumetrace.rules import USUAL, WIPE, Rules

_MAX_ERRORS_SHOWN = 20


class ConfigurationError(ValueError):
    """Raised when the element settings or compound conversions are invalid."""


def validate_configuration(
    settings: DataFrame, conversions: DataFrame | None = None
) -> None:
    """Raise `ConfigurationError` for null or duplicate element or compound names, which would duplicate report rows."""
    names = settings.selectExpr("'element' AS kind", "element AS name")
    if conversions is not None:
        names = names.union(conversions.selectExpr("'compound'", "to_analyte"))
    invalid_names = aggregate_by(names, ["kind", "name"], times="count(*)").filter(
        "times > 1 OR name IS NULL"
    )
    messages = [
        (
            f"{kind} without a name"
            if name is None
            else f"{kind} {name!r} is listed {count} times"
        )
        for kind, name, count in invalid_names.take(_MAX_ERRORS_SHOWN)
    ]
    if messages:
        raise ConfigurationError("; ".join(sorted(messages)))


def by_medium(filter_expr: str, wipe_expr: str) -> str:
    """Return SQL that uses `wipe_expr` for wipes and `filter_expr` otherwise. Unknown media count as air filters."""
    return f"if(matrix = {text(WIPE)}, {wipe_expr}, {filter_expr})"


def compute_solution_loq(settings: DataFrame, rules: Rules = USUAL) -> DataFrame:
    """Return the limits per `analyte`, with quantitation limits converted from ug per sample to ug/mL."""
    return settings.selectExpr(
        "element AS analyte",
        "test AS test_name",
        f"{null_if_nan('loq_filter')} / {double_literal(rules.filter_digest_ml)} AS loq_filter_per_ml",
        f"{null_if_nan('loq_wipe')} / {double_literal(rules.wipe_digest_ml)} AS loq_wipe_per_ml",
        f"{null_if_nan('tlv_filter')} AS tlv_filter",
        f"{null_if_nan('tlv_wipe')} AS tlv_wipe",
    )


def classify_media(samples: DataFrame) -> DataFrame:
    """Add `loq_type` and `tlv_type`, the names of the settings columns that apply to the row's medium."""
    return with_columns(
        samples,
        loq_type=by_medium("'LOQ_filter'", "'LOQ_wipe'"),
        tlv_type=by_medium("'TLV_filter'", "'TLV_wipe'"),
    )


def attach_limits(samples: DataFrame, limits: DataFrame) -> DataFrame:
    """Add the element's `test_name`, and its `loq` and `tlv` for the row's medium. Unknown elements get nulls."""
    loq_columns = ("loq_filter_per_ml", "loq_wipe_per_ml")
    tlv_columns = ("tlv_filter", "tlv_wipe")
    joined = samples.join(limits, "analyte", "left")
    return with_columns(
        joined, loq=by_medium(*loq_columns), tlv=by_medium(*tlv_columns)
    ).drop(*loq_columns, *tlv_columns)


def sample_loq(samples: DataFrame) -> DataFrame:
    """Add `loq_per_sample` in micrograms at the reading's dilution, and flag masses below it as `not_detected`."""
    return with_columns(
        samples,
        loq_per_sample="loq * dilution * prep_volume",
        not_detected="(total_ug < loq_per_sample) IS TRUE",
    )
