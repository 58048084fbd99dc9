"""Derive compound results from element results, such as iron oxide from iron."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fumetrace.distributed.series import add_row_numbers
from fumetrace.functions.cells import null_if_nan
from fumetrace.functions.formulas import with_columns
from fumetrace.operators.limits import by_medium
from fumetrace.rules import USUAL, Rules

_SCALED_COLUMNS = ("loq", "loq_per_sample", "result")


def _prepare_conversions(conversions: DataFrame) -> DataFrame:
    """Return the conversions keyed by the source element's `test_name`."""
    return conversions.selectExpr(
        "from_analyte AS test_name",
        "to_analyte AS compound",
        f"{null_if_nan('multiplier')} AS multiplier",
        f"{null_if_nan('tlv_filter')} AS compound_tlv",
    )


def _apply_compound_names(rows: DataFrame) -> DataFrame:
    """Set `test_name` to the compound name on compound rows. Element rows get a conversion factor of 1."""
    return with_columns(
        rows,
        is_compound="compound IS NOT NULL",
        test_name="coalesce(compound, test_name)",
        conversion_factor="if(compound IS NULL, 1, multiplier)",
    ).drop("compound", "multiplier")


def expand_compounds(element_rows: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return one unscaled copy of each row per compound of its element. Conversions are not recursive."""
    return _apply_compound_names(
        element_rows.join(_prepare_conversions(conversions), "test_name")
    )


def append_compounds(element_rows: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return the element rows plus the rows produced by `expand_compounds`.

    The union is applied to the small conversion table, by adding an identity conversion for each
    element, so that `element_rows` is scanned only once.
    """
    compounds = _prepare_conversions(conversions)
    with_identity = compounds.unionByName(
        compounds.select("test_name").distinct(), allowMissingColumns=True
    )
    return _apply_compound_names(element_rows.join(with_identity, "test_name", "left"))


def scale_compounds(rows: DataFrame, rules: Rules = USUAL) -> DataFrame:
    """Scale the result and quantitation limits by the conversion factor. Masses and errors are not scaled."""
    column_exprs = {
        column: f"{column} * conversion_factor" for column in _SCALED_COLUMNS
    }
    if rules.use_compound_tlv:
        column_exprs["tlv"] = by_medium("if(is_compound, compound_tlv, tlv)", "tlv")
    return with_columns(rows, **column_exprs).drop("compound_tlv")


def reported_tlv_ratio(rows: DataFrame) -> DataFrame:
    """Add `tlv_ratio`, the reported result as a fraction of the row's exposure limit."""
    return with_columns(rows, tlv_ratio="try_divide(result, tlv)")


def list_limits(limits: DataFrame, conversions: DataFrame) -> DataFrame:
    """List every reportable element and compound with its limits, numbered in element symbol order."""
    return add_row_numbers(
        append_compounds(limits, conversions),
        [],
        ["analyte", "is_compound", "test_name"],
    ).selectExpr(
        "analyte",
        "is_compound",
        "test_name",
        "conversion_factor",
        "loq_filter_per_ml * conversion_factor AS loq_filter_per_ml",
        "loq_wipe_per_ml * conversion_factor AS loq_wipe_per_ml",
        "tlv_filter",
        "tlv_wipe",
        "compound_tlv",
        "int(position) AS list_position",
    )


def find_unmatched_conversions(
    conversions: DataFrame, settings: DataFrame
) -> DataFrame:
    """Return conversions that can never be reported because no element name exactly matches `from_analyte`."""
    return conversions.join(
        settings.selectExpr("test AS from_analyte"), "from_analyte", "left_anti"
    )
