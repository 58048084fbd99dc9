"""Screen and select field blanks: an order's unexposed samples, whose mass is subtracted from exposed samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fumetrace.distributed.joins import first_per_group, spread_join
from fumetrace.functions.formulas import (
    all_not_null,
    with_columns,
    double_literal,
    text,
)
from fumetrace.rules import BLANK_UNITS, USUAL, Rules

BLANK_KEY = ("run_id", "order_id", "matrix", "analyte")
UG_PER_MG = 1000

# Only `is_blank = 1` in the register marks a field blank. Any other value, including null, is an exposed sample.
IS_FIELD_BLANK = "(is_blank <=> 1)"
IS_EXPOSED = f"(NOT {IS_FIELD_BLANK})"


def split_field_blanks(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split samples into (exposed samples, field blanks)."""
    return samples.filter(IS_EXPOSED), samples.filter(IS_FIELD_BLANK)


def screen_field_blanks(blanks: DataFrame, rules: Rules = USUAL) -> DataFrame:
    """Flag contaminated blanks as `screen_failed` and add `screened_ug`, which is zero for failed or negative blanks."""
    return with_columns(
        blanks,
        screen_failed=f"(total_ug > {double_literal(rules.blank_failure_multiple)} * loq * prep_volume * dilution) IS TRUE",
        screened_ug="if(screen_failed OR total_ug < 0, 0, total_ug)",
    )


def blank_results(blanks: DataFrame) -> DataFrame:
    """Add `result` and `units`: the blank's uncorrected mass in mg, or its LOQ if not detected."""
    return with_columns(
        blanks,
        result=f"if(not_detected, loq_per_sample, total_ug) / {UG_PER_MG}",
        units=text(BLANK_UNITS),
    )


def choose_field_blank(
    screened_blanks: DataFrame,
    rules: Rules = USUAL,
    key: Sequence[str] = BLANK_KEY,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Select the blank with the lowest screened mass per order, matrix and analyte, breaking ties by line number.

    `carried` lists additional columns to keep from the selected blank.
    """
    blanks = screened_blanks.filter(all_not_null("order_id", "matrix")).selectExpr(
        *key,
        "line_no AS blank_line_no",
        "sample_number AS blank_sample_number",
        "screened_ug AS blank_ug",
        "screen_failed AS blank_failed",
        "loq_per_sample",
        *carried,
    )
    priority_columns = ["blank_failed"] if rules.prefer_passing_blank else []
    return first_per_group(
        blanks,
        key,
        [*priority_columns, "blank_ug", "blank_line_no"],
        n_blanks="count(*)",
    )


def attach_field_blank(
    exposed: DataFrame,
    chosen_blanks: DataFrame,
    rules: Rules = USUAL,
    key: Sequence[str] = BLANK_KEY,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Join `blank_ug` and `blank_failed` onto exposed samples, leaving nulls where no blank matches.

    The blank's `loq_per_sample` replaces the sample's unless `rules.use_sample_loq` is set.
    `carried` lists additional columns to take from the chosen blanks.
    """
    blank_columns = ["blank_ug", "blank_failed", *carried] + (
        [] if rules.use_sample_loq else ["loq_per_sample"]
    )
    return spread_join(
        exposed.drop(*blank_columns),
        chosen_blanks.selectExpr(*key, *blank_columns),
        key,
    )


def combine_blanks_and_samples(blanks: DataFrame, exposed: DataFrame) -> DataFrame:
    """Union blank and exposed sample results by name, filling missing columns with null."""
    return exposed.unionByName(blanks, allowMissingColumns=True)
