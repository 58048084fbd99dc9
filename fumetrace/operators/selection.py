"""Select the reading to report when a sample was measured at several dilutions or spectral lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fumetrace.distributed.joins import (
    filter_without_pushdown,
    first_per_group,
    spread_join,
    aggregate_colocated,
)
from fumetrace.distributed.runs import distinct_colocated
from fumetrace.functions.formulas import all_not_null, with_columns, aggregate_by
from fumetrace.operators.cleaning import TOTAL_MASS, TOTAL_PREP_VOLUME
from fumetrace.operators.roles import field_samples
from fumetrace.rules import USUAL, Rules

MEASUREMENT_KEY = ("run_id", "sample_number", "analyte")
IS_OVER_RANGE = "(conc > ceiling)"

# True if a group has more than one distinct row_seq. Duplicates of one row do not count as repeat readings.
_HAS_REPEATS = "min(row_seq) != max(row_seq)"


def is_complete(lines: DataFrame) -> str:
    """Return a SQL predicate that checks all measurement columns are non-null.

    Rows loaded from files must also have their extra columns populated.
    """
    predicate = all_not_null("analyte", "wavelength", "conc", "dilution", "prep_volume")
    return (
        f"({predicate} AND extra_cells_filled)"
        if "extra_cells_filled" in lines.columns
        else predicate
    )


def project_samples(samples: DataFrame) -> DataFrame:
    """Rename `sample_id` to `sample_number`, add `total_prep_volume` and drop columns the report does not use."""
    with_derived = with_columns(
        samples, sample_number="sample_id", total_prep_volume=TOTAL_PREP_VOLUME
    )
    return with_derived.drop("sample_id", "nominal", "role", "qc_matrix", "loaded_at")


def drop_incomplete(lines: DataFrame) -> DataFrame:
    """Drop rows with missing measurement values or unpopulated extra columns."""
    return filter_without_pushdown(lines, is_complete(lines), "sample_id", "analyte")


def select_candidate_readings(lines: DataFrame) -> DataFrame:
    """Return the complete field sample rows that are candidates for reporting. Duplicates are not removed."""
    candidates = project_samples(drop_incomplete(field_samples(lines)))
    # Each downstream join would infer its own subset of these null checks. Applying them all here
    # lets the joins reuse one scan and shuffle.
    return candidates.filter(all_not_null(*MEASUREMENT_KEY))


def flag_repeat_readings(candidates: DataFrame) -> DataFrame:
    """Add `is_repeat`, which is true when the reading's sample and element were measured more than once."""
    return spread_join(
        candidates,
        aggregate_by(candidates, MEASUREMENT_KEY, is_repeat=_HAS_REPEATS),
        MEASUREMENT_KEY,
    )


def drop_over_range(readings: DataFrame) -> DataFrame:
    """Drop repeat readings above the calibration ceiling. A reading with no repeats is kept even if over range."""
    return readings.filter(f"NOT (is_repeat AND {IS_OVER_RANGE})")


def choose_least_diluted(candidates: DataFrame) -> DataFrame:
    """Return the reading with the smallest `total_prep_volume` per sample and element, breaking ties by `row_seq`."""
    return first_per_group(
        candidates, MEASUREMENT_KEY, ["total_prep_volume", "row_seq"]
    )


def choose_readings(
    candidates: DataFrame, rules: Rules = USUAL, key: Sequence[str] = MEASUREMENT_KEY
) -> DataFrame:
    """Select the reading to report per sample and element. `candidates` must have a `ceiling` column.

    Combines `flag_repeat_readings`, `drop_over_range` and `choose_least_diluted` in one aggregation.
    It picks the least diluted in-range reading and falls back to the most diluted one, so the result
    is `over_range` only if all readings are. This is the largest shuffle, so derived columns are
    dropped before it and recomputed afterwards.
    """
    order_by = [
        IS_OVER_RANGE,
        f"if({IS_OVER_RANGE}, -1, 1) * {TOTAL_PREP_VOLUME}",
        "row_seq",
    ]
    derived_columns = {
        "total_prep_volume": TOTAL_PREP_VOLUME,
        "total_ug": TOTAL_MASS,
        "over_range": IS_OVER_RANGE,
    }
    best = first_per_group(
        candidates.drop(*derived_columns), key, order_by, is_repeat=_HAS_REPEATS
    )
    return with_columns(
        best if rules.keep_over_range else drop_over_range(best), **derived_columns
    )


def find_out_of_range(candidates: DataFrame) -> DataFrame:
    """Return the samples and elements with no in-range reading, and the dilution needed to bring them into range.

    In-range readings only need an existence check. Their details are set to null so that they
    deduplicate to one narrow row per sample and element before the shuffle.
    """
    details = (
        "struct(-total_prep_volume AS rank, row_seq, conc, dilution, total_ug, ceiling)"
    )
    readings = candidates.selectExpr(
        *MEASUREMENT_KEY, f"if({IS_OVER_RANGE}, {details}, NULL) AS too_high"
    )
    groups = aggregate_colocated(
        distinct_colocated(readings),
        MEASUREMENT_KEY,
        most_diluted="min(too_high)",
        n_candidates="count(*)",
        any_in_range="bool_or(too_high IS NULL)",
    )
    return groups.filter("NOT any_in_range").selectExpr(
        *MEASUREMENT_KEY,
        "n_candidates",
        "if(n_candidates = 1, 'kept', 'lost') AS outcome",
        *(
            f"most_diluted.{name}"
            for name in ("row_seq", "conc", "dilution", "total_ug", "ceiling")
        ),
        "try_divide(most_diluted.dilution * most_diluted.conc, most_diluted.ceiling) AS needed_dilution",
    )


def join_login(register: DataFrame, readings: DataFrame) -> DataFrame:
    """Inner join register rows to the selected readings on run and sample number.

    Unmatched rows are dropped. A sample registered more than once gets its readings once per register row.
    """
    return spread_join(readings, register, ["run_id", "sample_number"], "inner")
