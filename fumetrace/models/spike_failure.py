"""Predict spike failure from the standards measured earlier in the run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from fumetrace.distributed.series import RunningAggregate, scan_series
from fumetrace.functions.formulas import clamp, with_columns, double_literal
from fumetrace.models.classifier import predict_with_saved_model, train_and_test
from fumetrace.operators.cleaning import LINE_KEY, distinct_lines
from fumetrace.operators.roles import is_high, is_verification
from fumetrace.rules import USUAL, Rules

_STANDARDS = ("high", "verification")
# The response to a standard's error is piecewise linear: clamped at the maximum, with knots at these percentages.
_MAX_ERROR_PERCENT = 20
_ERROR_KNOTS = (-10, -5, 0, 5, 10)


def _standard_error_features(standard: str) -> dict[str, str]:
    """Build features from one standard's relative error, rounded to whole percent so examples can be grouped."""
    percent_col = f"{standard}_percent"
    rounded_expr = clamp(
        f"rint(100 * {standard}.error)",
        str(-_MAX_ERROR_PERCENT),
        str(_MAX_ERROR_PERCENT),
    )
    hinge_exprs = (
        f"{knot} - {percent_col}" if knot < 0 else f"{percent_col} - {knot}"
        for knot in _ERROR_KNOTS
    )
    return {
        f"{standard}_absent": f"double({standard} IS NULL)",
        percent_col: f"coalesce({rounded_expr}, 0)",
        **{
            f"{standard}_ramp{index}": f"greatest({hinge_expr}, 0)"
            for index, hinge_expr in enumerate(hinge_exprs)
        },
    }


_DERIVED_FEATURES = {
    "digestion": "concat_ws('|', analyte, matrix)",
    **_standard_error_features("high"),
    **_standard_error_features("verification"),
}
FEATURES = ("matrix", "analyte", *_DERIVED_FEATURES)


def _add_features(spikes: DataFrame, lines: DataFrame, rules: Rules) -> DataFrame:
    """Add `FEATURES` from the analyte's latest high and verification standards preceding each spike."""
    expected_expr = f"if(role = 'high', nominal, coalesce(nominal, {double_literal(rules.verification_conc)}))"
    error_expr = (
        f"try_divide(if(role = 'high', total_ug, conc), {expected_expr}) - 1 AS error"
    )
    standards = distinct_lines(
        lines.filter(f"{is_high(rules)} OR {is_verification(rules)}"),
        "analyte",
        "role",
        error_expr,
    )
    latest_standard_aggs = {
        role: RunningAggregate(
            "max",
            f"if(role = '{role}' AND error IS NOT NULL, struct(row_seq, error), NULL)",
        )
        for role in _STANDARDS
    }
    timeline = spikes.unionByName(standards, allowMissingColumns=True)
    with_latest = scan_series(
        timeline, ["run_id", "analyte"], ["row_seq"], **latest_standard_aggs
    )
    return with_columns(with_latest.filter("role IS NULL"), **_DERIVED_FEATURES)


def train_spike_model(
    spikes: DataFrame,
    lines: DataFrame,
    test_from: date,
    model_dir: str,
    rules: Rules = USUAL,
) -> DataFrame:
    """Train and save the model, and return predictions for all spikes with a non-null recovery."""
    base_columns = [*LINE_KEY, "matrix", "analyte", "failed"]
    labelled = with_columns(
        spikes.filter("recovery IS NOT NULL"), failed="NOT passed"
    ).selectExpr(*base_columns, "measured_at")
    examples = _add_features(labelled, lines, rules).selectExpr(
        *labelled.columns, *_DERIVED_FEATURES
    )
    return train_and_test(
        examples, FEATURES, "failed", test_from, model_dir
    ).selectExpr(*base_columns, "is_test", "probability")


def predict_spike_failure(
    planned_spikes: DataFrame, lines: DataFrame, model_dir: str, rules: Rules = USUAL
) -> DataFrame:
    """Predict the failure `probability` of unmeasured spikes, given `run_id`, `row_seq`, `matrix` and `analyte`."""
    base_columns = [*LINE_KEY, "matrix", "analyte"]
    return predict_with_saved_model(
        _add_features(planned_spikes.select(*base_columns), lines, rules), model_dir
    ).select(*base_columns, "probability")
