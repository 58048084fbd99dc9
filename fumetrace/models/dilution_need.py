"""Predict from the register which samples will exceed the calibrated range."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fumetrace.calculation import Calculation, CalculationStages
from fumetrace.distributed.joins import aggregate_colocated
from fumetrace.functions.formulas import with_columns, double_literal
from fumetrace.models.classifier import predict_with_saved_model, train_and_test
from fumetrace.operators.blanks import IS_FIELD_BLANK
from fumetrace.operators.cleaning import normalize_login
from fumetrace.operators.selection import MEASUREMENT_KEY, join_login
from fumetrace.rules import USUAL, Rules
from fumetrace.sources import inbox
from fumetrace.sources.run_tables import publish_by_run

SCORES_TABLE = "dilution_scores"
_TYPICAL_AIR_VOLUME_LITRES = 500

# The requested test is a proxy for the type of work, and so for which metals to expect at high concentrations.
_DERIVED_FEATURES = {
    "for_request": "concat_ws('|', analyte, lower(trim(requested_test)))",
    "on_medium": "concat_ws('|', analyte, matrix)",
    "field_blank": f"double({IS_FIELD_BLANK})",
    "volume_doublings": f"coalesce(rint(log2(air_volume / {_TYPICAL_AIR_VOLUME_LITRES})), 0)",
    "ceiling_doublings": "coalesce(rint(log2(ceiling)), 0)",
}
FEATURES = ("analyte", *_DERIVED_FEATURES)


def _build_examples(stages: CalculationStages) -> DataFrame:
    """Build one example per measured register line and element.

    The `needs_dilution` label is true if any reading would be over range without dilution.
    """
    labels = aggregate_colocated(
        stages.candidates,
        MEASUREMENT_KEY,
        needs_dilution="bool_or(conc * dilution > ceiling)",
        measured_at="min(measured_at)",
        ceiling="max(ceiling)",
    )
    examples = with_columns(join_login(stages.register, labels), **_DERIVED_FEATURES)
    return examples.selectExpr(
        "run_id", "line_no", "measured_at", "needs_dilution", *FEATURES
    )


def train_dilution_model(
    calculation: Calculation, test_from: date, folder: str
) -> DataFrame:
    """Train and save the model, and return its prediction for every measured register line and element."""
    predictions = train_and_test(
        calculation.within_runs(_build_examples),
        FEATURES,
        "needs_dilution",
        test_from,
        folder,
    )
    return predictions.selectExpr(
        "run_id", "line_no", "analyte", "needs_dilution", "is_test", "probability"
    )


def predict_dilution_need(planned_measurements: DataFrame, folder: str) -> DataFrame:
    """Add `probability` to normalized register lines, each of which must have an `analyte` and its `ceiling`."""
    return predict_with_saved_model(
        with_columns(planned_measurements, **_DERIVED_FEATURES), folder
    ).drop(*_DERIVED_FEATURES)


def score_registers(
    files: DataFrame,
    settings: DataFrame,
    model_folder: str,
    output_folder: str,
    rules: Rules = USUAL,
) -> DataFrame:
    """Score each line of the current register files for every configured element, using the saved model.

    The fallback ceiling applies because no standard has been measured yet. The scores are written to a
    table that can be read by run, and returned. This does not require exports or an archive.
    """
    register_files = inbox.repartition_current_files(
        files.filter(F.col("kind") == inbox.REGISTER)
    )
    records = inbox.read_records(inbox.validate_files(register_files))
    lines = normalize_login(inbox.register_lines(records).drop("register_extras"))
    symbols = settings.select(F.collect_list("element")).scalar()
    planned_measurements = with_columns(
        lines.withColumn("analyte", F.explode(symbols)),
        ceiling=double_literal(rules.fallback_ceiling),
    )
    scores = predict_dilution_need(planned_measurements, model_folder)
    output_df = scores.select(
        "run_id", "line_no", "analyte", "sample_number", "probability"
    )
    return publish_by_run(output_df, output_folder, SCORES_TABLE)
