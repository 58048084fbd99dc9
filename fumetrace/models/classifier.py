"""Train, save and apply binary classifiers using logistic regression on hashed features."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fumetrace.distributed.iteration import ConvergenceError
from fumetrace.distributed.joins import spread_join
from fumetrace.distributed.layout import repartition_deterministically
from fumetrace.distributed.scratch import materialize, materialize_with_metrics
from fumetrace.functions.formulas import with_columns, double_literal, aggregate_by
from fumetrace.functions.times import day_start
from fumetrace.sources.filesystem import publish

MODEL_NAME, QUALITY_NAME = "model", "quality"
HASH_BUCKETS = 2**14
MAX_ITERATIONS = 1000


def _to_weighted_examples(cells: DataFrame, split: str) -> DataFrame:
    """Unpivot the label counts of the `train` or `test` split into one weighted row per cell and label."""
    unpivot_expr = (
        f"stack(2, 0D, double({split}_no), 1D, double({split}_yes)) AS (label, weight)"
    )
    return cells.selectExpr("*", unpivot_expr).filter("weight > 0")


def _fit(
    cells: DataFrame, features: Sequence[str], n_cells: int, n_examples: int
) -> PipelineModel:
    """Fit the feature hashing and logistic regression pipeline on the training split.

    A Jeffreys prior (one featureless example of weight 0.5 per label) keeps the fit finite if a label never occurs.
    """
    prior = cells.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "0.5D AS weight"
    )
    train_df = _to_weighted_examples(cells, "train").unionByName(
        prior, allowMissingColumns=True
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=HASH_BUCKETS
    )
    # Spark averages the loss, so this L2 penalty is equivalent to a standard normal prior on every coefficient.
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / (n_examples + 1),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-5,
    )
    model = regression.fit(
        hasher.transform(
            repartition_deterministically(train_df, [*features, "label"], n_cells)
        )
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"the logistic regression still improves after {MAX_ITERATIONS} iterations"
        )
    return PipelineModel([hasher, model])


def _predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("probability")
    )


def _compute_test_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics for the test set. ROC AUC is null unless both labels are present."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", weightCol="weight", numBins=0
    )
    auc = math.nan if predictions.isEmpty() else evaluator.evaluate(predictions)
    return predictions.selectExpr(
        "bigint(coalesce(sum(weight), 0)) AS n_tested",
        "bigint(coalesce(sum(weight * label), 0)) AS n_positive",
        f"if(min(label) < max(label), {double_literal(auc)}, NULL) AS area_under_roc",
        "sum(weight * pow(probability - label, 2)) / sum(weight) AS brier_score",
    )


def train_and_test(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    test_from: date,
    folder: str,
) -> DataFrame:
    """Train on the examples measured before `test_from` and return all examples with `is_test` and `probability`.

    Features must be low-cardinality and non-null. Examples with identical features are aggregated into
    one cell, so training and scoring scan distinct feature combinations instead of the whole archive.
    The model and its test metrics are saved in `folder`. Raises `ConvergenceError` if the fit does not converge.
    """
    spark = examples.sparkSession
    examples = materialize(
        with_columns(examples, is_test=f"measured_at >= {day_start(test_from)}").drop(
            "measured_at"
        )
    )
    count_exprs = {
        f"{split}_{label_name}": f"count_if(is_test = {is_test} AND {label} = {label_value})"
        for split, is_test in (("train", False), ("test", True))
        for label_name, label_value in (("no", False), ("yes", True))
    }
    cells, sizes = materialize_with_metrics(
        aggregate_by(examples, features, **count_exprs),
        n_cells="count(*)",
        n_examples="coalesce(sum(train_no + train_yes), 0)",
    )
    model = _fit(cells, features, **sizes)
    publish(spark, folder, MODEL_NAME, model.save)
    scored_cells = materialize(_predict(model, cells))
    metrics = with_columns(
        _compute_test_metrics(_to_weighted_examples(scored_cells, "test")),
        n_iterations=str(model.stages[-1].summary.totalIterations),
    )
    publish(spark, folder, QUALITY_NAME, metrics.write.json)
    return spread_join(examples, scored_cells.drop(*count_exprs), features)


def predict_with_saved_model(df: DataFrame, folder: str) -> DataFrame:
    """Add a `probability` column using the model that `train_and_test` saved in `folder`."""
    return _predict(PipelineModel.load(f"{folder}/{MODEL_NAME}"), df)
