"""A toxicity classifier: gradient-boosted trees over dense text features, with isotonic calibration.

There is no built-in word list. The lexicon is learned from the labels, so it adapts to the corpus's
languages. To avoid target leakage, each example's features are computed with an out-of-fold lexicon.
The trees are trained on four folds, and the fifth is held out for calibration.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fumetrace.distributed.layout import repartition_deterministically
from fumetrace.distributed.scratch import materialize, release_materialized
from fumetrace.functions.formulas import with_columns, quote_identifier, aggregate_by
from fumetrace.llm.columns import sanitize_text
from fumetrace.llm.toxicity_features import Lexicon, add_features
from fumetrace.llm.toxicity_lexicon import learn_lexicons

_N_FOLDS = 5
_CALIBRATION_FOLD = 0
# Minimum leaf size. It is lowered when the minority class has very few examples.
_MIN_EXAMPLES_PER_LEAF = 5


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon and a pipeline of trees followed by calibration. If `stages` is None, every text scores `base_rate`."""

    lexicon: Lexicon
    base_rate: float
    stages: PipelineModel | None = None


def sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `text` and `label` for at most `max_examples` labelled ids, sampled by a hash of the id.

    The limit allows the labels to be broadcast, which avoids shuffling the corpus. Null ids and labels
    other than 0 or 1 are ignored. An id with conflicting labels is treated as toxic.
    """
    raw_labels = labels.selectExpr(
        f"{quote_identifier(id_column)} AS id",
        f"double({quote_identifier(label_column)}) AS label",
    )
    valid_labels = aggregate_by(
        raw_labels.filter("id IS NOT NULL AND label IN (0, 1)"),
        ["id"],
        label="max(label)",
    )
    sampled_labels = materialize(
        valid_labels.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    )
    texts = documents.selectExpr(
        f"{quote_identifier(id_column)} AS id",
        f"{quote_identifier(text_column)} AS text",
    )
    return texts.join(F.broadcast(sampled_labels), "id").select("text", "label")


def _fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression from tree scores to the fraction of toxic texts. Tied scores are pooled first.

    Pseudo-observations of weight 0.5 at score intervals of 0.1 act as a prior that the trees are already
    calibrated, which stabilizes the curve where data is sparse.
    """
    observed = scored.select(
        vector_to_array("probability")[1].alias("score"), "label", F.lit(1.0).alias("n")
    )
    prior = scored.sparkSession.range(11, numPartitions=1).selectExpr(
        "id / 10", "id / 10", "0.5D"
    )
    pooled = aggregate_by(
        observed.union(prior),
        ["score"],
        share="sum(n * label) / sum(n)",
        weight="sum(n)",
    )
    points = pooled.withColumn(
        "probability", array_to_vector(F.expr("array(1 - score, score)"))
    )
    calibrator = IsotonicRegression(
        featuresCol="probability",
        featureIndex=1,
        labelCol="share",
        weightCol="weight",
        predictionCol="calibrated",
    )
    return calibrator.fit(points)


def train_toxicity_model(
    examples: DataFrame,
    n_trees: int = 20,
    max_depth: int = 2,
    max_stems: int = 100_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train on all (`text`, `label`) rows whose label is 0 or 1. `max_stems` limits the lexicon size.

    Texts are deduplicated per label, identical texts share a fold, and null text is treated as empty. With
    only one class the model always predicts that class, and with no examples it predicts 0.5. Unless both
    classes occur inside and outside the calibration fold, the trees train on all folds and are not calibrated.
    """
    valid_examples = examples.filter("label IN (0, 1)").selectExpr(
        f"{sanitize_text('text')} AS text", "int(label) AS label"
    )
    with_folds = materialize(
        with_columns(
            valid_examples.distinct(),
            lot="xxhash64(text)",
            fold=f"int(pmod(lot, {_N_FOLDS}))",
        )
    )
    *out_of_fold_lexicons, lexicon = learn_lexicons(with_folds, _N_FOLDS, max_stems)
    fold_features = (
        add_features(with_folds.filter(f"fold = {fold}"), out_of_fold_lexicons[fold])
        for fold in range(_N_FOLDS)
    )
    features_df = materialize(reduce(DataFrame.union, fold_features).drop("text"))
    release_materialized(with_folds)

    class_counts = (
        features_df.groupBy("label", F.col("fold") == _CALIBRATION_FOLD)
        .count()
        .collect()
    )
    n_examples = sum(n for *_, n in class_counts)
    n_toxic = sum(label * n for label, _, n in class_counts)
    base_rate = n_toxic / n_examples if n_examples else 0.5
    if n_toxic in (0, n_examples):
        return ToxicityModel(lexicon, base_rate)

    def prepare_split(condition: str) -> DataFrame:
        repartitioned = repartition_deterministically(
            features_df.filter(condition), ["lot", "label"], n_examples
        )
        return repartitioned.select(
            "label", array_to_vector("features").alias("features")
        )

    can_calibrate = len(class_counts) == 4
    # Subsample half of the features at each split so that the trees do not all rely on the same feature.
    booster = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.2,
        maxBins=128,
        featureSubsetStrategy="0.5",
        seed=seed,
    ).setMinInstancesPerNode(
        min(_MIN_EXAMPLES_PER_LEAF, min(n_toxic, n_examples - n_toxic) // 4 + 1)
    )
    stages = [
        booster.fit(
            prepare_split(f"fold != {_CALIBRATION_FOLD}" if can_calibrate else "true")
        )
    ]
    if can_calibrate:
        stages.append(
            _fit_calibration(
                stages[0].transform(prepare_split(f"fold = {_CALIBRATION_FOLD}"))
            )
        )
    return ToxicityModel(lexicon, base_rate, PipelineModel(stages))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace `toxicity`, the probability that the full text would be labelled toxic.

    Each row is scored on its own text, regardless of length, and null text is treated as empty. There is no
    shuffle, so duplicate rows get identical scores and empty input gives empty output. Other columns pass through.
    """
    input_df = documents.drop("toxicity")
    if model.stages is None:
        return input_df.withColumn("toxicity", F.lit(float(model.base_rate)))
    features_df = add_features(
        input_df.selectExpr(
            "struct(*) AS row", f"{quote_identifier(text_column)} AS text"
        ),
        model.lexicon,
    )
    scored = model.stages.transform(
        features_df.select("row", array_to_vector("features").alias("features"))
    )
    score = (
        F.col("calibrated")
        if "calibrated" in scored.columns
        else vector_to_array("probability")[1]
    )
    return scored.select("row.*", score.alias("toxicity"))
