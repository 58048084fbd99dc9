"""Quality classifier using kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces training
to one fixed-size linear system. Each partition contributes partial sums to that system, so all labeled
documents are used and only aggregates are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fumetrace.distributed.scratch import materialize
from fumetrace.functions.formulas import quote_identifier, aggregate_by
from fumetrace.llm.batches import NON_SPACE, TextBatch, to_list_array, map_text_batches
from fumetrace.llm.columns import expand_struct
from fumetrace.llm.repetition_rules import repetition_counts

# Each character is assigned to the first matching class, or to a fallback class for other symbols.
_CHARACTER_CLASSES = (
    str.isupper,
    str.isalpha,
    str.isdigit,
    "\n".__eq__,
    str.isspace,
    ".,;:".__contains__,
)
_N_CLASSES = len(_CHARACTER_CLASSES) + 1
N_STATISTICS = _N_CLASSES + 6
_CALIBRATION_STEPS = 1000


def _classify_character(character: str) -> int:
    return next(
        (
            index
            for index, predicate in enumerate(_CHARACTER_CLASSES)
            if predicate(character)
        ),
        _N_CLASSES - 1,
    )


def _compute_text_statistics(texts: pa.Array) -> dict[str, pa.Array]:
    batch = TextBatch(texts)
    n_chars = pc.utf8_length(texts).to_numpy() + 1
    bin_indices = np.repeat(
        np.arange(len(texts)) * _N_CLASSES, n_chars
    ) + batch.characters(_classify_character)
    class_counts = np.bincount(bin_indices, minlength=len(texts) * _N_CLASSES).reshape(
        -1, _N_CLASSES
    )

    words = batch.words(NON_SPACE)
    lengths = batch.lengths(words)
    repetition = repetition_counts(texts, window=3, lengths=[])
    n_words, word_chars = (
        np.maximum(repetition[name], 1) for name in ("n_words", "word_chars")
    )
    ratios = [
        *(class_counts.T / n_chars),
        words.totals(lengths <= 3) / n_words,
        words.totals(lengths >= 12) / n_words,
        repetition["n_repeat_words"] / n_words,
        repetition["dup_line_chars"] / word_chars,
    ]
    # Square root and log transforms stabilize the variance, so one bandwidth works for all statistics.
    matrix = np.column_stack(
        [*np.sqrt(ratios), np.log(n_words), np.log(word_chars / n_words)]
    )
    return {
        "statistics": to_list_array(matrix.ravel(), np.full(len(texts), N_STATISTICS))
    }


def add_text_statistics(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add or replace `statistics`, the classifier's only input, using the full text. Null text is treated as empty.

    The statistics are the proportions of seven character classes, short and long words, and repeated
    words and lines, plus the word count and mean word length.
    """
    return map_text_batches(
        documents, text_column, _compute_text_statistics, "statistics array<double>"
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map. The inner product of two feature vectors approximates a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample a feature map for a kernel with the given bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(centre), n_features)) / bandwidths[:, None]
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def of(self, statistics: pa.Array) -> np.ndarray:
        """Transform each list of statistics into a feature vector."""
        centered = (
            statistics.flatten().to_numpy().reshape(-1, len(self.centre)) - self.centre
        )
        return np.cos(centered @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights and a monotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def predict(self, statistics: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each list of statistics."""
        return np.interp(
            self.features.of(statistics) @ self.weights,
            self.ridge_scores,
            self.probabilities,
        )


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures, base_rate: float
) -> np.ndarray:
    """Return the augmented matrix [Z'Z | Z'y], where y is the label minus `base_rate`. Executors sum it by row."""
    n = len(features.phases)
    schema = "row long, cells array<double>"

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n, n + 1))
        for batch in batches:
            z = features.of(batch["statistics"])
            total += z.T @ np.column_stack([z, batch["label"].to_numpy() - base_rate])
        yield pa.record_batch(
            {
                "row": np.arange(n),
                "cells": to_list_array(total.ravel(), np.full(n, n + 1)),
            }
        )

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        cells = pc.list_flatten(partial_sums["cells"]).to_numpy().reshape(-1, n + 1)
        return pa.table({"row": partial_sums["row"][:1], "cells": [cells.sum(axis=0)]})

    totals = (
        examples.mapInArrow(compute_partial_sums, schema)
        .groupBy("row")
        .applyInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    return pc.list_flatten(totals.sort_by("row")["cells"]).to_numpy().reshape(n, n + 1)


def fit_isotonic_curve(
    bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm.

    Each bin is (score sum, label sum, count), in ascending score order. Returns each pool's mean score and mean label.
    """
    pools: list[np.ndarray] = []
    for bin_totals in bins:
        pool = np.array(bin_totals, float)
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, label_sums, counts = np.array(pools).T
    return score_sums / counts, label_sums / counts


def train_quality_model(
    labeled_df: DataFrame,
    label_column: str = "quality",
    n_features: int = 256,
    bandwidth: float = 4.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on all rows from `add_text_statistics` labeled 0 or 1. Null and other labels are ignored.

    `bandwidth` is the kernel width in standard deviations. Calibration uses each document's
    leave-one-out score, so it needs no holdout set. Rows are not deduplicated. If only one class is
    present, every score equals that class. If there are no labels, every score is 0.5.
    """
    examples = labeled_df.selectExpr(
        "statistics", f"double({quote_identifier(label_column)}) AS label"
    )
    examples = materialize(examples.filter("label IN (0, 1)"))
    exploded = examples.selectExpr("label", "posexplode(statistics) AS (place, value)")
    moments = aggregate_by(
        exploded,
        ["place"],
        mean="avg(value)",
        spread="stddev_pop(value)",
        rate="avg(label)",
    ).collect()
    if not moments:
        features = FourierFeatures.draw(
            np.zeros(N_STATISTICS), np.ones(N_STATISTICS), n_features, seed
        )
        return QualityModel(
            features, np.zeros(n_features), np.zeros(1), np.full(1, 0.5)
        )

    _, means, stddevs, (base_rate, *_) = np.array(sorted(moments)).T
    features = FourierFeatures.draw(
        means, bandwidth * np.where(stddevs > 1e-9, stddevs, 1), n_features, seed
    )
    equations = _compute_normal_equations(examples, features, base_rate)
    # Avoid `inv`: the threaded LU routine in OpenBLAS can hang in a process that has forked a JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = eigenvectors / (eigenvalues + penalty) @ eigenvectors.T
    weights = inverse @ equations[:, -1]

    def compute_leave_one_out_scores(
        statistics: pa.Array, labels: pa.Array
    ) -> pa.Array:
        z = features.of(statistics)
        leverage = ((z @ inverse) * z).sum(axis=1)
        return pa.array(
            (z @ weights - leverage * (labels.to_numpy() - base_rate)) / (1 - leverage)
        )

    scored = examples.withColumn(
        "score",
        F.arrow_udf(compute_leave_one_out_scores, "double")("statistics", "label"),
    )
    binned = scored.selectExpr(
        "score", "label", f"floor(tanh(score) * {_CALIBRATION_STEPS}) AS step"
    )
    bins = aggregate_by(
        binned, ["step"], score="sum(score)", label="sum(label)", n="count(*)"
    ).collect()
    return QualityModel(
        features, weights, *fit_isotonic_curve([row[1:] for row in sorted(bins)])
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace `quality_score`, from 0 to 1, on the output of `add_text_statistics`.

    Every row is scored, even if its text is null or empty. Identical texts score the same. Empty input gives empty output.
    """

    def score_batch(statistics: pa.Array) -> pa.Array:
        return pa.array(model.predict(statistics).round(9))

    return expand_struct(
        documents,
        F.struct(
            F.arrow_udf(score_batch, "double")("statistics").alias("quality_score")
        ),
    )
