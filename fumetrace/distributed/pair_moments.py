"""Pairwise regression statistics for co-occurring features.

Each observation's pairs are generated within its partition and aggregated map-side, so a task
shuffles one row per feature pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fumetrace.functions.formulas import aggregate_by


def build_feature_vectors(
    entries: DataFrame, observation_keys: Sequence[str]
) -> DataFrame:
    """Collect `feature` and `value` rows into a sorted `entries` array per observation with at least two features.

    A feature may occur at most once per observation, so vector length is bounded by the number of features.
    """
    vectors = aggregate_by(
        entries,
        observation_keys,
        entries="sort_array(collect_list(struct(feature, value)))",
    )
    return vectors.filter("size(entries) > 1")


def compute_pair_moments(
    vectors: DataFrame, family: str | None = None, covariate: str | None = None
) -> DataFrame:
    """Compute moments of x and y per `family` and feature pair (`first` < `second`), over vectors containing both.

    By default, x and y are the two feature values. If `covariate` is given, x is that column and y is the
    second value minus the first. The result has `n`, `mean_x`, `mean_y`, the `slope` of y on x and
    their `correlation`; the last two are null where zero variance makes them undefined. Spark accumulates
    moments around running means, so they remain numerically stable when x has very low variance.
    """
    x, y = (
        (covariate, "other.value - one.value")
        if covariate
        else ("one.value", "other.value")
    )
    pairs = (
        vectors.selectExpr("*", "posexplode(entries) AS (place, one)")
        .selectExpr("*", "explode(slice(entries, place + 2, size(entries))) AS other")
        .selectExpr(family or "''", "one.feature", "other.feature", x, y)
        .toDF("family", "first", "second", "x", "y")
    )
    x_varies = "min(x) < max(x)"
    y_varies = "min(y) < max(y)"
    return aggregate_by(
        pairs,
        ["family", "first", "second"],
        n="count(*)",
        mean_x="avg(x)",
        mean_y="avg(y)",
        slope=f"if({x_varies}, if({y_varies}, try_divide(covar_pop(x, y), var_pop(x)), 0), NULL)",
        correlation=f"if({x_varies} AND {y_varies}, try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y))), NULL)",
    )
