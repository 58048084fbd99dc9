"""Cluster samples by metal composition to distinguish types of work."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fumetrace.distributed.iteration import ConvergenceError
from fumetrace.distributed.layout import repartition_deterministically
from fumetrace.distributed.scratch import materialize
from fumetrace.functions.cells import null_if_not_finite
from fumetrace.functions.formulas import (
    all_not_null,
    with_columns,
    aggregate_by,
    text,
    texts,
)
from fumetrace.sources.filesystem import publish

# The metals whose proportions distinguish welding, galvanising and soldering fumes.
FUME_METALS = ("Fe", "Mn", "Cr", "Ni", "Pb", "Zn")
CLUSTERS_TABLE = "clusters"
MAX_ITERATIONS = 1000

_SAMPLE_KEY = ["run_id", "line_no", "sample_number"]


def build_metal_profiles(
    exposures: DataFrame, metals: Sequence[str] = FUME_METALS
) -> DataFrame:
    """Compute the centred log-ratio (CLR) of the masses for samples with all `metals` and at least one detected."""
    log_masses = aggregate_by(
        exposures.filter(
            f"analyte IN ({texts(metals)}) AND {null_if_not_finite('qc_corrected_ug')} > 0"
        ),
        _SAMPLE_KEY,
        any_detected="bool_or(NOT not_detected)",
        **{
            metal: f"max(ln(qc_corrected_ug)) FILTER (WHERE analyte = {text(metal)})"
            for metal in metals
        },
    )
    mean_log_expr = f"({' + '.join(metals)}) / {len(metals)}"
    clr_exprs = ", ".join(f"{metal} - {mean_log_expr}" for metal in metals)
    complete_samples = log_masses.filter(f"any_detected AND {all_not_null(*metals)}")
    return complete_samples.selectExpr(*_SAMPLE_KEY, f"array({clr_exprs}) AS profile")


def cluster_profiles(
    exposures: DataFrame,
    folder: str,
    metals: Sequence[str] = FUME_METALS,
    n_clusters: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Assign each profile to a k-means cluster and compute its distance from the cluster's centroid.

    Cluster sizes and centroids are written to `folder`. Raises `ConvergenceError` if k-means does not converge.
    """
    spark = exposures.sparkSession
    points = materialize(build_metal_profiles(exposures, metals)).withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    if n_points := points.count():
        k_means = KMeans(
            k=n_clusters,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=1e-3,
            predictionCol="cluster_id",
        )
        model = k_means.fit(
            repartition_deterministically(points, ["run_id", "line_no"], n_points)
        )
        if model.summary.numIter >= MAX_ITERATIONS:
            raise ConvergenceError(
                f"the clusters still move after {MAX_ITERATIONS} iterations"
            )
        assignments = model.transform(points)
    else:
        assignments = with_columns(points, cluster_id="0")

    coordinate_exprs = {
        metal: f"profile[{index}]" for index, metal in enumerate(metals)
    }
    centroid_exprs = {metal: f"avg({expr})" for metal, expr in coordinate_exprs.items()}
    summary = aggregate_by(
        assignments, ["cluster_id"], n_samples="count(*)", **centroid_exprs
    )
    centroids = spark.read.schema(summary.schema).parquet(
        publish(spark, folder, CLUSTERS_TABLE, summary.write.parquet)
    )
    squared_distance_expr = " + ".join(
        f"pow({expr} - {metal}, 2)" for metal, expr in coordinate_exprs.items()
    )
    return assignments.join(centroids, "cluster_id").selectExpr(
        *_SAMPLE_KEY, "cluster_id", f"sqrt({squared_distance_expr}) AS distance"
    )
