"""Test compliance probabilities against a dense grid, and predictions against later measurements."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx

from fumetrace import Archive, Calculation
from fumetrace.cli import main
from fumetrace.functions.formulas import aggregate_by
from fumetrace.models import compliance
from fumetrace.models.compliance import estimate_compliance
from fumetrace.operators.selection import MEASUREMENT_KEY
from fumetrace.plans import deliveries, modelling
from tests.support import (
    START,
    area_under_roc,
    export,
    collect_by_key,
    reading,
    collect_sorted_tuples,
    write_archive,
)


def compute_grid_posterior(
    ratios: np.ndarray, censored: np.ndarray, mean_bounds=(0.0001, 10)
) -> np.ndarray:
    mu = np.linspace(*np.log(mean_bounds), 6001)[1::2, None]
    sigma = np.linspace(math.log(1.05), math.log(4), 1601)[1::2]
    log_detected = np.log(ratios[~censored])
    z = np.linspace(-37, 9, 20_000)
    log_cdf = np.log([math.erfc(-value / math.sqrt(2)) / 2 for value in z])
    sum_of_squares = np.array([((log_detected - value) ** 2).sum() for value in mu])[
        :, None
    ]
    log_likelihood = -len(log_detected) * np.log(sigma) - sum_of_squares / (
        2 * sigma**2
    )
    for limit, count in zip(*np.unique(np.log(ratios[censored]), return_counts=True)):
        log_likelihood += count * np.interp(
            (limit - mu) / sigma, z, log_cdf, left=-np.inf
        )
    weights = np.exp(log_likelihood - log_likelihood.max())
    categories = np.searchsorted([0.1, 0.5, 1], np.exp(mu + 1.645 * sigma))
    return np.bincount(categories.ravel(), weights.ravel(), 4) / weights.sum()


def test_compliance_probabilities_match_dense_grid(spark):
    rng = np.random.default_rng(4)
    # A negative value encodes a non-detect whose limit is the absolute value.
    orders = [
        [0.3],
        [-0.3],
        [-50.0],
        [0.09, 0.09],
        [0.092] * 8,
        [0.4, 0.45, 0.42],
        [-0.02] * 40,
        [0.8, -0.01],
    ]
    orders += [
        [1e-9],
        [-1e-9],
        [1e12, 1e-12],
        [5e3, 7e3],
        [0.085, -0.1, -0.09],
        [-0.11, -0.6],
    ]
    for n in (2, 3, 5, 9, 20, 60, 300):
        ratios, limits = (
            rng.lognormal(-2, 0.9, n),
            rng.uniform(0.03, 0.2, 6)[rng.integers(6, size=n)],
        )
        orders.append(np.where(ratios < limits, -limits, ratios))
    # With this many results, the posterior is a narrow peak on the boundary between two categories.
    large_order = rng.lognormal(-1.645 * 0.7, 0.7, 20_000)
    orders.append(np.where(large_order < 0.2, -0.2, large_order))

    results_pdf = pd.DataFrame(
        [
            (i, "Fe", ratio < 0, abs(ratio))
            for i, ratios in enumerate(orders)
            for ratio in ratios
        ]
    )
    results_df = spark.createDataFrame(
        results_pdf, ["order_id", "analyte", "not_detected", "element_tlv_ratio"]
    )
    estimates_by_order = collect_by_key(estimate_compliance(results_df), "order_id")
    for order_id, ratios in enumerate(map(np.array, orders)):
        row = estimates_by_order[order_id]
        grid_args = [(0.25, 0.4)] * (len(ratios) > 1000)
        assert (row.n_results, row.n_not_detected, sum(row[4:])) == (
            len(ratios),
            sum(ratios < 0),
            approx(1, abs=1e-9),
        )
        assert (
            row[4:]
            == approx(
                compute_grid_posterior(abs(ratios), ratios < 0, *grid_args), abs=0.006
            )
            and min(row[4:]) >= 0
        )
    assert 0.02 < row.p_above < 0.98
    assert estimate_compliance(results_df.limit(0)).collect() == []


def test_per_element_saturation_is_fitted_despite_outliers_and_applied_to_new_runs(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    slopes = {"Fe": 0.001, "Zn": 0.0002}
    readings = []
    for run_id in range(600):
        element, conc = ("Fe", "Zn")[run_id % 2], rng.uniform(20, 500)
        true_conc = (
            conc
            * math.exp(slopes[element] * conc + rng.normal(0, 0.02))
            / (10 if run_id % 101 == 0 else 1)
        )
        reading_pair = (
            reading("1-001", *values, label=element)
            for values in ((conc, 1), (true_conc / 100, 100))
        )
        readings += [
            line | {"measured_at": START + timedelta(days=run_id // 2)}
            for line in export(run_id, *reading_pair)
        ]
    estimates_df = modelling.over_range_estimates(
        spark, write_archive(tmp_path, readings=readings * 2), str(tmp_path)
    )
    assert (
        estimates_df.where("rerun_total_ug IS NOT NULL").count()
        == estimates_df.count()
        == 600
    )
    metrics = spark.read.json(f"{tmp_path}/quality").first()
    assert (
        metrics.median_log_error < 0.02 < metrics.uncorrected_log_error / 3
        and 0.84 < metrics.coverage < 0.96
    )

    new_readings = export(
        1,
        *(
            reading("1-001", conc, label=metal)
            for metal in ("Fe", "Pb", "Zn")
            for conc in (400, 3e9, 5)
        ),
    )
    write_archive(tmp_path / "new", readings=new_readings)
    assert (
        main(
            f"estimate --model {tmp_path} --archive {tmp_path}/new --output {tmp_path}".split()
        )
        == 0
    )
    masses_df = spark.read.parquet(f"{tmp_path}/provisional_masses")
    iron, unseen_element, zinc = (
        mass
        for _, mass in collect_sorted_tuples(
            masses_df.where("conc = 400"), "analyte", "estimated_ug"
        )
    )
    assert (iron, zinc) == approx(
        [400 * math.exp(400 * slope) for slope in slopes.values()], rel=0.015
    )
    assert zinc < unseen_element < iron
    assert (
        masses_df.where(
            "0 < lower_ug AND lower_ug < estimated_ug AND estimated_ug < upper_ug"
        ).count()
        == 6
    )


def test_estimate_falls_back_to_measured_mass_without_reruns(spark, tmp_path):
    estimates_df = modelling.over_range_estimates(
        spark, write_archive(tmp_path, readings=export(1, reading("1-001", 40)))
    )
    assert collect_sorted_tuples(
        estimates_df, "rerun_total_ug", "estimated_ug", "lower_ug", "upper_ug"
    ) == [approx((None, 40, 20, 80))]


@pytest.mark.archive
def test_provisional_masses_outperform_uncorrected_masses_on_holdout_runs(
    spark, sample_archives
):
    archive_dir = str(sample_archives / "sf0.1")
    estimates_df = modelling.over_range_estimates(spark, archive_dir)
    high_conc_df = (
        Calculation.over(spark, archive_dir)
        .lines.where("conc > 100")
        .select("run_id", "row_seq")
    )
    holdout_df = estimates_df.where("is_test AND rerun_total_ug IS NOT NULL")
    error_exprs = (
        f"median(abs(ln({mass_col} / rerun_total_ug)))"
        for mass_col in ("estimated_ug", "total_ug")
    )
    corrected_error, uncorrected_error = (
        holdout_df.join(high_conc_df, high_conc_df.columns, "left_semi")
        .selectExpr(*error_exprs)
        .first()
    )
    (coverage,) = holdout_df.selectExpr(
        "avg(int(rerun_total_ug BETWEEN lower_ug AND upper_ug))"
    ).first()
    assert corrected_error < 0.5 * uncorrected_error and 0.85 < coverage < 0.95


@pytest.mark.archive
def test_new_register_scores_predict_export_outcomes(spark, sample_archives):
    archive_dir = str(sample_archives / "sf0.01")
    calculation = Calculation(
        Archive(spark).replacing(
            readings=deliveries.load_export_files(spark, archive_dir)
        )
    )
    labels_df = aggregate_by(
        calculation.sample_readings,
        MEASUREMENT_KEY,
        label="bool_or(conc * dilution > 10)",
    )
    scored_pdf = (
        modelling.score_new_registers(spark, archive_dir)
        .join(labels_df, list(MEASUREMENT_KEY))
        .toPandas()
    )
    assert (
        scored_pdf.label.sum() >= 50
        and area_under_roc(scored_pdf.label, scored_pdf.probability) >= 0.7
    )


def test_typical_order_needs_few_likelihood_evaluations(monkeypatch):
    input_sizes = []
    original_log_cdf = compliance._log_normal_cdf
    monkeypatch.setattr(
        compliance,
        "_log_normal_cdf",
        lambda z: input_sizes.append(z.size) or original_log_cdf(z),
    )
    limits = pa.array(
        [[(math.log(0.1), 2)]],
        pa.list_(pa.struct([("y", pa.float64()), ("n", pa.int64())])),
    )
    order_batch = pa.record_batch(
        {
            "n_detected": [1],
            "mean": [math.log(0.2)],
            "variance": [0.0],
            "limits": limits,
        }
    )
    posterior = compliance._OrderBatch(order_batch).posterior().ravel()
    assert posterior == approx(
        compute_grid_posterior(
            np.array([0.2, 0.1, 0.1]), np.array([False, True, True])
        ),
        abs=0.003,
    )
    assert sum(input_sizes) < 1500


def test_posterior_stays_accurate_with_a_million_non_detects(spark):
    limit = math.exp(1.46)
    detected_ratio = math.exp(1.76)
    n = 10**6
    ratio_expr = f"double(if(id = 0, {detected_ratio}, {limit})) AS element_tlv_ratio"
    results_df = spark.range(n).selectExpr(
        "1L AS order_id", "'Fe' AS analyte", "id > 0 AS not_detected", ratio_expr
    )
    censored = np.arange(n) > 0
    (row,) = estimate_compliance(results_df).collect()
    assert row[4:] == approx(
        compute_grid_posterior(np.where(censored, limit, detected_ratio), censored),
        abs=0.006,
    )
