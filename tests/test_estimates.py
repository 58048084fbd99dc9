"""Test the iterative and approximate estimators against simple reference implementations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx

from fumetrace.analytics.exposures import PERCENTILES, estimate_percentiles
from fumetrace.analytics.workload import count_distinct_samples
from fumetrace.audits.release import sample_for_recalculation
from fumetrace.distributed.iteration import ConvergenceError
from fumetrace.functions.normal import inverse_mills_ratio
from fumetrace.models.censored import fit_censored_lognormal
from fumetrace.models.method_comparison import fit_median_lines
from fumetrace.models.recovery_effects import fit_recovery_effects
from fumetrace.rules import WIPE
from tests.support import collect_by_key, collect_sorted_tuples


@pytest.fixture
def generator():
    return np.random.default_rng(8)


def make_grouped_df(spark, groups, column, **constants):
    """Build a DataFrame with one row per value plus one null per group, using the group name as `analyte`."""
    rows = [
        {"analyte": name, column: value, **constants}
        for name in groups
        for value in [*groups[name], None]
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def normal_cdf(z):
    return np.vectorize(math.erfc)(-z / math.sqrt(2)) / 2


def normal_pdf(z):
    return np.exp(-z * z / 2) / math.sqrt(2 * math.pi)


def test_inverse_mills_ratio_is_accurate_in_both_tails(spark):
    z = np.linspace(-30, 30, 1201)
    actual = (
        spark.createDataFrame(pa.table({"z": [*z, -1000.0]}))
        .selectExpr(inverse_mills_ratio("z"))
        .toArrow()[0]
    )
    assert actual.to_pylist() == approx(
        [*(normal_pdf(z) / normal_cdf(z)), 1000.001], rel=1e-9, abs=0
    )


def fit_by_em(detected, limits):
    """Fit a left-censored normal by expectation-maximisation, which is slow but reliably converges to the same MLE."""
    mu = detected.mean()
    sigma = detected.std()
    count = len(detected) + len(limits)
    unique_limits, weights = np.unique(limits, return_counts=True)
    for _ in range(20_000 if len(limits) else 0):
        z = (unique_limits - mu) / sigma
        inverse_mills = normal_pdf(z) / normal_cdf(z)
        first_moment = mu - sigma * inverse_mills
        second_moment = mu**2 + sigma**2 - sigma * (unique_limits + mu) * inverse_mills
        mu = (detected.sum() + weights @ first_moment) / count
        sigma = math.sqrt(
            ((detected**2).sum() + weights @ second_moment) / count - mu**2
        )
    return mu, sigma


def test_censored_fit_matches_maximum_likelihood_estimate(spark, generator):
    samples = {}
    for name, base_limit, size in (
        ("none", -99, 50),
        ("half", -3, 400),
        ("most", 0.5, 2000),
        ("few", 9, 40),
    ):
        true_values, limits = generator.normal(
            -3, 1.5, size
        ), base_limit + generator.choice([0, 0.3, 0.7], size)
        samples[name] = true_values[true_values >= limits], limits[true_values < limits]
    detected = {
        name: [*np.exp(values), 0.0, -1.0] for name, (values, _) in samples.items()
    }
    censored = {name: np.exp(limits) for name, (_, limits) in samples.items()}
    exposures_df = make_grouped_df(
        spark, detected, "result", units="u", not_detected=False
    ).union(make_grouped_df(spark, censored, "result", units="u", not_detected=True))

    fits = collect_by_key(fit_censored_lognormal(exposures_df), "analyte")
    assert set(fits) == {"none", "half", "most"}
    for name, fit in fits.items():
        mu, sigma = fit_by_em(*samples[name])
        assert (fit.n_results, fit.n_not_detected) == (
            sum(map(len, samples[name])),
            len(samples[name][1]),
        )
        expected = np.exp([mu, sigma, mu + 1.645 * sigma])
        assert (fit.geometric_mean, fit.geometric_sd, fit.p95) == approx(
            expected, rel=1e-8
        )


def winsorized_mean_and_std(values):
    location = np.median(values)
    scale = 1.483 * np.median(np.abs(values - location))
    for _ in range(5000 if scale else 0):
        winsorized = np.clip(values, location - 1.5 * scale, location + 1.5 * scale)
        location = winsorized.mean()
        scale = 1.134 * winsorized.std(ddof=1)
    return location, scale


def test_recovery_effects_match_closed_form_ridge_regression(spark, generator):
    group_keys = [(1, "Fe"), (1, "Cr"), (2, "Fe"), (2, "Cr"), (2, "1"), (3, "Zz")]
    spikes_pdf = pd.DataFrame(
        [group_keys[i] for i in generator.choice(6, 3000)],
        columns=["instrument_id", "analyte"],
    )
    spikes_pdf = spikes_pdf.assign(
        matrix=WIPE,
        recovery=generator.normal(0.9 + spikes_pdf.instrument_id / 20, 0.15),
    )

    plausible_pdf = spikes_pdf[spikes_pdf.recovery.between(0.65, 1.35)]
    design_matrix = pd.get_dummies(
        plausible_pdf[["instrument_id", "analyte"]].astype(str), dtype=float
    )
    coefficients = np.linalg.solve(
        design_matrix.T @ design_matrix + np.eye(design_matrix.shape[1]),
        design_matrix.T @ (plausible_pdf.recovery - 1),
    )
    effects = dict(zip(design_matrix.columns, coefficients))

    fitted_df = fit_recovery_effects(spark.createDataFrame(spikes_pdf))
    rows = collect_by_key(fitted_df, "instrument_id", "analyte")
    assert set(rows) == set(group_keys)
    for (instrument, analyte), row in rows.items():
        instrument_effect = effects[f"instrument_id_{instrument}"]
        digestion_effect = effects[f"analyte_{analyte}"]
        assert row[-3:] == approx(
            (
                1 + instrument_effect,
                1 + digestion_effect,
                1 + instrument_effect + digestion_effect,
            ),
            rel=1e-10,
        )
    with pytest.raises(ConvergenceError):
        fit_recovery_effects(spark.createDataFrame(spikes_pdf), max_passes=1)


def test_sampled_median_slope_is_within_rank_error_even_with_mostly_tied_x(
    spark, generator
):
    x_by_analyte = {
        "Fe": generator.lognormal(0, 1, 1500),
        "Cr": np.r_[np.ones(3000), generator.uniform(2, 9, 200)],
    }
    groups = {
        name: pd.DataFrame({"x": x, "y": generator.normal(1.2 * x + 1, 0.3 * x)})
        for name, x in x_by_analyte.items()
    }
    points_pdf = (
        pd.concat(groups, names=["analyte", "sample_number"])
        .reset_index()
        .assign(instrument_id=1)
    )
    fits = collect_by_key(
        fit_median_lines(spark.createDataFrame(points_pdf)), "analyte"
    )
    for name, group in groups.items():
        dx, dy = (np.subtract.outer(values, values) for values in group.to_numpy().T)
        assert np.mean(dy[dx > 0] / dx[dx > 0] < fits[name].slope) == approx(
            0.5, abs=0.005
        )
        assert fits[name].intercept == approx(
            np.median(group.y - fits[name].slope * group.x)
        )


def test_approximate_percentiles_are_within_rank_error(spark, generator):
    groups = {
        "many": np.sort(generator.lognormal(0, 2, 40_000)),
        "one": np.array([3.0]),
    }
    exposures_df = make_grouped_df(
        spark,
        {name: [*values, 0.0, -1.0] for name, values in groups.items()},
        "result",
        units="u",
    )
    for name, row in collect_by_key(
        estimate_percentiles(exposures_df.repartition(7)), "analyte"
    ).items():
        values, count = groups[name], len(groups[name])
        assert (row.n_results, row.max_result) == (count, values[-1])
        for percentile in PERCENTILES:
            rank = np.searchsorted(values, row[f"p{percentile}"]) + 1
            assert abs(rank - percentile / 100 * count) <= 0.001 * count + 1


def test_approximate_distinct_counts_are_within_tolerance_and_count_reanalysed_samples_once(
    spark,
):
    readings_df = spark.range(120_000).selectExpr(
        "id % 7000 AS run_id",
        "if(id % 100 = 0, 'Rinse', string(id % 40000)) AS sample_id",
        "CASE WHEN id < 5 THEN 'Cr' WHEN id % 100 != 1 THEN 'Fe' END AS analyte",
        "if(id < 60000, TIMESTAMP_NTZ '2025-01-31 23:59:59', TIMESTAMP_NTZ '2025-02-01') AS measured_at",
    )
    counts = collect_by_key(
        count_distinct_samples(readings_df), "year_month", "analyte"
    )
    assert len(counts) == 8
    for (_, analyte), row in counts.items():
        assert (row.n_samples, row.n_runs) == (
            (4, 4) if analyte == "Cr" else approx((39_200, 6860), rel=0.03)
        )
    assert count_distinct_samples(readings_df.where("run_id < 0")).isEmpty()


def test_recalculation_samples_five_percent_of_each_run_uniformly_and_deterministically(
    spark,
):
    run_sizes = {1: 1, 2: 20, 3: 21, 4: 6000}
    line_keys = [(run, line) for run, size in run_sizes.items() for line in range(size)]
    rows = [
        {"run_id": run, "line_no": line, "sample_number": str(line), "result": result}
        for run, line in line_keys
        for result in (1.0, 2.0, None)
    ]
    exposures_df = spark.createDataFrame(
        pa.Table.from_pylist([*rows, rows[-1] | {"run_id": 5}])
    )

    def collect_sample(df, seed=0):
        return collect_sorted_tuples(
            sample_for_recalculation(df, seed=seed),
            "run_id",
            "draw_no",
            "n_eligible",
            "line_no",
        )

    sampled_rows = collect_sample(exposures_df)
    expected_numbering = [
        (run, i + 1, size)
        for run, size in run_sizes.items()
        for i in range(math.ceil(size / 20))
    ]
    assert [row[:3] for row in sampled_rows] == expected_numbering
    assert len({(run, line) for run, _, _, line in sampled_rows}) == len(sampled_rows)
    assert np.mean(
        [(line + 0.5) / size for _, _, size, line in sampled_rows]
    ) == approx(0.5, abs=0.06)
    assert collect_sample(exposures_df.repartition(5)) == sampled_rows
    assert collect_sample(exposures_df, seed=1) != sampled_rows
