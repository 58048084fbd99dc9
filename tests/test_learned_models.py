"""Test the ML models on held-out accuracy and on recovering known structure from synthetic data."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from fumetrace import Calculation
from fumetrace.distributed.iteration import ConvergenceError
from fumetrace.functions.formulas import with_columns
from fumetrace.models.dilution_need import predict_dilution_need, train_dilution_model
from fumetrace.models.emission_sources import apportion_sources
from fumetrace.models.profiles import (
    FUME_METALS,
    cluster_profiles,
    build_metal_profiles,
)
from fumetrace.models.spike_failure import predict_spike_failure, train_spike_model
from fumetrace.plans import modelling
from tests.support import (
    START,
    area_under_roc,
    export,
    login,
    reading,
    register,
    write_archive,
)

TEST_START_DATE = date(2025, 10, 1)


@pytest.fixture
def generator():
    return np.random.default_rng(9)


def with_measurement_day(day: int, readings: list[dict]) -> list[dict]:
    return [row | {"measured_at": START + timedelta(days=day)} for row in readings]


def make_results_table(masses: np.ndarray, metals, loq: float) -> pd.DataFrame:
    """Build exposure results from a sample-by-metal matrix, left-censored at `loq`. NaN means not measured."""
    pdf = (
        pd.DataFrame(masses, columns=pd.Index(metals, name="analyte"))
        .rename_axis("line_no")
        .stack()
    )
    pdf = pdf.dropna().rename("mass").reset_index()
    return pdf.assign(
        run_id=1,
        sample_number=pdf.line_no.astype(str),
        qc_corrected_ug=pdf.mass.clip(lower=loq),
        loq_per_sample=loq,
        not_detected=pdf.mass < loq,
    ).drop(columns="mass")


def test_dilution_model_learns_from_login_features_and_can_be_reloaded(
    spark, generator, tmp_path
):
    readings, logins = [], []
    for run_id in range(300):
        test_name = generator.choice(["Iron", "Chromium", None])
        logins += register(
            run_id,
            login("1-001", test=test_name, volume=generator.choice([None, 0.0, 300.0])),
            login("1-002"),
        )
        needs_dilution = generator.random() < (0.8 if test_name == "Iron" else 0.05)
        readings += with_measurement_day(
            run_id,
            export(
                run_id,
                reading("1-001", 4, 10 if needs_dilution else 1),
                reading("1-001", "?"),
            ),
        )
    calculation = Calculation.over(
        spark,
        write_archive(tmp_path / "in", readings=readings * 2, sample_logins=logins),
    )

    def train(calc):
        predictions_df = train_dilution_model(calc, TEST_START_DATE, str(tmp_path))
        return predictions_df.toPandas().set_index("run_id").sort_index()

    predictions = train(calculation)
    test_set = predictions[predictions.is_test]
    auc = area_under_roc(test_set.needs_dilution, test_set.probability)
    assert len(predictions) == 300
    assert auc > 0.8
    metrics = spark.read.json(str(tmp_path / "quality")).first()
    assert (metrics.n_tested, metrics.area_under_roc) == (len(test_set), approx(auc))
    assert train(Calculation(calculation.archive, max_gathered_lines=0)).equals(
        predictions
    )

    planned_df = with_columns(
        calculation.register.where("line_no = 1"), analyte="'Fe'", ceiling="10D"
    )
    rescored = (
        predict_dilution_need(planned_df, str(tmp_path))
        .toPandas()
        .sort_values("run_id")
    )
    assert list(rescored.probability) == approx(list(predictions.probability))


def test_spike_model_uses_only_preceding_standards(spark, generator, tmp_path):
    readings = []
    for run_id in range(300):
        gain = generator.normal(1, 0.09)
        standards = [reading("HIGH50", 50 * gain, nominal=50), reading("ICV1", gain)]
        spikes = [
            reading("QCB-PVC", 0),
            reading("QC1-PVC", 100 * generator.normal(gain, 0.02), nominal=100),
        ]
        readings += with_measurement_day(
            run_id,
            export(
                run_id, *(standards + spikes if run_id % 10 else spikes + standards)
            ),
        )
    calculation = Calculation.over(
        spark, write_archive(tmp_path / "in", readings=readings)
    )

    predictions = train_spike_model(
        calculation.spikes, calculation.lines, TEST_START_DATE, str(tmp_path)
    ).toPandas()
    test_set = predictions[predictions.is_test]
    assert area_under_roc(test_set.failed, test_set.probability) > 0.9
    assert predictions[predictions.run_id % 10 == 0].probability.nunique() == 1
    rescored = predict_spike_failure(
        calculation.spikes, calculation.lines, str(tmp_path)
    ).toPandas()
    assert list(rescored.sort_values("run_id").probability) == approx(
        list(predictions.sort_values("run_id").probability)
    )


def test_clusters_depend_on_composition_not_total_mass(spark, generator, tmp_path):
    true_labels = generator.integers(5, size=400)
    log_masses = (
        4 * np.eye(6)[true_labels]
        + generator.normal(0, 0.3, (400, 6))
        + generator.normal(5, 1, (400, 1))
    )
    invalid_samples = [[1, 1, 1, 1, 1, np.nan], [1e-9] * 6]
    exposure_df = spark.createDataFrame(
        make_results_table(
            np.vstack([np.exp(log_masses), invalid_samples]), FUME_METALS, 1e-3
        )
    )

    def assign_clusters(df):
        return (
            cluster_profiles(df, str(tmp_path))
            .toPandas()
            .set_index("line_no")
            .sort_index()
        )

    assignments = assign_clusters(exposure_df)
    assert list(assignments.index) == list(range(400))
    assert (
        len(set(zip(assignments.cluster_id, true_labels)))
        == assignments.cluster_id.nunique()
        == 5
    )
    profiles = pd.DataFrame(log_masses - log_masses.mean(axis=1, keepdims=True))
    centroid_offsets = profiles - profiles.groupby(assignments.cluster_id).transform(
        "mean"
    )
    assert list(assignments.distance) == approx(
        np.linalg.norm(centroid_offsets, axis=1)
    )
    assert pd.read_parquet(tmp_path / "clusters").n_samples.sum() == 400
    assert assign_clusters(exposure_df.repartition(7)).cluster_id.equals(
        assignments.cluster_id
    )


def test_apportionment_recovers_true_sources_despite_non_detects_and_missing_values(
    spark, generator, tmp_path
):
    true_profiles = pd.DataFrame(
        [
            [0.7, 0.2, 0.07, 0.03, 0, 0],
            [0.1, 0, 0, 0, 0.1, 0.8],
            [0, 0, 0.05, 0.15, 0.8, 0],
        ],
        index=["Fe", "Zn", "Pb"],
        columns=FUME_METALS,
    )
    amounts = generator.lognormal(4, 1, (900, 3)) * (
        np.eye(3)[np.arange(900) % 3] + (generator.random((900, 3)) < 0.2)
    )
    masses = amounts @ true_profiles.to_numpy() * generator.lognormal(0, 0.1, (900, 6))
    missing_mask = generator.random(masses.shape) < 0.1
    exposure_df = spark.createDataFrame(
        make_results_table(np.where(missing_mask, np.nan, masses), FUME_METALS, 1.0)
    )

    shares = apportion_sources(exposure_df, str(tmp_path), sources=3).toPandas()
    markers = shares.groupby("source_id").source_marker.first()
    fitted_profiles = (
        pd.read_parquet(tmp_path / "source_profiles")
        .pivot(index="source_id", columns="analyte")
        .mass_fraction
    )
    assert (
        fitted_profiles.rename(index=markers) - true_profiles
    ).abs().to_numpy().max() < 0.03

    contributions = shares.pivot(
        index="line_no", columns="source_marker", values="contribution_ug"
    )[true_profiles.index]
    expected = (amounts * (~missing_mask @ true_profiles.to_numpy().T))[
        contributions.index
    ]
    assert np.abs(contributions.to_numpy() - expected).sum() < 0.15 * expected.sum()
    assert shares.groupby("line_no").share.sum().to_numpy() == approx(1)


def test_apportionment_includes_metals_without_loq_and_raises_on_non_convergence(
    spark, generator, tmp_path
):
    masses = np.outer(generator.lognormal(4, 1, 50), [0.4, 0.3, 0.3])
    results = make_results_table(masses, ["Fe", "Sc", "Yb"], 1.0)
    loq_expr = "CASE analyte WHEN 'Fe' THEN 1D WHEN 'Sc' THEN 0 END"
    exposure_df = with_columns(spark.createDataFrame(results), loq_per_sample=loq_expr)
    contributions = (
        apportion_sources(exposure_df, str(tmp_path), sources=1)
        .toPandas()
        .contribution_ug
    )
    # The fit shrinks contributions toward zero by a few per cent. Iron alone would explain only 40% of the mass.
    assert contributions.sum() == approx(masses.sum(), rel=0.05)
    with pytest.raises(ConvergenceError):
        apportion_sources(exposure_df, str(tmp_path), sources=1, passes=1)


@pytest.mark.archive
@pytest.mark.parametrize(
    ("query", "label", "least_area"),
    [
        (modelling.dilution_need_model, "needs_dilution", 0.85),
        (modelling.spike_failure_model, "failed", 0.7),
    ],
)
def test_held_out_auc_on_sample_archive(
    spark, sample_archives, query, label, least_area
):
    predictions = query(spark, str(sample_archives / "sf0.01")).toPandas()
    test_set = predictions[predictions.is_test]
    assert predictions.probability.between(0, 1).all()
    assert area_under_roc(test_set[label], test_set.probability) > least_area


@pytest.mark.archive
def test_clusters_explain_most_variance_in_sample_archive(spark, sample_archives):
    archive_dir = str(sample_archives / "sf0.01")
    profiles = np.stack(
        build_metal_profiles(Calculation.over(spark, archive_dir).exposed)
        .toPandas()
        .profile
    )
    assignments = modelling.exposure_profile_clusters(spark, archive_dir).toPandas()
    assert assignments.cluster_id.nunique() == 5
    assert (assignments.distance**2).sum() < 0.5 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
