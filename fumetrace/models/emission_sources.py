"""Apportion each sample's metals among a small number of learned emission sources.

Uses positive matrix factorisation (Paatero and Tapper, 1994): masses are modelled as non-negative
amounts of non-negative source profiles, with each mass weighted by its uncertainty. Unmeasured elements
have zero weight, and a non-detect adds to the loss only when the prediction exceeds its limit. Tasks fit
the amounts for their samples and return small partial aggregates, which are used to update the profiles.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from fumetrace.distributed.iteration import ConvergenceError
from fumetrace.distributed.scratch import materialize
from fumetrace.functions.cells import null_if_not_finite
from fumetrace.functions.formulas import with_columns, aggregate_by, texts
from fumetrace.schemas import DOUBLE, INT, LONG, TEXT, table
from fumetrace.sources.filesystem import publish

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROFILES_TABLE = "source_profiles"
RELATIVE_UNCERTAINTY = 0.3

CONTRIBUTIONS_SCHEMA = table(
    run_id=LONG,
    line_no=LONG,
    sample_number=TEXT,
    source_id=INT,
    contribution_ug=DOUBLE,
    share=DOUBLE,
    misfit=DOUBLE,
)

BatchIterator = Iterator[pa.RecordBatch]

_SAMPLE_KEY = ("run_id", "line_no", "sample_number")
_COORDINATE_DESCENT_SWEEPS = 8
_IMPUTATION_ROUNDS = 3
_MAX_MATRIX_CELLS = 1_000_000


def _solve_nnls(
    gram: np.ndarray, rhs: np.ndarray, initial_solution: np.ndarray
) -> np.ndarray:
    """Refine a batch of small non-negative least-squares solutions by coordinate descent."""
    solution = initial_solution.copy()
    for _ in range(_COORDINATE_DESCENT_SWEEPS):
        for source in range(solution.shape[1]):
            neg_gradient = rhs[:, source] - np.einsum(
                "nk,nk->n", gram[:, source], solution
            )
            step = neg_gradient / np.maximum(gram[:, source, source], 1e-300)
            solution[:, source] = np.maximum(solution[:, source] + step, 0.0)
    return solution


def _row_outer_products(rows: np.ndarray) -> np.ndarray:
    return (rows[:, :, None] * rows[:, None, :]).reshape(len(rows), -1)


def _split_into_blocks(batches: BatchIterator, n_symbols: int) -> BatchIterator:
    """Split batches into blocks to bound the size of the sample-by-element matrix."""
    block_size = _MAX_MATRIX_CELLS // max(n_symbols, 1) + 1
    return (
        batch.slice(start, block_size)
        for batch in batches
        for start in range(0, len(batch), block_size)
    )


def _fit_amounts(
    batch: pa.RecordBatch, symbols: list[str], profiles: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit each sample's source amounts and return them with the sample-by-element weights and targets."""
    entries = batch["entries"].flatten()
    sample_idx = np.repeat(
        np.arange(len(batch)), batch["entries"].value_lengths().to_numpy()
    )
    matrix_idx = (
        sample_idx,
        pc.index_in(entries.field("analyte"), pa.array(symbols)).to_numpy(),
    )
    masses, weights = np.zeros((2, len(batch), len(symbols)))
    is_censored = np.zeros(masses.shape, bool)
    masses[matrix_idx], weights[matrix_idx] = (
        entries.field("mass").to_numpy(),
        entries.field("weight").to_numpy(),
    )
    is_censored[matrix_idx] = entries.field("not_detected").to_numpy(
        zero_copy_only=False
    )

    n_sources = profiles.shape[1]
    gram = (weights @ _row_outer_products(profiles)).reshape(-1, n_sources, n_sources)
    # Apply weak L2 regularization so that a source whose metals were not measured cannot take an arbitrary amount.
    gram += np.eye(n_sources) / masses.sum(axis=1)[:, None, None] ** 2
    amounts = np.zeros((len(batch), n_sources))
    targets = np.where(is_censored, masses / 2, masses)
    for _ in range(_IMPUTATION_ROUNDS):
        amounts = _solve_nnls(gram, (weights * targets) @ profiles, amounts)
        targets = np.where(
            is_censored, np.minimum(amounts @ profiles.T, masses), masses
        )

    # Refit without amounts within one standard error of zero, which only fit noise and would distort the profiles.
    is_significant = amounts**2 * np.einsum("nkk->nk", gram) > 1
    is_significant |= ~is_significant.any(axis=1, keepdims=True)
    amounts = _solve_nnls(
        gram, (weights * targets) @ profiles * is_significant, amounts * is_significant
    )
    return (
        amounts,
        weights,
        np.where(is_censored, np.minimum(amounts @ profiles.T, masses), masses),
    )


def _accumulate_normal_equations(
    batches: BatchIterator, symbols: list[str], profiles: np.ndarray
) -> BatchIterator:
    """Sum each element's loss and the normal equations for its source fractions, and yield them as one flat vector."""
    total = 0.0
    for batch in _split_into_blocks(batches, len(symbols)):
        amounts, weights, targets = _fit_amounts(batch, symbols, profiles)
        loss = (weights * (targets - amounts @ profiles.T) ** 2).sum(axis=0)
        total += np.column_stack(
            [
                weights.T @ _row_outer_products(amounts),
                (weights * targets).T @ amounts,
                loss,
            ]
        )
    yield pa.record_batch(
        {"place": np.arange(np.size(total)), "value": np.ravel(total)}
    )


def _compute_contributions(
    batches: BatchIterator, symbols: list[str], profiles: np.ndarray
) -> BatchIterator:
    """Compute the mass that each source contributes to each sample, counting only measured elements."""
    n_sources = profiles.shape[1]
    for batch in _split_into_blocks(batches, len(symbols)):
        amounts, weights, targets = _fit_amounts(batch, symbols, profiles)
        is_measured = weights > 0
        contributions = amounts * (is_measured @ profiles)
        misfit = np.sqrt(
            (weights * (targets - amounts @ profiles.T) ** 2).sum(axis=1)
            / is_measured.sum(axis=1)
        )
        sample_idx = np.repeat(np.arange(len(batch)), n_sources)
        yield pa.record_batch(
            {
                **{name: batch[name].take(sample_idx) for name in _SAMPLE_KEY},
                "source_id": np.tile(np.arange(n_sources, dtype=np.int32), len(batch)),
                "contribution_ug": contributions.ravel(),
                "share": (
                    contributions
                    / np.maximum(contributions.sum(axis=1, keepdims=True), 1e-300)
                ).ravel(),
                "misfit": misfit[sample_idx],
            }
        )


def _build_sample_vectors(exposures: DataFrame) -> DataFrame:
    """Collect the element masses and inverse-variance weights of each sample with at least one detected element.

    The uncertainty of a mass combines a relative error with its limit of quantitation (LOQ). Elements
    without an LOQ fall back to the sample's lowest. Negative masses are clipped to zero.
    """
    measurements = exposures.filter(
        f"{null_if_not_finite('qc_corrected_ug')} IS NOT NULL"
    )
    entry_expr = "struct(analyte, greatest(qc_corrected_ug, 0) AS mass, loq_per_sample AS loq, not_detected)"
    samples = aggregate_by(
        measurements,
        _SAMPLE_KEY,
        entries=f"collect_list({entry_expr})",
        lowest_loq="nvl(min(loq_per_sample) FILTER (WHERE loq_per_sample > 0), 0)",
    )
    variance_expr = f"pow({RELATIVE_UNCERTAINTY} * e.mass, 2) + pow(if(e.loq > 0, e.loq, lowest_loq), 2)"
    struct_fields = f"e.analyte AS analyte, e.mass AS mass, {null_if_not_finite(f'try_divide(1, {variance_expr})')} AS weight"
    weighted_entries_expr = f"transform(entries, e -> struct({struct_fields}, e.not_detected AS not_detected))"
    weighted_samples = with_columns(
        samples, entries=f"filter({weighted_entries_expr}, e -> e.weight > 0)"
    ).drop("lowest_loq")
    return weighted_samples.filter(
        "exists(entries, e -> NOT e.not_detected AND e.mass > 0)"
    )


def _rank_elements_by_dominance(samples: DataFrame) -> list[str]:
    """Return all element symbols in descending order of how often each has the largest mass in a sample.

    Symbols have at most two characters, so the collected list is bounded regardless of archive size.
    """
    entries = samples.selectExpr(
        "array_max(entries.mass) AS largest", "inline(entries)"
    )
    dominance_counts = aggregate_by(
        entries, ["analyte"], dominates="count_if(mass = largest)"
    ).collect()
    return [
        row.analyte
        for row in sorted(
            dominance_counts, key=lambda row: (-row.dominates, row.analyte)
        )
    ]


def _learn_profiles(
    samples: DataFrame, symbols: list[str], sources: int, passes: int, tolerance: float
) -> np.ndarray:
    """Fit the profiles by alternating least squares until the relative improvement in loss is within `tolerance`.

    Each source is initialized as a nearly pure profile of one of the top-ranked `symbols`.
    """
    profiles = np.eye(len(symbols), sources) + 0.01
    previous_loss = np.inf
    if not symbols:
        return profiles
    for _ in range(passes):
        profiles /= profiles.sum(axis=0)
        accumulate_partition = partial(
            _accumulate_normal_equations, symbols=symbols, profiles=profiles
        )
        partial_sums = samples.select("entries").mapInArrow(
            accumulate_partition, "place long, value double"
        )
        totals = sorted(
            aggregate_by(partial_sums, ["place"], value="sum(value)").collect()
        )
        gram, rhs, loss = np.hsplit(
            np.reshape([row.value for row in totals], (len(symbols), -1)),
            [sources**2, -1],
        )
        if previous_loss - loss.sum() <= tolerance * max(loss.sum(), 1):
            return profiles
        profiles = (
            _solve_nnls(gram.reshape(-1, sources, sources), rhs, profiles) + 1e-12
        )
        previous_loss = loss.sum()
    raise ConvergenceError(f"the source profiles still improve after {passes} passes")


def apportion_sources(
    exposures: DataFrame,
    folder: str,
    sources: int = 5,
    passes: int = 1000,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return one row per sample and source, with the source's mass contribution and share and the sample's `misfit`.

    A misfit near 1 means that the residuals are about the size of the assumed uncertainty. `source_marker` is
    the element with the source's largest mass fraction. The learned profiles are written to `folder` as mass
    fractions. Raises `ConvergenceError` if they do not converge within `passes` iterations.
    """
    spark = exposures.sparkSession
    samples = materialize(_build_sample_vectors(exposures))
    symbols = _rank_elements_by_dominance(samples)
    profiles = _learn_profiles(samples, symbols, sources, passes, tolerance)
    profile_columns = {
        "source_id": np.tile(np.arange(sources, dtype=np.int32), len(symbols)),
        "analyte": pa.array(np.repeat(symbols, sources).tolist(), pa.string()),
        "mass_fraction": profiles.ravel(),
    }
    publish(
        spark,
        folder,
        PROFILES_TABLE,
        spark.createDataFrame(pa.table(profile_columns)).write.parquet,
    )

    markers = [symbols[profile.argmax()] for profile in profiles.T if symbols]
    contributions = samples.mapInArrow(
        partial(_compute_contributions, symbols=symbols, profiles=profiles),
        CONTRIBUTIONS_SCHEMA,
    )
    return with_columns(
        contributions, source_marker=f"string(get(array({texts(markers)}), source_id))"
    )
