"""Estimate the probability that a workplace complies with its exposure limit, using Bayesian decision analysis.

Each order's exposures are modelled as lognormal, with a uniform prior on the mean and standard deviation
of their logarithms (Hewett et al., 2006). Non-detects are left-censored at their limit.
Spark aggregates each order into summary statistics, then tasks integrate the posteriors in vectorized
batches, using adaptive grids that narrow to each posterior's high-density region.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from fumetrace import schemas
from fumetrace.distributed.layout import repartition_without_coalescing
from fumetrace.functions.formulas import with_columns, aggregate_by
from fumetrace.schemas import DOUBLE, LONG, TEXT

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Prior bounds for the geometric mean (as a fraction of the exposure limit) and the geometric standard deviation.
MEAN_RANGE = (0.0001, 10.0)
DEVIATION_RANGE = (1.05, 4.0)
# The z-score of the 95th percentile, and its category boundaries as fractions of the exposure limit.
PERCENTILE_Z_SCORE = 1.645
CATEGORY_BOUNDARIES = (0.1, 0.5, 1.0)
CATEGORIES = ("p_low", "p_moderate", "p_high", "p_above")

_ORDERS_SCHEMA = schemas.table(
    order_id=LONG, analyte=TEXT, n_results=LONG, n_not_detected=LONG
)
PROBABILITIES_SCHEMA = schemas.table(
    _ORDERS_SCHEMA, **dict.fromkeys(CATEGORIES, DOUBLE)
)

# Non-detect limits are binned at this width on the log scale and averaged, which keeps each order's row small.
_LIMIT_STEP = 0.002
_ORDERS_PER_BATCH = 128
_GRID_CELLS = 16
# Many non-detects, or nearly identical detected results, produce a steep density that needs a finer grid.
_SMALL_VARIANCE_THRESHOLD = 0.15**2
_NON_DETECT_THRESHOLD = 60
_FINE_GRID_CELLS = 40
# Midpoint rule endpoint corrections, for densities that are still significant where the prior truncates them.
_ENDPOINT_WEIGHTS = np.array([26, 21, 25]) / 24
# Cells whose log density is this far below the maximum have negligible mass.
_LOG_DENSITY_CUTOFF = 9.0
_LOG_CDF_STEP = 0.002
_LOG_CDF_Z = np.arange(-36, 9, _LOG_CDF_STEP)
_LOG_CDF_TABLE = (
    np.log([math.erfc(-z / math.sqrt(2)) / 2 for z in _LOG_CDF_Z])
    + np.minimum(_LOG_CDF_Z, 0) ** 2 / 2
)
_LOG_CDF_DELTAS = np.diff(_LOG_CDF_TABLE, append=_LOG_CDF_TABLE[-1])


def _log_normal_cdf(z: np.ndarray) -> np.ndarray:
    """Approximate the log of the standard normal CDF by interpolating a lookup table.

    The table excludes the leading quadratic term. The remainder is nearly constant outside the table's range.
    """
    position = ((z - _LOG_CDF_Z[0]) * (1 / _LOG_CDF_STEP)).clip(
        0, len(_LOG_CDF_TABLE) - 1
    )
    index = position.astype(np.intp)
    return (
        _LOG_CDF_TABLE.take(index)
        + (position - index) * _LOG_CDF_DELTAS.take(index)
        - 0.5 * np.minimum(z, 0) ** 2
    )


def _interpolate_cdf(cell_probs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Evaluate the CDF of each row of cell probabilities at `places`, given as fractional cell indices.

    The density is treated as linear within each cell (Euler-Maclaurin), so a coarse grid is sufficient.
    """
    n_cells = cell_probs.shape[1]
    cell_idx = places.clip(0, n_cells - 1).astype(np.intp)
    fraction = places - cell_idx
    flat_idx = cell_idx + n_cells * np.arange(len(cell_probs))[:, None]
    slope = (
        cell_probs.take(flat_idx + (cell_idx < n_cells - 1))
        - cell_probs.take(flat_idx - (cell_idx > 0))
    ) / 2
    cdf = (
        cell_probs.cumsum(axis=1).take(flat_idx)
        - cell_probs.take(flat_idx) * (1 - fraction)
        + slope * (fraction * (fraction - 1) / 2 + 1 / 24)
    )
    return np.where(places <= 0, 0, np.where(places >= n_cells, 1, cdf))


def _integrate_on_adaptive_grid(
    log_density: Callable[[np.ndarray, np.ndarray], np.ndarray],
    low: np.ndarray,
    high: np.ndarray,
    cells: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Integrate unimodal densities on uniform grids, returning each one's cell probabilities and log total mass.

    `log_density` receives the indices of the densities to evaluate and a row of grid points for each.
    The bounds `low` and `high` are narrowed in place until most cells have significant mass.
    """
    log_values = np.empty((len(low), cells))
    pending = np.arange(len(low))
    while len(pending):
        start = low[pending]
        step = (high[pending] - low[pending]) / cells
        log_values[pending] = pending_values = log_density(
            pending, start[:, None] + step[:, None] * (np.arange(cells) + 0.5)
        )
        is_significant = (
            pending_values
            >= pending_values.max(axis=1, keepdims=True) - _LOG_DENSITY_CUTOFF
        )
        left_edge = np.maximum(is_significant.argmax(axis=1) - 0.5, 0)
        right_edge = np.minimum(
            cells - is_significant[:, ::-1].argmax(axis=1) + 0.5, cells
        )
        needs_refinement = (right_edge - left_edge < 0.7 * cells) & (step > 1e-9)
        pending = pending[needs_refinement]
        low[pending], high[pending] = (start + left_edge * step)[needs_refinement], (
            start + right_edge * step
        )[needs_refinement]
    log_peaks = log_values.max(axis=1)
    masses = np.exp(log_values - log_peaks[:, None])
    totals = masses.sum(axis=1)
    return masses / totals[:, None], log_peaks + np.log(totals * (high - low))


class _OrderBatch:
    """Summary statistics per order: the count, mean and variance of detected log values, and `limits` with counts."""

    def __init__(self, batch: pa.RecordBatch, cells: int = _GRID_CELLS):
        self.cells = cells
        self.n, self.mean, self.variance = (
            batch[name].to_numpy() for name in ("n_detected", "mean", "variance")
        )
        self.n_limits = batch["limits"].value_lengths().to_numpy()
        self.first_limit = np.cumsum(self.n_limits) - self.n_limits
        self.limits, self.n_below = (
            field.to_numpy() for field in batch["limits"].flatten().flatten()
        )

    def log_likelihood(
        self, orders: np.ndarray, sigma: np.ndarray, mu: np.ndarray
    ) -> np.ndarray:
        """Evaluate the log-likelihood for each order index and its `sigma` over a row of `mu` values."""
        n, mean, variance = (
            values[orders, None] for values in (self.n, self.mean, self.variance)
        )
        sigma = sigma[:, None]
        total = -n * (np.log(sigma) + (variance + (mu - mean) ** 2) / (2 * sigma**2))
        rows = np.flatnonzero(self.n_limits[orders])
        offset = 0
        while len(rows):
            limit_idx = self.first_limit[orders[rows], None] + offset
            total[rows] += self.n_below[limit_idx] * _log_normal_cdf(
                (self.limits[limit_idx] - mu[rows]) / sigma[rows]
            )
            offset += 1
            rows = rows[self.n_limits[orders[rows]] > offset]
        return total

    def mean_range(
        self, orders: np.ndarray, sigma: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return integration bounds for `mu` around the detected mean.

        For orders with non-detects, the lower bound extends to the prior's minimum.
        """
        prior_min, prior_max = np.log(MEAN_RANGE)
        center = self.mean[orders].clip(prior_min, prior_max)
        half_width = sigma * np.sqrt(
            2 * _LOG_DENSITY_CUTOFF / np.maximum(self.n[orders], 1e-9)
        )
        low = np.where(
            self.n_limits[orders] > 0,
            prior_min,
            np.maximum(center - half_width, prior_min),
        )
        return low, np.minimum(center + half_width, prior_max)

    def given_sigma(
        self, orders: np.ndarray, sigma: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the 95th percentile's CDF at each category boundary and the log-likelihood marginalized over `mu`."""
        low, high = self.mean_range(orders, sigma)
        cell_probs, log_mass = _integrate_on_adaptive_grid(
            lambda rows, mu: self.log_likelihood(orders[rows], sigma[rows], mu),
            low,
            high,
            self.cells,
        )
        mu_boundaries = (
            np.log(CATEGORY_BOUNDARIES)[:, None] - PERCENTILE_Z_SCORE * sigma
        )
        return (
            _interpolate_cdf(
                cell_probs, ((mu_boundaries - low) / (high - low) * self.cells).T
            ),
            log_mass,
        )

    def posterior(self) -> np.ndarray:
        """Return the posterior probabilities, with one row per category and one column per order."""
        conditional_cdf = np.empty((len(self.n), self.cells, len(CATEGORY_BOUNDARIES)))

        def log_density(orders: np.ndarray, log_sigma: np.ndarray) -> np.ndarray:
            cdf, log_mass = self.given_sigma(
                np.repeat(orders, self.cells), np.exp(log_sigma).ravel()
            )
            conditional_cdf[orders] = cdf.reshape(len(orders), self.cells, -1)
            return log_mass.reshape(log_sigma.shape) + log_sigma

        low, high = (
            np.full(len(self.n), math.log(math.log(bound))) for bound in DEVIATION_RANGE
        )
        cell_probs, _ = _integrate_on_adaptive_grid(log_density, low, high, self.cells)
        cell_probs *= np.concatenate(
            [
                _ENDPOINT_WEIGHTS,
                np.ones(self.cells - 2 * len(_ENDPOINT_WEIGHTS)),
                _ENDPOINT_WEIGHTS[::-1],
            ]
        )
        cell_probs /= cell_probs.sum(axis=1, keepdims=True)
        marginal_cdf = np.maximum.accumulate(
            np.einsum("oc,ocb->bo", cell_probs, conditional_cdf).clip(0, 1)
        )
        return np.diff(marginal_cdf, axis=0, prepend=0, append=1)


def _integrate_posteriors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        needs_fine_grid = batch["n_not_detected"].to_numpy() > _NON_DETECT_THRESHOLD
        needs_fine_grid |= (batch["n_detected"].to_numpy() > 1) & (
            batch["variance"].to_numpy() < _SMALL_VARIANCE_THRESHOLD
        )
        for cells, subset in (
            (_GRID_CELLS, batch.filter(~needs_fine_grid)),
            (_FINE_GRID_CELLS, batch.filter(needs_fine_grid)),
        ):
            # A chunk takes one pass per limit of its longest order, so sort by limit count to group similar orders.
            sorted_orders = subset.take(
                np.argsort(subset["limits"].value_lengths().to_numpy())
            )
            chunks = (
                sorted_orders.slice(start, _ORDERS_PER_BATCH)
                for start in range(0, len(subset), _ORDERS_PER_BATCH)
            )
            if posteriors := [
                _OrderBatch(chunk, cells).posterior() for chunk in chunks
            ]:
                yield pa.record_batch(
                    [
                        *sorted_orders.select(_ORDERS_SCHEMA.names).columns,
                        *np.hstack(posteriors),
                    ],
                    PROBABILITIES_SCHEMA.names,
                )


def estimate_compliance(results: DataFrame) -> DataFrame:
    """Estimate, per order and element, the probability that the 95th percentile falls in each of the `CATEGORIES`.

    Probabilities are accurate to within 0.01. `results` must have `order_id`, `analyte`, `not_detected` and
    a positive `element_tlv_ratio`, which for a non-detect is the ratio of its limit. An order may have any
    number of results, and all of them may be non-detects.
    """
    order_key = ["order_id", "analyte"]
    log_ratios = with_columns(
        results,
        y="ln(least(element_tlv_ratio, 1e300))",
        step=f"if(not_detected, floor(y / {_LIMIT_STEP}), NULL)",
    )
    bins = aggregate_by(
        log_ratios,
        [*order_key, "step"],
        n="count(*)",
        y="avg(y)",
        variance="var_pop(y)",
    )
    detected_filter = "FILTER (WHERE step IS NULL)"
    censored_filter = "FILTER (WHERE step IS NOT NULL)"
    order_stats = aggregate_by(
        bins,
        order_key,
        n_results="sum(n)",
        n_not_detected=f"nvl(sum(n) {censored_filter}, 0)",
        n_detected=f"nvl(sum(n) {detected_filter}, 0)",
        mean=f"nvl(max(y) {detected_filter}, 0)",
        variance=f"nvl(max(variance) {detected_filter}, 0)",
        limits=f"sort_array(collect_list(struct(y, n)) {censored_filter})",
    )
    return repartition_without_coalescing(order_stats, order_key).mapInArrow(
        _integrate_posteriors, PROBABILITIES_SCHEMA
    )
