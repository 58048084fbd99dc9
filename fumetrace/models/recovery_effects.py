"""Ridge regression that decomposes spike recovery bias into instrument and digestion effects.

Given the instrument effects, each digestion effect is a regularized mean. Substituting it into the
normal equations leaves a system in the instrument effects only, which conjugate gradient solves in
a few iterations. All vectors stay in DataFrames; each iteration returns two scalars to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fumetrace.distributed.iteration import ConvergenceError
from fumetrace.distributed.joins import spread_join
from fumetrace.distributed.scratch import materialize, materialize_with_metrics
from fumetrace.functions.formulas import with_columns, double_literal, aggregate_by
from fumetrace.rules import USUAL, Rules

_INSTRUMENT_KEY = ["instrument_id"]
_DIGESTION_KEY = ["matrix", "analyte"]


def _with_digestion_effect(group_stats: DataFrame, target_expr: str) -> DataFrame:
    """Add `digestion`, the ridge estimate of the digestion effect for the group totals in `target_expr`."""
    return spread_join(
        group_stats,
        aggregate_by(
            group_stats,
            _DIGESTION_KEY,
            digestion=f"sum({target_expr}) / (sum(n_spikes) + 1)",
        ),
        _DIGESTION_KEY,
    )


def _instrument_residuals(
    group_stats: DataFrame, target_expr: str, **extra_aggs: str
) -> DataFrame:
    """Return `unexplained` per instrument: the residual of `target_expr` after removing digestion effects."""
    fitted = _with_digestion_effect(group_stats, target_expr)
    return aggregate_by(
        fitted,
        _INSTRUMENT_KEY,
        unexplained=f"sum({target_expr} - n_spikes * digestion)",
        **extra_aggs,
    )


def _solve_instrument_effects(group_stats: DataFrame, max_passes: int) -> DataFrame:
    """Solve for each instrument's `effect` using conjugate gradient with one reduction per iteration.

    This variant is from Chronopoulos and Gear (1989). The spike count is used as the preconditioner.
    """
    state = _instrument_residuals(
        group_stats, "bias", weight="sum(n_spikes) + 1"
    ).withColumnRenamed("unexplained", "residual")
    state = materialize(with_columns(state, effect="0D", direction="0D", change="0D"))
    initial_sq_norm = prev_sq_norm = alpha = None
    for _ in range(max_passes):
        preconditioned = with_columns(state, trial="residual / weight")
        stats_with_trial = spread_join(
            group_stats,
            preconditioned.select(*_INSTRUMENT_KEY, "trial"),
            _INSTRUMENT_KEY,
        )
        with_residuals = preconditioned.join(
            _instrument_residuals(stats_with_trial, "n_spikes * trial"), _INSTRUMENT_KEY
        )
        materialized, metrics = materialize_with_metrics(
            with_columns(with_residuals, response="trial + unexplained").drop(
                "unexplained"
            ),
            size="nvl(sum(residual * trial), 0)",
            curvature="sum(response * trial)",
        )
        sq_norm = metrics["size"]
        initial_sq_norm = initial_sq_norm or metrics["size"]
        if sq_norm <= 1e-26 * initial_sq_norm:
            return materialized.select(*_INSTRUMENT_KEY, "effect")
        beta = sq_norm / prev_sq_norm if prev_sq_norm else 0.0
        alpha = sq_norm / (
            metrics["curvature"] - (beta * sq_norm / alpha if beta else 0.0)
        )
        prev_sq_norm = sq_norm
        with_direction = with_columns(
            materialized,
            direction=f"trial + {double_literal(beta)} * direction",
            change=f"response + {double_literal(beta)} * change",
        )
        state = with_columns(
            with_direction,
            effect=f"effect + {double_literal(alpha)} * direction",
            residual=f"residual - {double_literal(alpha)} * change",
        )
    raise ConvergenceError(f"the recovery effects still move after {max_passes} passes")


def fit_recovery_effects(
    spikes: DataFrame, rules: Rules = USUAL, max_passes: int = 1000
) -> DataFrame:
    """Fit recovery as the sum of a per-instrument effect and a digestion effect per matrix and analyte.

    Spikes are first aggregated to a count and a sum per instrument, matrix and analyte.
    """
    group_key = [*_INSTRUMENT_KEY, *_DIGESTION_KEY]
    plausible = spikes.filter(rules.plausible_band.holds("recovery"))
    group_stats = materialize(
        aggregate_by(
            plausible, group_key, n_spikes="count(*)", bias="sum(recovery - 1)"
        )
    )
    with_effects = spread_join(
        group_stats, _solve_instrument_effects(group_stats, max_passes), _INSTRUMENT_KEY
    )
    return _with_digestion_effect(with_effects, "bias - n_spikes * effect").selectExpr(
        *group_key,
        "n_spikes",
        "1 + effect AS instrument_factor",
        "1 + digestion AS digestion_factor",
        "1 + effect + digestion AS fitted_recovery",
    )
