"""Iterative fitting of many groups at once, with per-group estimates stored in a DataFrame."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from fumetrace.distributed.scratch import materialize


class ConvergenceError(RuntimeError):
    """Raised when an iterative job fails to converge. Unconverged estimates are never returned."""


def iterate_until_converged(
    initial_df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    max_passes: int = 1000,
) -> DataFrame:
    """Apply `step` to the unconverged groups until it has marked all of them as `settled`.

    Each iteration is materialized in the checkpoint directory, so executor loss does not recompute
    earlier iterations, and the planner can use the actual size of the estimates to decide on a broadcast.
    """
    active_df, converged_dfs = initial_df, []
    for _ in range(max_passes):
        estimates = materialize(step(active_df))
        converged_dfs.append(estimates.filter("settled"))
        active_df = estimates.filter("NOT settled").drop("settled")
        if active_df.isEmpty():
            return reduce(DataFrame.unionByName, converged_dfs).drop("settled")
    raise ConvergenceError(f"some groups still move after {max_passes} passes")
