"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm converges in
few iterations even on long chains, and the edge count never exceeds that of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fumetrace.distributed.joins import spread_join
from fumetrace.distributed.scratch import materialize
from fumetrace.functions.formulas import aggregate_by


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = aggregate_by(
        edges, ["node"], grandparent="min(parent)"
    ).withColumnRenamed("node", "parent")
    return spread_join(edges, grandparents, ["parent"]).selectExpr(
        "node",
        "coalesce(grandparent, parent) AS parent",
        "grandparent IS NOT NULL AS moved",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest parent and link its other parents to that parent."""
    return spread_join(
        edges, aggregate_by(edges, ["node"], smallest="min(parent)"), ["node"]
    ).selectExpr(
        "if(parent = smallest, node, parent) AS node",
        "smallest AS parent",
        "moved OR parent != smallest AS moved",
    )


def find_component_roots(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its connected component."""
    endpoints = f"{src_col}, {dst_col}"
    directed_edges = input_edges.selectExpr(
        f"greatest({endpoints}) AS node", f"least({endpoints}) AS parent"
    ).filter("node != parent")
    edges = materialize(directed_edges.distinct())
    while True:
        updated_edges = materialize(
            aggregate_by(
                _small_star(_large_star(edges)), ["node", "parent"], moved="max(moved)"
            )
        )
        edges = updated_edges.drop("moved")
        if updated_edges.filter("moved").isEmpty():
            return edges.withColumnRenamed("parent", "root")
