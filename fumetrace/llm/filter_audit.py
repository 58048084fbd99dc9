"""Audit how many documents each filter removes, for every possible filter order.

A single aggregation counts the documents in each part by their combination of passed and failed
filters. The counts form a tensor with one axis of length two per filter, and every audit metric is a
tensor contraction that selects the passing, failing or all documents along each axis. The corpus is
therefore scanned once, regardless of the number of orders.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fumetrace.distributed.joins import spread_join
from fumetrace.distributed.scratch import materialize
from fumetrace.functions.formulas import quote_identifier, aggregate_by
from fumetrace.llm.columns import let_expr, sanitize_text

# The audit emits one row per step of each permutation: 35,280 rows per part with seven filters.
MAX_FILTERS = 7
_PASSING, _FAILING, _ALL = (1, 0), (0, 1), (1, 1)


def flag_documents(
    documents: DataFrame,
    conditions: Mapping[str, str],
    copy_flag: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the text column and add one boolean column per filter, true where the document fails that filter.

    `conditions` are SQL expressions over the full `text` and its `words`, split on ASCII whitespace.
    `copy_flag` names an additional exact-duplicate filter, which fails if any row with a smaller id has
    identical text. Null text is treated as empty. No rows are dropped, and rows tied for the smallest
    id are not flagged as duplicates. A null id is neither smaller nor larger than any other id.
    Existing columns with the same names as the flags are replaced.
    """
    flag_exprs = ", ".join(
        f"coalesce({condition}, false) AS {quote_identifier(name)}"
        for name, condition in conditions.items()
    )
    text_expr = sanitize_text(text_column)
    words_expr = r"regexp_extract_all(text, r'[^\x20\x09-\x0D]+', 0)"
    other_columns = [
        quote_identifier(name) for name in documents.drop(text_column).columns
    ]
    packed = documents.selectExpr(
        f"struct({', '.join(other_columns)}) AS row",
        f"{quote_identifier(id_column)} AS id",
        text_expr,
    )
    evaluated = materialize(
        packed.toDF("row", "id", "text").selectExpr(
            "row",
            "id",
            "unhex(sha2(text, 256)) AS digest",
            f"{let_expr(f'struct({flag_exprs})', words=words_expr)} AS failed",
        )
    )
    # Including the id in the join key avoids skew by spreading duplicates of the same text across tasks.
    originals = aggregate_by(evaluated, ["digest"], id="min(id)", is_original="true")
    flags = F.col("failed").withField(
        quote_identifier(copy_flag), F.expr("id IS NOT NULL AND is_original IS NULL")
    )
    flagged = spread_join(evaluated, originals, ["id", "digest"]).select(
        "row", flags.alias("flags")
    )
    passthrough_columns = documents.drop(text_column, *conditions, copy_flag).columns
    return flagged.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns), "flags.*"
    )


def _contract_tensors(tensors: np.ndarray, selections: np.ndarray) -> np.ndarray:
    """Sum the selected cells for each tensor and selection. A selection has one length-2 mask per axis."""
    n_axes = tensors.ndim - 1
    tensor_axis, selection_axis = n_axes, n_axes + 1
    mask_operands = [
        operand
        for axis in range(n_axes)
        for operand in (selections[:, axis], [selection_axis, axis])
    ]
    return np.einsum(
        tensors,
        [tensor_axis, *range(n_axes)],
        *mask_operands,
        [tensor_axis, selection_axis],
    )


def audit_filters(
    flagged: DataFrame,
    filters: Sequence[str],
    part_column: str,
    losses: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return document counts per `part`, `filter_order` and `step`, including zero counts.

    `filters` names boolean columns that are true on failure. `filter_order` lists the names from left
    to right, separated by `>` unless all are single characters. Each row reports these counts for the
    step's `filter` within the part:

    - `kept`: documents that pass this filter and all earlier ones.
    - `removed`: documents that fail this filter after passing all earlier ones.
    - `redundant`: documents that fail this filter but were already removed.
    - `unique_fails`: documents that fail only this filter.
    - One column per entry in `losses`: removed documents for which its SQL expression is true.
    - `shapley`: `removed` summed over all orders, i.e. the Shapley value times the number of orders.

    Duplicate rows are counted. A null flag passes, a null expression is false, and a null part becomes
    the empty string. Other columns are ignored, and empty input returns no rows. Each task receives
    one row per flag combination, regardless of the size of the part.
    """
    losses, n_filters = dict(losses or {}), len(filters)
    if not 0 < len(set(filters)) == n_filters <= MAX_FILTERS:
        raise ValueError(f"an audit takes from 1 to {MAX_FILTERS} different filters")
    filter_names = np.array(filters, object)
    separator = "" if all(len(name) == 1 for name in filters) else ">"
    metric_names = ["kept", "removed", "redundant", "unique_fails", *losses, "shapley"]

    def audit_part(part_counts: pa.Table) -> pa.Table:
        counts = np.zeros((1 + len(losses), 2**n_filters), np.int64)
        counts[:, part_counts["cell"].to_numpy()] = np.array(
            part_counts["counts"].to_pylist()
        ).T
        tensors = counts.reshape(-1, *[2] * n_filters)

        orders = np.repeat(list(permutations(range(n_filters))), n_filters, axis=0)
        steps = np.arange(len(orders)) % n_filters
        current_filter = orders[np.arange(len(orders)), steps]
        # Per step and axis: 0 for an earlier filter, 1 for the current filter, and 2 for a later one.
        relative_position = np.sign(np.argsort(orders) - steps[:, None]) + 1

        def count_documents(earlier: tuple, current: tuple, later: tuple) -> np.ndarray:
            return _contract_tensors(
                tensors, np.array([earlier, current, later])[relative_position]
            )

        removed, *loss_counts = count_documents(_PASSING, _FAILING, _ALL)
        shapley = np.array(
            [removed[current_filter == axis].sum() for axis in range(n_filters)]
        )
        metric_values = [
            count_documents(_PASSING, _PASSING, _ALL)[0],
            removed,
            count_documents(_ALL, _FAILING, _ALL)[0] - removed,
            count_documents(_PASSING, _FAILING, _PASSING)[0],
            *loss_counts,
            shapley[current_filter],
        ]
        dimensions = {
            "part": pa.repeat(part_counts["part"][0], len(orders)),
            "filter_order": [separator.join(order) for order in filter_names[orders]],
            "step": pa.array(steps + 1, pa.int32()),
            "filter": filter_names[current_filter],
        }
        return pa.table(dimensions | dict(zip(metric_names, metric_values)))

    bitmask_expr = " + ".join(
        f"if({quote_identifier(name)}, {2 ** (n_filters - 1 - axis)}, 0)"
        for axis, name in enumerate(filters)
    )
    count_exprs = [f"count_if({condition})" for condition in ("true", *losses.values())]
    group_keys = F.expr(
        f"coalesce(string({quote_identifier(part_column)}), '')"
    ), F.expr(bitmask_expr)
    cell_counts = (
        flagged.groupBy(*group_keys)
        .agg(F.expr(f"array({', '.join(count_exprs)})"))
        .toDF("part", "cell", "counts")
    )
    metric_fields = ", ".join(f"{quote_identifier(name)} long" for name in metric_names)
    schema = (
        f"part string, filter_order string, step int, filter string, {metric_fields}"
    )
    return cell_counts.groupBy("part").applyInArrow(audit_part, schema)
