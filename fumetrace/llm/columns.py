"""SQL expression builders and column helpers shared by the corpus operators. All are evaluated in the JVM."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fumetrace.functions.formulas import quote_identifier

# Broadcast up to this many document keys (tens of MB) to avoid shuffling the document texts.
MAX_BROADCAST_KEYS = 500_000


def sanitize_text(name: str) -> str:
    """Build SQL that reads a column as text, mapping null to empty and invalid UTF-8 to replacement characters."""
    return f"make_valid_utf8(coalesce(string({quote_identifier(name)}), ''))"


def ascii_lower(value: str) -> str:
    """Build SQL that lowercases A-Z and leaves all other characters unchanged."""
    return f"translate({value}, '{ascii_uppercase}', '{ascii_lowercase}')"


def let_expr(body: str, /, **values: str) -> str:
    """Build SQL that evaluates each named value once and binds it in `body`. Values may reference earlier bindings.

    A separate column is not enough: Spark may inline its expression into a lambda, where it would be
    re-evaluated for every element.
    """
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_sums(array_expr: str, combine: str = "{} + {}") -> str:
    """Build SQL for the n + 1 prefix sums of an array of n numbers, starting with 0.

    Appending copies the array, so the sums are computed in small blocks and then offset by the preceding blocks' total.
    """

    def build_scan_expr(items: str) -> str:
        total = combine.format("element_at(_totals, -1)", "_item")
        return f"aggregate({items}, array(0L), (_totals, _item) -> array_append(_totals, {total}))"

    offset_block_expr = f"transform(slice(_block, 2, 256), _total -> {combine.format('_bases[_at]', '_total')})"
    return let_expr(
        f"array_prepend(flatten(transform(_blocks, (_block, _at) -> {offset_block_expr})), 0L)",
        _numbers=array_expr,
        _blocks=f"transform(sequence(0, size(_numbers), 256), _at -> {build_scan_expr('slice(_numbers, _at + 1, 256)')})",
        _bases=build_scan_expr("transform(_blocks, _block -> element_at(_block, -1))"),
    )


def expand_struct(df: DataFrame, struct_column: Column) -> DataFrame:
    """Append a struct's fields as columns, replacing any existing columns with the same names.

    The struct goes through a generator so that pushdown of a later filter on its fields cannot evaluate it twice.
    """
    temp_column = f"record_{uuid4().hex}"
    with_struct = df.select("*", F.explode(F.array(struct_column)).alias(temp_column))
    return (
        with_struct.drop(*with_struct.schema[temp_column].dataType.names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping], fields: str
) -> DataFrame:
    """Create a small DataFrame without starting a Python worker. `fields` is DDL, e.g. `name string, size int`."""
    parsed = F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def select_keyed_texts(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select `id`, `text` and `text_key`, a hash that distinguishes different texts with the same id."""
    return documents.selectExpr(
        f"{quote_identifier(id_column)} AS id",
        f"{quote_identifier(text_column)} AS text",
        f"xxhash64({quote_identifier(text_column)}) AS text_key",
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count the materialized `keys` and add a broadcast hint if there are at most `MAX_BROADCAST_KEYS`."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def filter_by_text_key(
    documents: DataFrame, keys: DataFrame, id_column: str, text_column: str, how: str
) -> DataFrame:
    """Semi- or anti-join documents to materialized `keys` on `id` and `text_key`. The id comparison is null-safe."""
    prefix = f"key_{uuid4().hex}"
    aliased_keys = broadcast_if_small(keys).selectExpr(
        f"id AS {prefix}_id", f"text_key AS {prefix}_text"
    )
    join_condition = f"{quote_identifier(id_column)} <=> {prefix}_id AND xxhash64({quote_identifier(text_column)}) = {prefix}_text"
    return documents.join(aliased_keys, F.expr(join_condition), how)
