"""Test helpers for building small archives and comparing DataFrames.

Samples and readings are synthetic. The limits and conversion factors are examples only, not recommendations.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fumetrace import Archive, schemas
from fumetrace.rules import PVC_FILTER
from fumetrace.sources.archive import TABLE_SCHEMAS

START = datetime(2025, 3, 3, 8)

# Lower the AQE thresholds so that Spark splits skewed join partitions even for small tables.
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}

SETTINGS = [
    dict(zip(schemas.ELEMENT_SETTINGS.names, values))
    for values in [
        ("Fe", "Iron", 3.0, 8.0, 5.0, 350.0),
        ("Ca", "Calcium", 8.0, 100.0, 1.5, 900.0),
        ("Cr", "Chromium", 1.25, 2.5, 0.4, 40.0),
        ("Na", "Sodium", 5.0, 10.0, 0.0, None),
    ]
]
CONVERSIONS = [
    dict(zip(schemas.COMPOUND_CONVERSIONS.names, values))
    for values in [
        ("Iron Oxide", "Iron", 1.43, 6.0),
        ("Chromium", "Calcium", 1.3, 8.0),
        ("Chromium Trioxide", "Chromium", 1.92, 0.1),
    ]
]


def timestamp_at_minute(minute: float) -> datetime:
    return START + timedelta(minutes=minute)


def reading(
    sample_id,
    conc,
    dilution=None,
    prep=None,
    nominal=None,
    label="Fe 238.204",
    **others,
) -> dict:
    """Build an instrument export row. Numbers are converted to strings, and `None` stays null."""
    values = (sample_id, label, "238.204", conc, dilution, prep, nominal)
    return {
        name: None if value is None else str(value)
        for name, value in zip(schemas.EXPORT_HEADERS, values)
    } | others


def login(
    sample_number, order_id=1, is_blank=0, matrix=PVC_FILTER, volume=100.0, **others
) -> dict:
    """Build a sample register row."""
    row = {
        "order_id": order_id,
        "is_blank": is_blank,
        "matrix": matrix,
        "volume": volume,
        "test": "Iron",
    }
    return {"sample_number": sample_number, **row, **others}


def export(run_id: int, *readings: dict) -> list[dict]:
    """Build the export rows for one run, numbered from 1 and timestamped one minute apart."""
    return [
        {
            "run_id": run_id,
            "row_seq": row_seq,
            "measured_at": timestamp_at_minute(row_seq),
            "loaded_at": timestamp_at_minute(row_seq),
        }
        | row
        for row_seq, row in enumerate(readings, 1)
    ]


def register(run_id: int, *logins: dict) -> list[dict]:
    """Build the register rows for one run, numbered from 1."""
    return [
        {"run_id": run_id, "line_no": line_no} | row
        for line_no, row in enumerate(logins, 1)
    ]


def records_to_csv(records: Iterable[Sequence], line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue()


def lines_to_csv(
    headers: dict[str, str], rows: Iterable[dict], line_terminator: str = "\n"
) -> str:
    """Serialize rows to CSV text, using `headers` to map column names to CSV headers."""
    return records_to_csv(
        [headers.values(), *([row.get(name) for name in headers] for row in rows)],
        line_terminator,
    )


def make_inbox_file(
    file_id: int,
    run_id: int,
    kind: str | None,
    content: str | None,
    minute: int | None = None,
) -> dict:
    arrival_time = timestamp_at_minute(file_id if minute is None else minute)
    return dict(
        zip(
            schemas.INBOX_FILES.names,
            (file_id, run_id, kind, f"{kind}.csv", arrival_time, content),
        )
    )


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def _with_defaults(tables: dict[str, Sequence[dict]]) -> dict[str, pa.Table]:
    rows_by_table = {
        "element_settings": SETTINGS,
        "compound_conversions": CONVERSIONS,
    } | tables
    return {
        name: make_arrow_table(name, rows_by_table.get(name, []))
        for name in TABLE_SCHEMAS
    }


def write_archive(folder: Path, **tables: Sequence[dict]) -> str:
    """Write an archive as Parquet files. Omitted config tables use the defaults; other omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, table in _with_defaults(tables).items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_config(folder: Path, settings=SETTINGS, conversions=CONVERSIONS) -> str:
    folder.mkdir()
    (folder / "element_settings.csv").write_text(
        lines_to_csv(schemas.SETTINGS_HEADERS, settings), encoding="utf-8-sig"
    )
    (folder / "compound_conversions.csv").write_text(
        lines_to_csv(schemas.CONVERSION_HEADERS, conversions, "\r\n"), "utf-8"
    )
    return str(folder)


def read_delivered_records(path: Path) -> list[dict]:
    """Read delivered records from a CSV file or a directory of CSV files, without using Spark."""
    records = []
    for csv_path in [path] if path.is_file() else path.glob("*.csv"):
        with csv_path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def make_table_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Create a DataFrame from rows using the schema of the archive table `table_name`."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_archive(spark: SparkSession, **tables: Sequence[dict]) -> Archive:
    """Build an in-memory archive, using the default config tables unless overridden."""
    rows_by_table = {
        "element_settings": SETTINGS,
        "compound_conversions": CONVERSIONS,
    } | tables
    return Archive(spark).replacing(
        **{
            name: make_table_df(spark, name, rows)
            for name, rows in rows_by_table.items()
        }
    )


def collect_by_key(df: DataFrame, *key_columns: str) -> dict[object, Row]:
    """Collect rows into a dict keyed by `key_columns`, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_key = {
        (
            tuple(row[name] for name in key_columns)
            if len(key_columns) > 1
            else row[key_columns[0]]
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_doubles_last = sorted(
        actual.schema, key=lambda field: field.type == pa.float64()
    )
    sort_keys = [(field.name, "ascending") for field in fields_doubles_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_doubles_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if field.type == pa.float64():
            np.testing.assert_array_equal(
                actual_col.is_null(), expected_col.is_null(), field.name
            )
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-11, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], field.name


def area_under_roc(labels: pd.Series, probabilities: pd.Series) -> float:
    n_positives = labels.sum()
    return (
        (probabilities.rank()[labels].sum() - n_positives * (n_positives + 1) / 2)
        / n_positives
        / (~labels).sum()
    )


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]
