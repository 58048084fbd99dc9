"""Test that every query with a reference SQL statement returns the same rows as that statement."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest

from fumetrace.cli import QUERIES
from fumetrace.plans import sql, worksheets
from fumetrace.sources.archive import TABLE_SCHEMAS
from tests.odd_archive import generate_edge_case_tables
from tests.support import assert_same_rows, write_archive

QUERIES_WITH_SQL = [name for name in QUERIES if sql.has_statement(name)]
CASES = [pytest.param("odd", name) for name in QUERIES_WITH_SQL] + [
    pytest.param("sf0.01", name, marks=pytest.mark.archive)
    for name in QUERIES_WITH_SQL
    if QUERIES[name].__module__ != worksheets.__name__
]


@pytest.fixture(scope="module")
def outcomes(spark, request, tmp_path_factory):
    """Map each selected case to its archive directory and future. Small queries mostly wait, so they run concurrently."""
    edge_case_dir = write_archive(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )

    def run_query(name: str, archive_dir: str) -> pa.Table:
        return QUERIES[name](spark, archive_dir).toArrow()

    executor = ThreadPoolExecutor(4)
    submitted_cases = {}
    for item in request.session.items:
        if item.module is request.module:
            archive, name = (
                item.callspec.params["archive"],
                item.callspec.params["name"],
            )
            archive_dir = (
                edge_case_dir
                if archive == "odd"
                else str(request.getfixturevalue("sample_archives") / archive)
            )
            submitted_cases[archive, name] = archive_dir, executor.submit(
                run_query, name, archive_dir
            )
    yield submitted_cases
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("archive", "name"), CASES)
def test_query_matches_reference_sql(outcomes, archive, name):
    archive_dir, future = outcomes.pop((archive, name))
    with duckdb.connect(config={"threads": 2}) as conn:
        for table in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{archive_dir}/{table}.parquet'"
            )
        expected = pa.table(conn.sql(sql.build_statement(name)))
    assert expected.num_rows > 0
    assert_same_rows(future.result(), expected)
