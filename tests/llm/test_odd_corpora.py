"""Tests that every query returns one row per input row, with no unexpected nulls, even when the input values are null."""

from __future__ import annotations

import os

import pytest

from fumetrace.llm import queries
from tests.llm.support import table, with_conflicting_columns

REQUIRES_VOCABULARY = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)
NULLABLE_COLUMNS = {"first_word", "last_word", "rule"}
NULL_ROWS = {
    "documents": (
        "doc_id long, text string, lang string",
        [(-1, None, None), (2**63 - 1, None, "en")],
    ),
    "pages": ("page_id long, url string", [(-1, None), (2**63 - 1, None)]),
    "labels": ("doc_id long, quality int, toxic int", [(-1, None, None), (None, 1, 1)]),
    "benchmark": ("item_id long, text string", [(None, None)]),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("nulls")
    for table_name, (schema, rows) in NULL_ROWS.items():
        df = with_conflicting_columns(
            table(spark, rows, schema), "id", "score", "n_words", "host", "language"
        )
        df.write.parquet(f"{path}/{table_name}.parquet")
    return str(path)


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.license_findings,
        queries.url_verdicts,
        queries.secret_findings,
        pytest.param(queries.token_digests, marks=REQUIRES_VOCABULARY),
        queries.repetition_verdicts,
        queries.benchmark_overlap,
        queries.language_predictions,
        queries.near_duplicate_components,
        queries.toxicity_scores,
    ],
)
def test_null_inputs_preserve_rows_and_populate_required_columns(spark, folder, query):
    rows = query(spark, folder).collect()
    assert sorted(row[0] for row in rows) == [-1, 2**63 - 1]
    assert {
        name for row in rows for name, value in row.asDict().items() if value is None
    } <= NULLABLE_COLUMNS
