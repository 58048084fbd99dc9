"""Tests that each pipeline stage drops or cleans the rows it targets and leaves other rows unchanged."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

import corpus_pipeline
from fumetrace.distributed.scratch import materialize
from fumetrace.llm.queries import load_standard_vocabulary
from tests.llm.support import (
    NON_ENGLISH_TEXTS,
    random_words,
    sha256,
    table,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_sorted_tuples

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = " ".join(random_words("passage", 20))


@pytest.fixture
def folder(spark, tmp_path) -> str:
    table(spark, [(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_filters_or_transforms_expected_rows(spark, folder):
    clean_texts = [" ".join(random_words(seed, 200)) for seed in range(4)]
    texts = {
        1: clean_texts[0],
        2: None,
        3: "12345 ...",
        4: clean_texts[0].upper(),
        5: clean_texts[0] + " and more",
        6: f"{clean_texts[1]} {PASSAGE}",
        # Dummy password for testing.
        7: f"{clean_texts[2]} password: hunter22 é",
        8: f"{' '.join(random_words('long', 100_000))} {PASSAGE}",
        9: "",
        None: clean_texts[3],
        **dict(enumerate(NON_ENGLISH_TEXTS, 10)),
    }
    rows = [
        (doc_id, text, None if doc_id in (7, 10, 11, 12, 13) else "xx", None, -1)
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(
        table(spark, rows + rows[:1], DOCUMENTS_SCHEMA),
        "lang_score",
        "document",
        "id",
        "secrets",
    )
    columns, doc_ids_per_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.columns == columns
        doc_ids_per_stage.append(
            [doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")]
        )
    assert doc_ids_per_stage == [
        [None, 1, 1, 4, 5, 6, 7, 8],
        [None, 1, 6, 7, 8],
        [None, 1, 7, 8],
        [None, 1, 7, 8],
    ]

    docs_by_id = collect_by_key(docs, "doc_id")
    masked_text = texts[7].replace("hunter22", "[REDACTED]")
    assert docs_by_id[7][:5] == (7, masked_text, None, None, len(masked_text))
    assert docs_by_id[1] == (*rows[0], *["extra"] * 5)
    encoded = collect_by_key(
        corpus_pipeline.encode_tokens(spark, docs, folder), "doc_id"
    )
    assert load_standard_vocabulary().decode(
        pa.array([encoded[7].token_ids])
    ).to_pylist() == [masked_text.encode()]
    assert {doc_id: row.decoded_sha256 for doc_id, row in encoded.items()} == {
        doc_id: sha256(row.text) for doc_id, row in docs_by_id.items()
    }


def test_language_filter_keeps_texts_with_letters_when_corpus_is_unlabeled(
    spark, folder
):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(["text", None, "", "12 !", "漢"])
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, table(spark, rows, DOCUMENTS_SCHEMA), folder
    )
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(0,), (4,)]


def test_masks_and_encodes_duplicate_null_and_very_long_rows(spark, folder):
    # Dummy token for testing.
    rows = [
        *[(1, "token=abcdef")] * 2,
        (2, None),
        (3, "word " * 100_000 + "token=abcdef"),
    ]
    masked_df = corpus_pipeline.mask_secrets(
        spark, table(spark, rows, "doc_id long, text string"), folder
    )
    expected = [
        (doc_id, sha256((text or "").replace("abcdef", "[REDACTED]")))
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_tuples(
            corpus_pipeline.encode_tokens(spark, masked_df, folder),
            "doc_id",
            "decoded_sha256",
        )
        == expected
    )


def test_run_retains_only_last_materialized_table(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "fumetrace.distributed.scratch.shared_folder",
        lambda _: str(tmp_path / "shared"),
    )
    rows = [
        (doc_id, " ".join(random_words(doc_id % 3, 50)), "xx", None, None)
        for doc_id in range(5)
    ]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert collect_sorted_tuples(corpus_pipeline.run(spark, folder), "doc_id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert (
        len(list((tmp_path / "shared").iterdir())) == 1
        and (tmp_path / "documents.parquet").exists()
    )


def test_empty_corpus_returns_no_rows(spark, folder):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
