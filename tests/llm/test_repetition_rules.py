"""Tests that repetition counts match a reference implementation and that rule thresholds are applied correctly."""

from __future__ import annotations

from collections import Counter

import pytest

from fumetrace.llm.queries import repetition_verdicts
from fumetrace.llm.repetition_rules import evaluate_repetition
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    read_rows,
    spaced_words,
    with_conflicting_columns,
)
from tests.support import collect_by_key


def compute_reference_counts(text: str | None) -> dict[str, int]:
    words = spaced_words(text)
    lines = (text or "").split("\n")
    first_index_by_line = {
        line: index for index, line in reversed(list(enumerate(lines)))
    }
    duplicate_lines = [
        spaced_words(line)
        for index, line in enumerate(lines)
        if first_index_by_line[line] < index
    ]
    counts = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": sum(map(bool, duplicate_lines)),
        "dup_line_chars": sum(len(word) for line in duplicate_lines for word in line),
    }
    for n in range(5, 11):
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        first_index_by_ngram = {
            ngram: start for start, ngram in reversed(list(enumerate(ngrams)))
        }
        duplicate_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if first_index_by_ngram[ngram] < start
            for offset in range(n)
        }
        counts[f"dup_{n}gram_chars"] = sum(
            len(words[index]) for index in duplicate_indices
        )
        if n == 5:
            ngram_counts = Counter(ngrams)
            repeated_indices = {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(n)
            }
            counts["n_repeat_words"] = len(repeated_indices)
    return counts


def test_counts_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a a",
        "a b\n \n \na b\na b \na b",
        "é ü é ü é ü é ü é\n#*$%&|<> x\n#*$%&|<> x",
    ]
    texts += [
        " ".join(random_words(seed, 40 * seed, 2 + seed % 4)).replace(" ba ", "\n")
        for seed in range(30)
    ]
    texts += [texts[-1], " ".join(random_words("long", 120_000, 12)), "w" * 300_000]
    rows_by_id = collect_by_key(
        evaluate_repetition(make_documents_df(spark, texts).coalesce(1)), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        expected = compute_reference_counts(text)
        assert {name: rows_by_id[doc_id][name] for name in expected} == expected, doc_id


def test_thresholds_are_inclusive(spark):
    unique_words = [f"word{i:04}" for i in range(40)]
    texts = [
        " ".join(unique_words[:10]),
        " ".join(unique_words[:9]),
        " ".join([*"abcde", *unique_words, *"abcde"]),
        " ".join([*"abcde", *unique_words[1:], *"abcde"]),
        "\n".join([*unique_words[:8], unique_words[0], unique_words[1]]),
        "\n".join(
            [*unique_words[:8], unique_words[0], unique_words[1], unique_words[3]]
        ),
        " ".join(unique_words[:12]) + "###",
        " ".join(unique_words[:11]) + "###",
        None,
    ]
    rows_by_id = collect_by_key(
        evaluate_repetition(make_documents_df(spark, texts)), "doc_id"
    )
    failures = [rows_by_id[doc_id].failed_rules for doc_id in range(len(texts))]
    assert failures == [
        [],
        ["n_words"],
        [],
        ["n_repeat_words"],
        [],
        ["dup_line_chars"],
        [],
        ["n_symbols"],
        ["n_words"],
    ]
    assert all(row.kept == (not row.failed_rules) for row in rows_by_id.values())


def test_preserves_extra_columns_and_handles_empty_input(spark):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, ["a b"]), "N_WORDS", "kept", "failed"
    )
    (row,) = evaluate_repetition(documents_df).collect()
    assert (row.n_words, row.kept, row.failed, row["odd.name"]) == (
        2,
        False,
        "extra",
        "extra",
    )
    assert evaluate_repetition(make_documents_df(spark, [])).collect() == []


@pytest.mark.archive
def test_corpus_verdicts_match_reference(spark, corpus):
    rows_by_id = collect_by_key(repetition_verdicts(spark, corpus), "doc_id")
    for document in read_rows(corpus, "documents"):
        row, counts = rows_by_id[document["doc_id"]], compute_reference_counts(
            document["text"]
        )
        assert all(
            row[name] == counts[name] for name in row.asDict().keys() & counts.keys()
        )
        assert row.base_failed == (
            counts["n_words"] < 10 or 5 * counts["n_repeat_words"] > counts["n_words"]
        )
        assert not (row.kept and row.base_failed)
    labels = read_rows(corpus, "labels")
    low_quality_rows, high_quality_rows = (
        [rows_by_id[label["doc_id"]] for label in labels if label["quality"] == quality]
        for quality in (0, 1)
    )
    assert all(row.kept or row.base_failed for row in high_quality_rows)
    assert sum(row.kept for row in low_quality_rows) < 0.3 * len(low_quality_rows)
