"""Tests that winnowing flags exactly the same words as a brute-force n-gram search."""

from __future__ import annotations

import random

import pytest

from fumetrace.distributed.joins import spread_join
from fumetrace.llm import decontamination
from fumetrace.llm.decontamination import drop_contaminated, find_contamination
from fumetrace.llm.queries import benchmark_overlap
from fumetrace.llm.statements import BENCHMARK_OVERLAP
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    plain_words,
    random_words,
    run_sql,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, collect_sorted_tuples

PASSAGE = " ".join(random_words("passage", 13))


def make_benchmark_df(spark, items):
    return table(spark, items, "item_id long, text string")


@pytest.mark.parametrize("filter_bits", [6, 26])
def test_finds_all_matching_ngrams_for_any_filter_size(spark, filter_bits):
    rng = random.Random(0)
    items = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(n, n)) for n in range(1, 40)),
        "ba " * 20,
        " ".join(random_words("few", 300, 2)),
    ]
    items += [items[-3], items[-4] + " and more"]
    texts = [
        *EDGE_CASE_TEXTS,
        "ba " * 12,
        "ba " * 13,
        " ".join(random_words("long", 100_000, 2)),
    ]
    for seed in range(150):
        words = plain_words(rng.choice(items))
        excerpt = words[rng.randint(0, 2) :][: rng.randint(11, 16)]
        texts.append(
            ", ".join(
                [
                    *random_words(-seed, seed % 7),
                    *excerpt,
                    *random_words(-seed, seed % 3),
                ]
            ).replace("ba", "BA")
        )

    item_ids_by_ngram: dict[tuple, set[int]] = {}
    for item_id, words in enumerate(map(plain_words, items)):
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    documents = make_documents_df(spark, texts).coalesce(2)
    benchmark = make_benchmark_df(spark, enumerate(items))
    findings_by_id = collect_by_key(
        find_contamination(documents, benchmark, filter_bits=filter_bits), "id"
    )
    for doc_id, words in enumerate(map(plain_words, texts)):
        hit_words, hit_items = set(), set()
        for ngram_size in range(1, 14):
            for start in range(len(words) - ngram_size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + ngram_size])
                ):
                    hit_words.update(range(start, start + ngram_size))
                    hit_items |= item_ids
        row = findings_by_id[doc_id]
        assert (row.n_words, row.hit_words, row["items"]) == (
            len(words),
            sorted(hit_words),
            sorted(hit_items),
        )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    at_threshold, below_threshold = (PASSAGE + " filler" * n for n in (247, 248))
    rows = [
        (1, at_threshold),
        (1, at_threshold),
        (2, below_threshold),
        (3, None),
        (None, PASSAGE),
        (None, "clean"),
        (1, "clean"),
    ]
    documents = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "id", "text_key", "contaminated"
    )
    findings_df = find_contamination(
        documents, make_benchmark_df(spark, [(None, PASSAGE), (7, None)])
    )
    assert findings_df.count() == 6
    clean_df = drop_contaminated(documents, findings_df)
    assert clean_df.columns == documents.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [
        (None, "clean"),
        (1, "clean"),
        (2, below_threshold),
        (3, None),
    ]


def test_hit_positions_are_exact_at_any_offset_and_for_overlapping_matches(spark):
    texts = [f"{'x ' * offset}{PASSAGE} x" for offset in range(130)] + [
        "x " + "ba " * 20_000
    ]
    benchmark = make_benchmark_df(
        spark, [(1, PASSAGE), (2, "ba " * 40), (3, "ba " * 13)]
    )
    findings_by_id = collect_by_key(
        find_contamination(make_documents_df(spark, texts), benchmark), "id"
    )
    assert [findings_by_id[offset].hit_words for offset in range(130)] == [
        list(range(n, n + 13)) for n in range(130)
    ]
    assert (findings_by_id[130].hit_words, findings_by_id[130]["items"]) == (
        list(range(1, 20_001)),
        [2, 3],
    )


def test_shared_prompt_does_not_cause_join_explosion(spark, monkeypatch):
    join_row_counts = []

    def join_and_count(*args):
        joined_df = spread_join(*args)
        join_row_counts[-1] += joined_df.count()
        return joined_df

    monkeypatch.setattr(decontamination, "spread_join", join_and_count)
    prompt = random_words("prompt", 12)
    for n in (500, 1000):
        join_row_counts.append(0)
        items = [" ".join([*prompt, f"item{i}", *random_words(i, 5)]) for i in range(n)]
        texts = [
            " ".join([*random_words(-i, 20), *prompt, "text", *random_words(i, 20)])
            for i in range(n)
        ]
        findings_df = find_contamination(
            make_documents_df(spark, [*texts, items[7]]),
            make_benchmark_df(spark, enumerate(items)),
        )
        assert collect_sorted_tuples(
            findings_df.filter("size(hit_words) > 0"), "id", "items"
        ) == [(n, [7])]
    assert join_row_counts[1] <= 2.1 * join_row_counts[0] <= 2.1 * 10 * 500


def test_shared_passage_reports_all_matching_items(spark):
    items = [
        (item_id, f"{PASSAGE} {PASSAGE} tail{item_id % 50}") for item_id in range(300)
    ]
    texts = [PASSAGE, f"{PASSAGE.partition(' ')[2]} tail3"]
    findings_df = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, items + items[:5])
    )
    assert collect_sorted_tuples(findings_df, "id", "items") == [
        (0, list(range(300))),
        (1, list(range(3, 300, 50))),
    ]


def test_empty_inputs_produce_no_matches(spark):
    (row,) = find_contamination(
        make_documents_df(spark, [PASSAGE]), make_benchmark_df(spark, [])
    ).collect()
    assert (row.n_words, row.hit_words, row.contaminated) == (13, [], False)
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, PASSAGE)])
        ).collect()
        == []
    )


@pytest.mark.archive
def test_corpus_overlap_matches_reference_sql(spark, corpus):
    expected = run_sql(corpus, BENCHMARK_OVERLAP)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_overlap(spark, corpus), expected)
