"""Tests for suffix-array periodic run detection against a brute-force search over all periods."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from fumetrace.llm import periodic_runs
from fumetrace.llm.periodic_runs import SuffixArray, find_runs, find_maximal_runs
from fumetrace.llm.queries import read_table, compute_periodic_run_digests
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    read_rows,
    sha256,
    spaced_words,
    table,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_by_key, collect_sorted_tuples


def find_runs_brute_force(
    words, min_length: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of each run by comparing the sequence with shifted copies."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long_enough = lengths >= max(min_length, min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def collapse_runs_brute_force(words: list[str], runs) -> list[str]:
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return [word for index, word in enumerate(words) if index not in dropped_indices]


def compute_digests_brute_force(words: list[str]) -> tuple:
    runs = find_runs_brute_force(words)
    start, length, period = min(
        runs, key=lambda run: -run[1], default=(None, None, None)
    )
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs)
    digests = sha256(serialized_runs), sha256(
        " ".join(collapse_runs_brute_force(words, runs))
    )
    return (
        len(runs),
        start,
        length,
        period,
        length and 1000 * length // period,
        *digests,
    )


def collect_maximal_runs(symbols, *limits: int) -> list[tuple]:
    return list(
        zip(
            *(
                column.tolist()
                for column in find_maximal_runs(np.array(symbols, int), *limits)
            )
        )
    )


def fibonacci_word(n: int) -> list[int]:
    previous, current = [0], [0, 1]
    while len(current) < n:
        previous, current = current, current + previous
    return current[:n]


def test_suffix_array_and_lcp_match_brute_force():
    symbols = [-1, *random.Random(0).choices(range(2), k=200), *[1] * 70, -2]
    suffix_array = SuffixArray(np.array(symbols))
    order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    lcp = [
        [a == b for a, b in zip(symbols[i:], symbols[j:])].index(False)
        for i, j in zip(order, order[1:])
    ]
    assert (suffix_array.order.tolist(), suffix_array.lcp().tolist()) == (
        order,
        [0, *lcp, 0],
    )


def test_runs_match_brute_force_for_all_short_binary_sequences():
    for symbols in (
        symbols for n in range(11) for symbols in product(range(2), repeat=n)
    ):
        assert collect_maximal_runs(symbols, 1, 2) == find_runs_brute_force(
            symbols, 1, 2
        )


@pytest.mark.parametrize("limits", [(1, 2), (6, 4), (20, 3)])
def test_finds_nested_and_overlapping_runs_with_small_batches(monkeypatch, limits):
    monkeypatch.setattr(periodic_runs, "_TESTS_AT_ONCE", 50)
    rng = random.Random(1)

    def generate_nested_runs(depth: int) -> list[int]:
        parts = (
            [
                generate_nested_runs(depth - 1) * rng.randint(1, 5)
                for _ in range(rng.randint(1, 3))
            ]
            if depth
            else []
        )
        return [symbol for part in parts for symbol in part] + rng.choices(
            range(3), k=rng.randint(not depth, 2)
        )

    thue_morse = [i.bit_count() % 2 for i in range(1024)]
    for symbols in [
        fibonacci_word(2000),
        thue_morse,
        [7] * 1025,
        *(generate_nested_runs(3) for _ in range(60)),
    ]:
        assert collect_maximal_runs(symbols, *limits) == find_runs_brute_force(
            symbols, *limits
        )


def test_collapses_runs_within_document_boundaries(spark):
    texts = [
        "a a a",
        "a a a",
        "a a a a a",
        "a\ta\na  a a a",
        "a A a A a A a",
        "x é 😀 é 😀 é 😀 é 😀 é y",
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        " ".join((["b"] * 6 + ["c"]) * 4),
        *(" ".join(random_words(seed, 400, 2)) for seed in range(40)),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "runs", "collapsed", "start"
    ).coalesce(1)
    runs_df = find_runs(documents_df)
    rows_by_id = collect_by_key(runs_df, "doc_id")
    for doc_id, words in enumerate(map(spaced_words, texts)):
        collapsed = collapse_runs_brute_force(
            words, runs := find_runs_brute_force(words)
        )
        assert rows_by_id[doc_id][2:] == (
            "extra",
            "extra",
            len(words),
            runs,
            len(words) - len(collapsed),
            " ".join(collapsed),
        )
    assert (rows_by_id[5].runs, rows_by_id[5].collapsed) == ([(1, 9, 2)], "x é 😀 y")
    assert "Exchange" not in get_executed_plan(runs_df)


def test_handles_long_documents_and_long_periods(spark):
    period_words = [f"w{i}" for i in range(60_000)]
    texts = [
        " ".join(["start", *period_words * 4, *period_words[:5], "end"]),
        "ha " * 300_000,
    ]
    actual = collect_sorted_tuples(
        find_runs(make_documents_df(spark, texts)), "doc_id", "runs", "n_dropped"
    )
    assert actual == [
        (0, [(1, 240_005, 60_000)], 180_005),
        (1, [(0, 300_000, 1)], 299_999),
    ]


def test_handles_ties_duplicate_rows_null_ids_and_empty_input(spark):
    tied_text = "x " + "a b " * 4 + "c " * 8
    digests_df = compute_periodic_run_digests(
        table(
            spark,
            [(1, tied_text), (1, tied_text), (None, None)],
            "doc_id long, text string",
        )
    )
    actual = collect_sorted_tuples(
        digests_df, "doc_id", "n_runs", "start", "length", "period", "exponent_milli"
    )
    assert actual == [(None, 0, None, None, None, None), *[(1, 2, 1, 8, 2, 4000)] * 2]
    assert compute_periodic_run_digests(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least twice"):
        find_runs(digests_df, min_repeats=1)


@pytest.mark.archive
def test_corpus_digests_match_brute_force(spark, corpus):
    rows_by_id = collect_by_key(
        compute_periodic_run_digests(read_table(spark, corpus, "documents")), "doc_id"
    )
    for document in read_rows(corpus, "documents"):
        assert rows_by_id[document["doc_id"]][1:8] == compute_digests_brute_force(
            spaced_words(document["text"])
        )
    assert any(row.n_runs for row in rows_by_id.values())
