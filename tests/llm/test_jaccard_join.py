"""Tests that the partitioned Jaccard join finds the same edges and connected components as an all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from fumetrace.llm import columns, jaccard_candidates
from fumetrace.llm.jaccard_join import JaccardJoin
from fumetrace.llm.queries import near_duplicate_components
from fumetrace.llm.statements import NEAR_DUPLICATE_COMPONENTS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    random_words,
    run_sql,
    spaced_words,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, collect_sorted_tuples


def ngram_set(text: str | None, n: int) -> set[tuple]:
    words = spaced_words(ascii_lower(text))
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    }


def family(
    seed: int, n_variants: int, n_words: int, max_edits: int, drifting: bool = False
) -> list[str]:
    """Generate near-duplicates of one text by replacing, deleting or inserting a few words.

    If `drifting` is set, each variant is derived from the previous one instead of the original.
    """
    rng = random.Random(seed)
    base_words = random_words(seed, n_words)
    variants = []
    for _ in range(n_variants):
        words = list(base_words)
        for _ in range(rng.randint(1, max_edits)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = random_words(
                rng.random(), rng.randint(0, 2), 30
            )
        variants.append(" ".join(words))
        base_words = words if drifting else base_words
    return variants


def from_paragraphs(numbers) -> str:
    return " ".join(
        word for number in numbers for word in random_words(("paragraph", number), 100)
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each verification call."""
    pair_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(join, pairs, segments):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs, segments)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    return pair_counts


@pytest.mark.parametrize(
    ("n", "percent", "as_if_large"), [(5, 75, False), (2, 40, False), (5, 75, True)]
)
def test_edges_and_components_match_brute_force(
    spark, monkeypatch, n, percent, as_if_large
):
    if as_if_large:
        monkeypatch.setattr(jaccard_candidates, "_BLOCK_SETS", 4)
        monkeypatch.setattr(jaccard_candidates, "_MANY_MEETINGS", 0)
        monkeypatch.setattr(columns, "MAX_BROADCAST_KEYS", 0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one  TWO\n",
        "one two three",
        "a b c d e f g",
        "a b c d e f g h",
    ]
    texts += family(1, 60, 80, 3) + family(2, 40, 60, 2, drifting=True)
    texts += family(3, 30, 30, 2) + family(4, 2, 30_000, 50)
    texts += [
        " ".join(random_words("shared", 30) + random_words(seed, seed))
        for seed in range(25)
    ]
    texts += [" ".join(random_words(seed, 40, 2)) for seed in range(25)]
    texts += [
        from_paragraphs(random.Random(seed).sample(range(14), 9 + seed % 4))
        for seed in range(40)
    ]
    random.Random(0).shuffle(texts)
    ngram_sets = [ngram_set(text, n) for text in texts]
    overlaps = {
        (left, right): len(ngram_sets[left] & ngram_sets[right])
        for left, right in combinations(range(len(texts)), 2)
        if (n_shared := len(ngram_sets[left] & ngram_sets[right]))
        and 100 * n_shared
        >= percent * (len(ngram_sets[left]) + len(ngram_sets[right]) - n_shared)
    }
    roots = list(range(len(texts)))
    for pair in overlaps:
        min_root, max_root = sorted(roots[doc_id] for doc_id in pair)
        roots = [min_root if root == max_root else root for root in roots]

    join = JaccardJoin(make_documents_df(spark, texts), n, percent)
    assert collect_sorted_tuples(join.components, "id", "size", "component_id") == list(
        zip(range(len(texts)), map(len, ngram_sets), roots)
    )
    representative_ids = {ngram_sets.index(ngrams) for ngrams in ngram_sets}
    expected = sorted(
        (*pair, overlap)
        for pair, overlap in overlaps.items()
        if representative_ids.issuperset(pair)
    )
    assert collect_sorted_tuples(join.links(), "id", "other_id", "overlap") == expected


@pytest.mark.parametrize(("most_edits", "least_connected"), [(1, 3000), (6, 2800)])
def test_large_cluster_is_connected_without_enumerating_all_pairs(
    spark, compared, most_edits, least_connected
):
    texts = [" ".join(random_words(5, 150))] * 1500 + family(5, 1500, 150, most_edits)
    assert (
        JaccardJoin(make_documents_df(spark, texts))
        .components.filter("component_id = 0")
        .count()
        >= least_connected
    )
    assert sum(compared) <= 3 * 1500


def test_shared_paragraphs_do_not_trigger_all_pairs_verification(spark, compared):
    paragraph_samples = [
        random.Random(seed).sample(range(50), 25) for seed in range(599)
    ]
    texts = [
        *map(from_paragraphs, paragraph_samples),
        from_paragraphs(paragraph_samples[5][::-1]),
    ]
    components = JaccardJoin(make_documents_df(spark, texts)).components
    assert collect_sorted_tuples(
        components.filter("id != component_id"), "id", "component_id"
    ) == [(599, 5)]
    n_likely_pairs, n_remaining_pairs = compared
    assert n_likely_pairs <= 3 * 600 and n_remaining_pairs <= 600


def test_posting_count_is_bounded_when_sets_share_many_rare_ngrams(
    spark, monkeypatch, compared
):
    posting_counts = []
    original_meetings = jaccard_candidates._meetings

    def count_postings_and_pair(blocks):
        posting_counts.append(blocks.selectExpr("sum(size(sets))").first()[0])
        return original_meetings(blocks)

    monkeypatch.setattr(jaccard_candidates, "_meetings", count_postings_and_pair)
    small_vocab_texts = [" ".join(random_words(seed, 4000, 7)) for seed in range(150)]
    assert JaccardJoin(make_documents_df(spark, small_vocab_texts)).links().isEmpty()
    assert posting_counts[0] <= 150 * 400 and sum(compared) <= 150


def test_duplicate_id_keeps_text_with_max_hash(spark):
    documents = table(
        spark,
        [("a", "one text"), ("a", "another"), ("a", "a third")],
        "doc_id string, text string",
    )
    (expected,) = documents.selectExpr("max_by(text, xxhash64(text))").first()
    assert collect_sorted_tuples(
        JaccardJoin(documents).deduplicated(), "doc_id", "text"
    ) == [("a", expected)]


def test_deduplication_keeps_one_row_per_component(spark):
    rows = [(1, "same text")] * 2 + [
        (2, "Same text"),
        (3, None),
        (4, None),
        (None, "same text"),
        (5, "other"),
    ]
    documents = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "id", "row", "text_key", "size"
    )
    deduplicated_df = JaccardJoin(documents).deduplicated()
    assert deduplicated_df.columns == documents.columns
    assert collect_by_key(deduplicated_df, "doc_id").keys() == {1, 3, 4, None, 5}


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(make_documents_df(spark, [])).deduplicated().collect() == []


@pytest.mark.archive
def test_corpus_components_match_reference_sql(spark, corpus):
    expected = run_sql(corpus, NEAR_DUPLICATE_COMPONENTS)
    assert expected["doc_id"] != expected["component_id"]
    assert_same_rows(near_duplicate_components(spark, corpus), expected)
