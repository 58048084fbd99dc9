"""Tests that distributed training matches a local fit and that the model classifies held-out documents."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fumetrace.llm.quality_classifier import (
    N_STATISTICS,
    FourierFeatures,
    add_text_statistics,
    fit_isotonic_curve,
    score_quality,
    train_quality_model,
)
from fumetrace.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    read_rows,
    spaced_words,
    table,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_sorted_tuples


def train_and_score(spark, examples, texts) -> list[float]:
    model = train_quality_model(
        add_text_statistics(table(spark, examples, "text string, quality int"))
    )
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "statistics", "quality_score"
    )
    return [
        score
        for _, score in collect_sorted_tuples(
            score_quality(add_text_statistics(documents_df), model),
            "doc_id",
            "quality_score",
        )
    ]


def compute_reference_statistics(text: str | None) -> list[float]:
    terminated_text = (text or "") + "\n"
    words = spaced_words(text)
    class_predicates = [
        str.isupper,
        str.isalpha,
        str.isdigit,
        "\n".__eq__,
        str.isspace,
        ".,;:".__contains__,
        bool,
    ]
    class_counts = Counter(
        [predicate(char) for predicate in class_predicates].index(True)
        for char in terminated_text
    )
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated_indices = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    lines = terminated_text.split("\n")
    duplicate_line_chars = "".join(
        word
        for index, line in enumerate(lines)
        if line in lines[:index]
        for word in spaced_words(line)
    )
    n_words = max(len(words), 1)
    n_chars = max(len("".join(words)), 1)
    word_counts = [
        sum(len(word) <= 3 for word in words),
        sum(len(word) >= 12 for word in words),
        len(repeated_indices),
    ]
    fractions = [
        *(class_counts[i] / len(terminated_text) for i in range(7)),
        *np.divide(word_counts, n_words),
        len(duplicate_line_chars) / n_chars,
    ]
    return [*np.sqrt(fractions), np.log(n_words), np.log(n_chars / n_words)]


def test_text_statistics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Buy now, buy NOW!\nextraordinarily é 42\nBuy now, buy NOW!",
        " ".join(random_words(0, 200, 3)),
    ]
    for doc_id, statistics in collect_sorted_tuples(
        add_text_statistics(make_documents_df(spark, texts)), "doc_id", "statistics"
    ):
        assert statistics == pytest.approx(compute_reference_statistics(texts[doc_id]))


def test_calibration_uses_leave_one_out_scores_and_counts_duplicates(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, N_STATISTICS))[[*range(40), 0, 0, 0, 1]]
    labels = (points[:, 0] + 0.5 * points[:, 1] ** 3 > 0).astype(int)
    train_df = table(
        spark,
        zip(points.tolist(), labels.tolist()),
        "statistics array<double>, quality int",
    )
    model = train_quality_model(train_df, n_features=24, penalty=0.5)

    z = model.features.of(pa.array(points.tolist()))
    targets = labels - labels.mean()
    score_bins = {}
    for i, label in enumerate(labels):
        augmented_matrix = np.vstack(
            [np.delete(z, i, axis=0), np.sqrt(0.5) * np.eye(24)]
        )
        score = (
            z[i]
            @ np.linalg.lstsq(
                augmented_matrix, np.append(np.delete(targets, i), np.zeros(24))
            )[0]
        )
        score_bins.setdefault(np.floor(np.tanh(score) * 1000), []).append(
            (score, label, 1)
        )
    scores, probabilities = fit_isotonic_curve(
        [np.sum(rows, axis=0) for _, rows in sorted(score_bins.items())]
    )
    np.testing.assert_allclose(
        [model.ridge_scores, model.probabilities], [scores, probabilities], atol=1e-8
    )
    assert len(probabilities) > 2


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    z = FourierFeatures.draw(np.zeros(3), np.full(3, 2.0), 20_000, seed=0).of(
        pa.array(points.tolist())
    )
    np.testing.assert_allclose(
        z @ z.T, np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8), atol=0.03
    )


def test_isotonic_regression_pools_adjacent_violators():
    scores, probabilities = fit_isotonic_curve(
        [(0, 0, 2), (1, 1, 1), (6, 1, 3), (3, 1, 1), (4, 1, 1)]
    )
    assert (scores.tolist(), probabilities.tolist()) == ([0, 1.75, 3.5], [0, 0.5, 1])


def test_distributed_fit_matches_local_fit_and_is_calibrated(spark):
    rng = np.random.default_rng(0)
    points = np.zeros((8000, N_STATISTICS))
    points[:, :2] = rng.normal(size=(8000, 2))
    true_probabilities = np.exp(-(points**2).sum(axis=1) / 2)
    labels = (rng.random(8000) < true_probabilities).astype(int)
    train_df = table(
        spark,
        zip(points[:6000].tolist(), labels.tolist()),
        "statistics array<double>, quality int",
    )
    model = train_quality_model(train_df.repartition(5), bandwidth=2.0, penalty=0.5)

    z = model.features.of(pa.array(points[:6000].tolist()))
    augmented_matrix = np.vstack([z, np.sqrt(0.5) * np.eye(z.shape[1])])
    targets = np.append(labels[:6000] - labels[:6000].mean(), np.zeros(z.shape[1]))
    np.testing.assert_allclose(
        model.weights, np.linalg.lstsq(augmented_matrix, targets)[0], atol=1e-8
    )
    assert (
        np.abs(
            model.predict(pa.array(points[6000:].tolist())) - true_probabilities[6000:]
        ).mean()
        < 0.04
    )


def test_scores_all_documents_including_edge_cases(spark):
    good_texts, bad_texts = (
        [separator.join(random_words(seed, 30 + seed)) for seed in range(41)]
        for separator in (" ", "### ")
    )
    examples = [
        *((text, 1) for text in good_texts[1:]),
        *((text, 0) for text in bad_texts[1:]),
        (bad_texts[1], None),
        (good_texts[1], 7),
    ]
    scores = train_and_score(
        spark,
        examples,
        [
            good_texts[0],
            good_texts[0],
            bad_texts[0],
            "word " * 400_000,
            *EDGE_CASE_TEXTS,
        ],
    )
    assert scores[0] == scores[1] > 0.9 > 0.1 > scores[2]
    assert all(0 <= score <= 1 for score in scores)


def test_insufficient_labels_give_constant_scores(spark):
    assert train_and_score(spark, [], ["text", None]) == [0.5, 0.5]
    assert train_and_score(spark, [(None, 1)], ["text", None]) == [1, 1]
    assert train_and_score(spark, [], []) == []


@pytest.mark.archive
def test_predicts_held_out_labels(spark, corpus):
    rows_by_id = collect_by_key(quality_scores(spark, corpus), "doc_id")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    assert len(rows_by_id) == len(read_rows(corpus, "documents"))
    held_out_labels = [
        label
        for label in read_rows(corpus, "labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    assert sum(
        rows_by_id[label["doc_id"]].predicted == label["quality"]
        for label in held_out_labels
    ) > 0.96 * len(held_out_labels)
