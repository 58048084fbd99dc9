"""Tests that secret patterns match a reference search and that randomness checks separate keys from identifiers.

All credentials in this file are fake test data.
"""

from __future__ import annotations

import math
import random
import re
from itertools import pairwise

import pytest

from fumetrace.llm.queries import secret_findings
from fumetrace.llm.randomness import ENCODINGS, assess_randomness
from fumetrace.llm.secret_scan import (
    PValueCutoffs,
    find_secrets,
    fit_cutoffs,
    redact_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs_or_cross_joins,
    make_documents_df,
    read_rows,
    sha256,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_sorted_tuples

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
IDENTIFIER_PARTS = "abstract request handler factory default service manager context builder config session string".split()


def find_reference_spans(
    text: str | None, whole_match: bool = False
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_reference_p_value(token: str, alphabet: str) -> float:
    n, k = len(token), len(alphabet)

    def compute_chi_square_p_value(bins: list[str]) -> float:
        expected = [n * len(chars) / k for chars in bins]
        statistic = sum(
            (sum(map(token.count, chars)) - mean) ** 2 / mean
            for chars, mean in zip(bins, expected)
        )
        variance = 2 / (9 * (len(bins) - 1))
        return (
            math.erfc(
                (math.cbrt(statistic / (len(bins) - 1)) - 1 + variance)
                / math.sqrt(2 * variance)
            )
            / 2
        )

    centered_values = [alphabet.index(symbol) - (k - 1) / 2 for symbol in token]
    n_runs = 1 + sum(a * b < 0 for a, b in pairwise(centered_values))
    serial_statistic = sum(a * b for a, b in pairwise(centered_values)) / (
        (k * k - 1) / 12
    )
    p_values = [
        compute_chi_square_p_value(list(alphabet)),
        compute_chi_square_p_value(re.findall("[A-Z]+|[a-z]+|[^A-Za-z]+", alphabet)),
    ]
    p_values += [
        math.erfc(abs(total) / math.sqrt(2 * (n - 1)))
        for total in (2 * n_runs - n - 1, serial_statistic)
    ]
    return min(4 * p / rank for rank, p in enumerate(sorted(p_values), 1))


def test_known_pattern_spans_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "é😀",
    ]
    fragments += ["AKIA", "A1B2C3D4", "0a1b2c3d4e5f"]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefg",
        "secret=" + "ab" * 12,
        "apikey:AKIA" + "7" * 24,
        "f" * 23,
    ]
    texts += ["".join(rng.choices(fragments, k=150)) for _ in range(100)] + [
        "é token=abcdef " * 20_000,
        "a1" * 100_000,
    ]
    scanned_df = find_secrets(make_documents_df(spark, texts), PValueCutoffs(0.01, {}))
    for doc_id, row in collect_by_key(scanned_df, "doc_id").items():
        spans = [
            (span.kind, span.start, span.end)
            for span in row.secrets
            if span.kind != "random"
        ]
        assert spans == find_reference_spans(texts[doc_id])


def test_randomness_p_values_match_reference(spark):
    rng = random.Random(1)
    tokens = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in ENCODINGS.values()
        for n in (20, 45, 900)
    ]
    tokens += [
        "0123456789abcdef" * 2,
        "0f1e2d3c4b5a6978" * 2,
        "getDefaultRequestHandler",
    ]
    rows_by_id = collect_by_key(
        make_documents_df(spark, tokens).selectExpr(
            "doc_id", f"inline(array({assess_randomness('text')}))"
        ),
        "doc_id",
    )
    for doc_id, token in enumerate(tokens):
        encoding = next(
            name for name, alphabet in ENCODINGS.items() if set(token) <= set(alphabet)
        )
        assert rows_by_id[doc_id][1:] == (
            encoding,
            pytest.approx(
                compute_reference_p_value(token, ENCODINGS[encoding]), abs=1e-5
            ),
        )
    assert all(rows_by_id[len(tokens) - offset].p_value < 0.001 for offset in (1, 2, 3))


def test_detects_random_keys_and_ignores_identifiers(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(rng.choice([*ENCODINGS.values()]), k=rng.randint(24, 64)))
        for _ in range(600)
    ]
    identifiers = [
        "".join(map(str.title, rng.sample(IDENTIFIER_PARTS, 4))) for _ in range(300)
    ]
    identifiers += [
        rng.choice("_-/").join(rng.sample(IDENTIFIER_PARTS, 4)) for _ in range(300)
    ] + ["Donaudampfschifffahrtsweg"]
    documents_df = make_documents_df(
        spark, [f"é use {token}, then" for token in keys + identifiers]
    )
    scanned_df = find_secrets(documents_df, fit_cutoffs(documents_df))
    spans_by_id = {
        row.doc_id: {(span.kind, span.start, span.end) for span in row.secrets}
        for row in scanned_df.collect()
    }
    assert sum(
        ("random", 6, 6 + len(key)) in spans_by_id[doc_id]
        for doc_id, key in enumerate(keys)
    ) >= 0.97 * len(keys)
    assert sum(
        bool(spans_by_id[len(keys) + i]) for i in range(len(identifiers))
    ) <= 0.02 * len(identifiers)
    assert_no_python_udfs_or_cross_joins(scanned_df)


def test_cutoffs_use_step_up_procedure_and_ignore_duplicates(spark):
    patterned_tokens = [f"{digit}a" * 16 for digit in range(3)]
    documents_df = make_documents_df(
        spark, [*patterned_tokens, *[sha256("seed")[:32]] * 50, sha256("seed"), None]
    )
    assert fit_cutoffs(documents_df, rate=0.02).by_stratum == pytest.approx(
        {"hex:10": 0.015, "hex:12": 0.02}
    )
    empty_df = make_documents_df(spark, [])
    assert find_secrets(empty_df, fit_cutoffs(empty_df)).collect() == []


def test_redaction_merges_overlapping_spans(spark):
    texts = [
        f'é token = "x.{sha256("a")}.y" 😀 AKIA{"Q7" * 8}',
        "passwd=hunter22",
        "passwd=hunter22",
        *EDGE_CASE_TEXTS,
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts),
        "secrets",
        "redacted",
        "content",
        "bytes",
        "span",
    )
    redacted_df = redact_secrets(
        find_secrets(documents_df, fit_cutoffs(documents_df)), "#"
    )
    expected = ['é token = "#" 😀 #', "passwd=#", "passwd=#", *EDGE_CASE_TEXTS]
    assert collect_sorted_tuples(redacted_df, "doc_id", "redacted") == list(
        enumerate(expected)
    )


def test_preserves_identifiers_and_optionally_redacts_random_tokens(spark):
    key = "q7Zp0LxV3nRk8TfB2wYd"
    texts = ["class _OneHotEncoderParams(PandasOnSparkUDFType): MAX_VALUE_BUFFER_WIDTH"]
    texts += [f"use {key} or passwd=hunter22"]
    scanned_df = find_secrets(make_documents_df(spark, texts), PValueCutoffs(0.001, {}))
    for redact_random, expected_token in ((True, "#"), (False, key)):
        redacted_df = redact_secrets(scanned_df, "#", redact_random)
        assert collect_sorted_tuples(redacted_df, "redacted") == [
            (texts[0],),
            (f"use {expected_token} or passwd=#",),
        ]


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = ["😀 Token = '" + "ab" * 12, "0" * 23 + "apikey=hunter22", "secret=short"]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = ["assign:2:35,hex:11:35", "hex:0:24,assign:23:38", ""]
    actual = collect_sorted_tuples(
        secret_findings(spark, str(tmp_path)), "doc_id", "base_sha256"
    )
    assert actual == list(enumerate(map(sha256, expected)))


@pytest.mark.archive
def test_corpus_findings_match_reference(spark, corpus):
    rows_by_id = collect_by_key(secret_findings(spark, corpus), "doc_id")
    for document in read_rows(corpus, "documents"):
        row, spans = rows_by_id[document["doc_id"]], find_reference_spans(
            document["text"], whole_match=True
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row[1:5] == (*counts, sha256(",".join(serialized_spans)))
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            serialized_spans
        ) == bool(row.spans)
