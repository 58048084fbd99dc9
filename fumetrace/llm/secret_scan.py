"""Detect and redact secrets using known patterns and randomness tests. Rows are processed entirely in the JVM.

Every long token that is not a plain word, identifier or number goes through a suite of randomness tests.
Tokens that fail are dismissed as ordinary text, and the rest are reported. The p-value cutoff is set by
the Benjamini-Hochberg procedure, separately for each encoding and length bucket, since the tests gain
power with length. This bounds the fraction of real secrets among the dismissed tokens.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fumetrace.functions.formulas import (
    with_columns,
    double_literal,
    quote_identifier,
    aggregate_by,
    text,
)
from fumetrace.llm.columns import expand_struct, let_expr, prefix_sums, sanitize_text
from fumetrace.llm.randomness import assess_randomness


@dataclass(frozen=True)
class SecretPattern:
    """A regex for a known secret type.

    Capture group `group` holds the secret and must end where the match ends. Secrets shorter than
    `min_length` are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# A value assigned to a credential-like name, a cloud access key, and a long hexadecimal string.
KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

RANDOM_KIND = "random"
# A key may contain punctuation, or be one segment of a longer path or identifier.
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
_TOKEN_PART_PATTERN = "(?<![A-Za-z0-9])[A-Za-z0-9]{20,}"
_UPPERCASE_OR_NUMERIC_PATTERN = "^([A-Z+/_-]+|[0-9+/_-]+)$"
_IDENTIFIER_PART_PATTERN = "[A-Z]?[a-z]{2,}|[+/_-]"


@dataclass(frozen=True)
class PValueCutoffs:
    """The p-value at or below which a token is dismissed, per encoding and length bucket. Defaults to `rate`."""

    rate: float
    by_stratum: Mapping[str, float]


def _is_candidate(token: str) -> str:
    """Build a SQL predicate that excludes identifiers and all-uppercase or numeric tokens.

    A token is treated as an identifier if it has no digits and at least two thirds of it is words or
    separators. This also excludes about 1 in 200 random 20-character keys.
    """
    non_word_chars = f"regexp_replace({token}, {text(_IDENTIFIER_PART_PATTERN)}, '')"
    is_not_identifier = (
        f"(rlike({token}, '[0-9]') OR 3 * length({non_word_chars}) > length({token}))"
    )
    return f"{is_not_identifier} AND NOT rlike({token}, {text(_UPPERCASE_OR_NUMERIC_PATTERN)})"


def _extract_candidates(content: str) -> str:
    """Build a SQL expression for the distinct tokens in a text that should be tested for randomness."""
    parts = f"flatten(transform(wholes, whole -> regexp_extract_all(whole, {text(_TOKEN_PART_PATTERN)}, 0)))"
    return let_expr(
        f"filter(array_union(wholes, {parts}), token -> {_is_candidate('token')})",
        wholes=f"regexp_extract_all({content}, {text(_WHOLE_TOKEN_PATTERN)}, 0)",
    )


def _score_token(token: str) -> str:
    """Build a SQL struct of a token's `stratum` (encoding and length bucket) and `p_value`.

    There are two length buckets per doubling of the length. P-values are rounded up to a 400-step
    logarithmic grid so that they can be ranked from grouped counts.
    """
    stratum = f"result.encoding || ':' || floor(2 * log2(length({token})))"
    rounded_p_value = (
        "pow(2, ceil(4 * log2(greatest(result.p_value, pow(2, -100)))) / 4)"
    )
    return let_expr(
        f"struct({stratum} AS stratum, {rounded_p_value} AS p_value)",
        result=assess_randomness(token),
    )


def fit_cutoffs(
    documents: DataFrame, rate: float = 0.01, text_column: str = "text"
) -> PValueCutoffs:
    """Compute the p-value cutoffs that control the false discovery rate at `rate` across the corpus.

    Tokens are deduplicated first. Only one value per stratum is collected to the driver.
    """
    tokens = documents.selectExpr(
        f"explode({_extract_candidates(sanitize_text(text_column))}) AS candidate"
    ).distinct()
    counts = (
        tokens.selectExpr(f"inline(array({_score_token('candidate')}))")
        .groupBy("stratum", "p_value")
        .count()
    )
    ranked = with_columns(
        counts,
        n_up_to="sum(count) OVER (PARTITION BY stratum ORDER BY p_value)",
        level=f"{double_literal(rate)} / sum(count) OVER (PARTITION BY stratum)",
    )
    cutoffs = aggregate_by(
        ranked,
        ["stratum"],
        cutoff="max(level * if(p_value <= level * n_up_to, n_up_to, 1))",
    )
    return PValueCutoffs(rate, dict(cutoffs.collect()))


def _spans(secret_pattern: SecretPattern, rank: int, condition: str) -> str:
    """Build a SQL expression for the pattern's spans in `content` whose `secret` satisfies `condition`.

    Spark does not return match offsets, so they are computed as prefix sums of the match and gap lengths.
    """
    pattern = text(secret_pattern.pattern)
    span = f"""struct(
        ends[i + 1] - length(secret) AS start, {rank} AS rank, ends[i + 1] AS end, {text(secret_pattern.kind)} AS kind,
        byte_ends[i + 1] - octet_length(secret) AS byte_start, byte_ends[i + 1] AS byte_end,
        ends[i + 1] - length(matches[i]) AS match_start)"""
    spans = let_expr(
        f"array_compact(transform(secrets, (secret, i) -> if({condition}, {span}, NULL)))",
        secrets=(
            f"regexp_extract_all(content, {pattern}, {secret_pattern.group})"
            if secret_pattern.group
            else "matches"
        ),
        strides=f"zip_with(slice(split(content, {pattern}), 1, size(matches)), matches, (gap, match) -> gap || match)",
        ends=prefix_sums("transform(strides, stride -> length(stride))"),
        byte_ends=prefix_sums("transform(strides, stride -> octet_length(stride))"),
    )
    return let_expr(
        f"if(size(matches) = 0, array(), {spans})",
        matches=f"regexp_extract_all(content, {pattern}, 0)",
    )


def find_secrets(
    documents: DataFrame,
    cutoffs: PValueCutoffs,
    patterns: Sequence[SecretPattern] = KNOWN_PATTERNS,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace `secrets`, the spans detected in each full text. Spans store offsets, never secret values.

    A span has a `kind`, `start` and `end` in code points, and `byte_start` and `byte_end`; end offsets
    are exclusive. Spans of a known pattern are leftmost, non-overlapping matches and are never dismissed
    by the randomness tests. Spans of different kinds may overlap. They are sorted by start, then by `rank`,
    which follows the order of `patterns` with `random` last. Null text is treated as empty. Rows are scanned
    independently, without a shuffle, so duplicate rows get identical spans and empty input gives empty output.

    `match_start` is the offset of the full regex match: for an assignment, the name preceding the secret.
    """
    known_spans = [
        _spans(pattern, rank, f"length(secret) >= {pattern.min_length}")
        for rank, pattern in enumerate(patterns)
    ]
    cutoff_map = (
        f"from_json({text(json.dumps(cutoffs.by_stratum))}, 'map<string, double>')"
    )
    is_random = let_expr(
        f"test.p_value > nvl({cutoff_map}[test.stratum], {double_literal(cutoffs.rate)})",
        test=_score_token("secret"),
    )
    whole_token_spans, token_part_spans = (
        _spans(
            SecretPattern(RANDOM_KIND, pattern),
            len(patterns),
            f"{_is_candidate('secret')} AND {is_random}",
        )
        for pattern in (_WHOLE_TOKEN_PATTERN, _TOKEN_PART_PATTERN)
    )
    random_spans = f"if(size({_extract_candidates('content')}) = 0, array(), array_union({whole_token_spans}, {token_part_spans}))"
    spans = f"struct(sort_array(concat({', '.join([*known_spans, random_spans])})) AS secrets)"
    return expand_struct(
        documents, F.expr(let_expr(spans, content=sanitize_text(text_column)))
    )


def redact_secrets(
    scanned: DataFrame,
    marker: str = "[REDACTED]",
    redact_random: bool = True,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace `redacted` on `find_secrets` output, replacing each group of overlapping spans with one marker.

    If `redact_random` is false, only known patterns are redacted. This suits source code, where some
    identifiers look random. Text with nothing to redact, including null text, is left unchanged.
    """
    preceding_text = "string(substr(bytes, reach[i] + 1, span.byte_start - reach[i]))"
    segments = f"transform(spans, (span, i) -> if(span.byte_start < reach[i], '', {preceding_text} || {text(marker)}))"
    redacted_text = let_expr(
        f"array_join({segments}, '') || string(substr(bytes, element_at(reach, -1) + 1))",
        bytes=f"binary({sanitize_text(text_column)})",
        reach=prefix_sums("spans.byte_end", "greatest({}, {})"),
    )
    spans = (
        "secrets"
        if redact_random
        else f"filter(secrets, span -> span.kind != {text(RANDOM_KIND)})"
    )
    redacted = f"struct(if(size(spans) = 0, {quote_identifier(text_column)}, {redacted_text}) AS redacted)"
    return expand_struct(scanned, F.expr(let_expr(redacted, spans=spans)))
