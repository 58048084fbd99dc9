"""Quality rules based on the fraction of a text covered by duplicate word n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fumetrace.llm.batches import (
    NON_SPACE,
    ByteSpans,
    TextBatch,
    map_text_batches,
    mix64,
    ngram_hashes,
    roll,
)
from fumetrace.llm.columns import expand_struct, let_expr

_SYMBOL_LOOKUP = bytes(value in b"#*$%&|<>" for value in range(256))


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a text must satisfy. The `max_*` values are percentages.

    The line and n-gram thresholds are from Rae et al., "Scaling Language Models" (2021). `max_symbols`,
    per 100 words, catches filler symbols repeated between distinct words, which word n-grams miss.
    """

    min_words: int = 10
    window: int = 5
    max_repeat_words: int = 20
    max_symbols: int = 25
    max_line_chars: int = 20
    max_ngram_chars: Mapping[int, int] = field(
        default_factory=lambda: {5: 15, 6: 14, 7: 13, 8: 12, 9: 11, 10: 10}
    )


def _find_duplicate_hashes(
    hashes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of hashes duplicated within their text, and a mask of those that occurred earlier."""
    keys = hashes + mix64(rows.astype(np.uint64))
    order = np.argsort(keys)
    adjacent_matches = np.flatnonzero(np.diff(keys[order]) == 0)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[adjacent_matches]] = is_duplicate[
        order[adjacent_matches + 1]
    ] = True
    indices = np.flatnonzero(is_duplicate)
    seen_before = np.ones(len(indices), bool)
    seen_before[np.unique(keys[indices], return_index=True)[1]] = False
    return indices, seen_before


def _covered_word_indices(starts: np.ndarray, n: int) -> np.ndarray:
    """Return the distinct indices of words covered by the n-grams at `starts`, which must be sorted."""
    next_starts = np.append(starts[1:], np.iinfo(np.int64).max)[: len(starts)]
    word_indices = starts[:, None] + np.arange(n)
    return word_indices[word_indices < next_starts[:, None]]


def _count_duplicate_lines(
    batch: TextBatch, words: ByteSpans, word_chars: np.ndarray
) -> dict[str, np.ndarray]:
    lines = batch.lines()
    words_by_line = ByteSpans(
        words.starts,
        words.ends,
        np.searchsorted(words.starts, np.append(0, lines.ends)),
    )
    line_chars = words_by_line.totals(word_chars)
    indices, seen_before = _find_duplicate_hashes(batch.hashes(lines), lines.rows())
    is_duplicate = np.zeros(len(line_chars), bool)
    is_duplicate[indices[seen_before]] = True
    return {
        "n_dup_lines": lines.totals(is_duplicate & (line_chars > 0)),
        "dup_line_chars": lines.totals(line_chars * is_duplicate),
    }


def repetition_counts(
    texts: pa.Array, window: int, lengths: Iterable[int]
) -> dict[str, np.ndarray]:
    """Compute the counts used by `evaluate_repetition` for one batch.

    A duplicate n-gram must start with a shorter duplicate, so each pass extends only the previous duplicates' rolling hashes.
    """
    batch = TextBatch(texts)
    words = batch.words(NON_SPACE)
    hashes = batch.hashes(words)
    word_chars = batch.lengths(words)
    rows = words.rows()
    remaining_words = words.bounds[rows + 1] - np.arange(len(rows))
    symbol_offsets = np.flatnonzero(
        np.frombuffer(batch.data.translate(_SYMBOL_LOOKUP), bool)
    )
    counts = {
        "n_words": words.counts(),
        "word_chars": words.totals(word_chars),
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, batch.offsets)),
        **_count_duplicate_lines(batch, words, word_chars),
    }

    ngram_sizes = {window, *lengths}
    starts = np.flatnonzero(remaining_words >= min(ngram_sizes))
    ngrams = ngram_hashes(hashes, min(ngram_sizes))[starts]
    for n in range(min(ngram_sizes), max(ngram_sizes) + 1):
        indices, seen_before = _find_duplicate_hashes(ngrams, rows[starts])
        starts, ngrams = starts[indices], ngrams[indices]
        if n == window:
            counts["n_repeat_words"] = np.bincount(
                rows[_covered_word_indices(starts, n)], minlength=len(texts)
            )
        covered = _covered_word_indices(starts[seen_before], n)
        counts[f"dup_{n}gram_chars"] = np.bincount(
            rows[covered], word_chars[covered], len(texts)
        ).astype(np.int64)
        can_extend = remaining_words[starts] > n
        starts = starts[can_extend]
        ngrams = roll(ngrams[can_extend], hashes[starts + n])
    return counts


def evaluate_repetition(
    documents: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    text_column: str = "text",
) -> DataFrame:
    """Measure repetition over each full text and check it against `rules`, without a shuffle. Adds these columns:

    - `n_words`, `word_chars` and `n_symbols`. Words are split on ASCII whitespace.
    - `n_dup_lines` and `dup_line_chars`: non-blank lines that duplicate an earlier line, and their word characters.
    - `n_repeat_words`: words in windows that occur more than once, including the first occurrence.
    - `dup_<n>gram_chars`: word characters in n-grams that occurred earlier in the text.
    - `failed_rules`, and `kept`, which is true if no rule failed.

    Rows are evaluated independently, so duplicate rows get identical results. Null text is treated as
    empty and fails the minimum word count. A text exactly at a threshold passes. Existing columns with
    the output names are replaced, and empty input gives empty output.
    """
    ratio_limits = {
        "n_symbols": ("n_words", rules.max_symbols),
        "n_repeat_words": ("n_words", rules.max_repeat_words),
        "dup_line_chars": ("word_chars", rules.max_line_chars),
        **{
            f"dup_{n}gram_chars": ("word_chars", limit)
            for n, limit in rules.max_ngram_chars.items()
        },
    }
    schema = ", ".join(
        f"{name} long"
        for name in ("n_words", "word_chars", "n_dup_lines", *ratio_limits)
    )
    compute_counts = partial(
        repetition_counts, window=rules.window, lengths=list(rules.max_ngram_chars)
    )
    checks = [f"if(n_words < {rules.min_words}, 'n_words', NULL)"]
    checks += [
        f"if(100 * {metric} > {limit} * {total}, '{metric}', NULL)"
        for metric, (total, limit) in ratio_limits.items()
    ]
    result_expr = let_expr(
        "struct(failed AS failed_rules, size(failed) = 0 AS kept)",
        failed=f"array_compact(array({', '.join(checks)}))",
    )
    return expand_struct(
        map_text_batches(documents, text_column, compute_counts, schema),
        F.expr(result_expr),
    )
