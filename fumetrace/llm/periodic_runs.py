"""Detect and collapse periodic runs (tandem repeats) of words in text.

Uses the branching tandem repeat test of Stoye and Gusfield (2002) on an enhanced suffix array
(Abouelhoda, Kurtz and Ohlebusch, 2004). Two suffixes in different children of an LCP interval have a
common prefix of exactly `depth` words. If they also start `depth` words apart, they form a square that
cannot be shifted right, and every run ends in such a square. Left-rotating it recovers the full run. Only
the smaller child's suffixes are tested, so a text of n words needs O(n log n) tests and no suffix tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fumetrace.llm.batches import (
    NON_SPACE,
    TextBatch,
    to_list_array,
    counts_to_offsets,
    map_text_batches,
    portions,
    ranges,
)

_RUNS_SCHEMA = "n_words long, runs array<struct<start long, length long, period long>>, n_dropped long, collapsed string"
_TESTS_AT_ONCE = 1 << 20


class SuffixArray:
    """Suffix array built by prefix doubling. The first and last symbols must be unique sentinels.

    `order` is the suffix array and `place` is its inverse, the rank array. `names[k]` is equal at two
    positions if and only if the same 2 ** k symbols start at both.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.order = np.arange(n)
        self.place = np.zeros(n, np.int64)
        self.names = []
        tied, keys = np.arange(n), symbols
        while len(tied):
            sort_order = np.argsort(keys)
            suffixes = self.order[tied[sort_order]]
            keys = keys[sort_order]
            is_group_start = np.append(True, keys[1:] != keys[:-1])
            self.order[tied] = suffixes
            self.place[suffixes] = np.maximum.accumulate(tied * is_group_start)
            self.names.append(self.place.astype(np.int32))
            tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
            suffixes = self.order[tied]
            keys = (
                self.place[suffixes] * n
                + self.place[suffixes + (1 << len(self.names) - 1)]
            )

    def shared(
        self, left: np.ndarray, right: np.ndarray, backward: bool = False
    ) -> np.ndarray:
        """Return the common prefix length at each pair of positions, or the common suffix length before it if `backward`."""
        lengths = np.zeros(len(left), np.int64)
        for level in reversed(range(len(self.names) - 1)):
            shifts = -lengths - (1 << level) if backward else lengths
            left_ranks, right_ranks = (
                self.names[level].take(side + shifts, mode="clip")
                for side in (left, right)
            )
            lengths += ((left_ranks == right_ranks) & (left + shifts > 0)) << level
        return lengths

    def lcp(self) -> np.ndarray:
        """Return the longest common prefix length of each suffix in `order` and its predecessor, plus a trailing zero."""
        first_symbols = self.names[0][self.order]
        ranks = np.flatnonzero(first_symbols[1:] == first_symbols[:-1]) + 1
        lengths = np.zeros(len(self.order) + 1, np.int32)
        lengths[ranks] = self.shared(self.order[ranks - 1], self.order[ranks])
        return lengths


def _find_lcp_intervals(lcp: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return `low`, `split`, `high` and the interval's `depth` for each split between children of an LCP interval.

    One child spans `low` to `split`, and its later siblings span `split` to `high`. Treating those
    siblings as a single child keeps the intervals binary.
    """
    splits = np.flatnonzero(lcp)
    depths = lcp[splits]
    sparse_table = [lcp]
    while sparse_table[-1].any():
        step = 1 << len(sparse_table) - 1
        sparse_table.append(
            np.minimum(sparse_table[-1], np.roll(sparse_table[-1], -step))
        )
    lows, highs = splits.copy(), splits + 1
    for level in reversed(range(len(sparse_table) - 1)):
        lows -= (
            sparse_table[level].take(lows - (1 << level), mode="clip") > depths
        ) << level
        highs += (sparse_table[level][highs] >= depths) << level
    return lows - 1, splits, highs, depths


def _iter_branching_squares(
    suffix_array: SuffixArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the starts and periods of all squares whose next symbol breaks the period, in bounded chunks."""
    lows, splits, highs, depths = _find_lcp_intervals(suffix_array.lcp())
    left_is_smaller = splits - lows <= highs - splits
    smaller, larger = np.where(
        left_is_smaller,
        [[lows, splits], [splits, highs]],
        [[splits, highs], [lows, splits]],
    )
    counts = smaller[1] - smaller[0]
    for chunk in portions(counts, _TESTS_AT_ONCE):
        interval = np.repeat(chunk, counts[chunk])
        starts = suffix_array.order[ranges(smaller[0][chunk], counts[chunk])]
        depth = depths[interval]
        low = larger[0][interval]
        high = larger[1][interval]
        for candidates in (starts - depth, starts + depth):
            ranks = suffix_array.place.take(candidates, mode="clip")
            is_square = (low <= ranks) & (ranks < high)
            yield np.minimum(starts, candidates)[is_square], depth[is_square]


def find_maximal_runs(
    symbols: np.ndarray, min_length: int, min_repeats: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, lengths and smallest periods of runs in non-negative `symbols`, sorted by start, then period."""
    suffix_array = SuffixArray(np.concatenate(([-1], symbols, [-2])))
    run_chunks = []
    for square_starts, periods in _iter_branching_squares(suffix_array):
        rotations = suffix_array.shared(
            square_starts, square_starts + periods, backward=True
        )
        runs = np.column_stack(
            [square_starts - rotations - 1, periods, rotations + 2 * periods]
        )
        run_chunks.append(
            runs[runs[:, 2] >= np.maximum(min_length, min_repeats * runs[:, 1])]
        )
    runs = np.unique(np.concatenate(run_chunks), axis=0)
    # Multiples of a period produce the same span. Deduplicate by keeping the first, which has the smallest period.
    starts, periods, lengths = runs[
        np.sort(np.unique(runs[:, ::2], axis=0, return_index=True)[1])
    ].T
    return starts, lengths, periods


def _collapse_runs(texts: pa.Array, min_length: int, min_repeats: int) -> dict:
    batch = TextBatch(texts)
    spans = batch.words(NON_SPACE)
    words = batch.strings(spans, NON_SPACE)
    rows = spans.rows()
    # Give each text a disjoint symbol range, so one suffix array covers the batch and no run crosses a text boundary.
    symbols = rows * len(words) + words.dictionary_encode().indices.to_numpy()
    starts, lengths, periods = find_maximal_runs(symbols, min_length, min_repeats)

    drop_starts, drop_ends = (
        np.bincount(starts + offset, minlength=len(words) + 1)
        for offset in (periods, lengths)
    )
    is_kept = counts_to_offsets(drop_starts - drop_ends)[1:-1] == 0
    n_kept = spans.totals(is_kept)
    runs = pa.record_batch(
        {
            "start": starts - spans.bounds[rows[starts]],
            "length": lengths,
            "period": periods,
        }
    )
    return {
        "n_words": spans.counts(),
        "runs": to_list_array(
            runs.to_struct_array(), np.bincount(rows[starts], minlength=len(texts))
        ),
        "n_dropped": spans.counts() - n_kept,
        "collapsed": pc.binary_join(to_list_array(words.filter(is_kept), n_kept), " "),
    }


def find_runs(
    documents: DataFrame,
    min_length: int = 6,
    min_repeats: int = 4,
    text_column: str = "text",
) -> DataFrame:
    """Find periodic runs in each text and add the `n_words`, `runs`, `n_dropped` and `collapsed` columns.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. Each run has a `start`,
    a `length` and its smallest `period`: words that far apart are equal, and the run cannot be extended
    in either direction. It must span at least `min_length` words and `min_repeats` periods. Runs may
    overlap or nest, and are sorted by start, then period. A word is dropped if it falls after the first
    period of any run containing it. `collapsed` joins the remaining words with single spaces.

    Null text is treated as empty. Rows are processed independently, without a shuffle, so duplicate rows
    get identical results and empty input gives empty output. There is no limit on text length or period.
    Existing columns with the output names are replaced, and all others pass through.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least twice")
    collapse_batch = partial(
        _collapse_runs, min_length=min_length, min_repeats=min_repeats
    )
    return map_text_batches(documents, text_column, collapse_batch, _RUNS_SCHEMA)
