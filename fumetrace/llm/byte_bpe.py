"""Vectorized byte-level byte pair encoding (BPE) and decoding.

Each task processes its texts in shards of several megabytes and concatenates a shard's distinct
words into one linked list of tokens. An inverted index maps each mergeable pair to its positions in
that list. Merges are applied in rank order, each at all of its positions at once, and only the two
neighbours of a merged pair are re-evaluated.
"""

from __future__ import annotations

import heapq
from base64 import b64decode
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fumetrace.functions.formulas import quote_identifier
from fumetrace.llm.batches import (
    to_list_array,
    counts_to_offsets,
    map_text_batches,
    ranges,
)
from fumetrace.llm.columns import expand_struct
from fumetrace.llm.word_split import SPLIT_PATTERN, split_words

SHARD_BYTES = 8 << 20
_SHARD_ROWS = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens indexed by id. A token's id is also the rank of the merge that produces it.

    `pairs` holds the sorted keys of all token pairs that concatenate to a token, and `merged` holds the resulting ids.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    split_pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Build a vocabulary from a token-to-rank mapping, which must cover all 256 single bytes."""
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        sentinel_id = max(tokens_by_id) + 1
        merges = [
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        pairs, merged = np.array(
            [*sorted(merges), (sentinel_id << 32 | sentinel_id, sentinel_id)]
        ).T
        tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(sentinel_id)], pa.binary()
        )
        byte_ids = np.array([ranks[bytes([value])] for value in range(256)], np.int32)
        return cls(
            tokens, byte_ids, pairs.copy(), merged.astype(np.int32), split_pattern
        )

    @classmethod
    def read(cls, path: str | Path, split_pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a local rank file with a Base64 token and its rank on each line. Executors do not need access to it."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.from_ranks(
            {b64decode(token): int(rank) for token, rank in lines}, split_pattern
        )

    @property
    def none(self) -> int:
        """Sentinel id meaning no token or no merge. It sorts after every valid rank."""
        return len(self.tokens)

    def merge_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Look up the merged token id for each pair, or `none` if the pair is not mergeable."""
        keys = np.asarray(left, np.int64) << 32 | right
        indices = self.pairs.searchsorted(keys)
        return np.where(self.pairs[indices] == keys, self.merged[indices], self.none)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text in a shard as a list of token ids."""
        words_by_text = split_words(texts, self.split_pattern)
        words = words_by_text.values.dictionary_encode()
        ids_by_word = _BpeMerger(self, words.dictionary).run().take(words.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words_by_text.offsets), ids_by_word.values
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id list to bytes. A null list decodes to empty bytes; a list with a null or unknown id, to null."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.none)),
            flat_ids,
            None,
        )
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        return pc.binary_join(to_list_array(self.tokens.take(valid_ids), counts), b"")


class _BpeMerger:
    """Applies BPE merges to words stored as one doubly linked list of tokens, with sentinels around each word."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        self.vocabulary = vocabulary
        # A word already in the vocabulary maps directly to its token, even if merges would not produce it.
        whole_word_ids = pc.index_in(words, vocabulary.tokens).fill_null(-1).to_numpy()
        needs_bpe = whole_word_ids < 0
        lengths = np.where(needs_bpe, pc.binary_length(words).to_numpy(), 1)
        self.borders = counts_to_offsets(lengths + 1)
        starts = self.borders[:-1] + 1
        byte_values = np.frombuffer(
            b"".join(words.filter(needs_bpe).to_pylist()), np.uint8
        )

        self.tokens = np.full(self.borders[-1] + 1, vocabulary.none, np.int32)
        self.tokens[starts[~needs_bpe]] = whole_word_ids[~needs_bpe]
        self.tokens[ranges(starts[needs_bpe], lengths[needs_bpe])] = (
            vocabulary.byte_ids[byte_values]
        )
        positions = np.arange(len(self.tokens), dtype=np.int32)
        self.previous = positions - 1
        self.next = positions + 1
        # Rank of the pending merge at each position. Index entries that disagree with it are stale.
        self.due = np.full(len(positions), vocabulary.none, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.queue: list[int] = []
        self._post(
            positions[:-1], vocabulary.merge_of(self.tokens[:-1], self.tokens[1:])
        )

    def _post(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Index and enqueue the pending merges for the pairs at `positions`."""
        self.due[positions] = ranks
        order = np.flatnonzero(ranks != self.vocabulary.none)
        order = order[ranks[order].argsort()]
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(ranks != np.concatenate(([-1], ranks))[:-1]).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.queue, rank)
            self.index[rank].append(positions[start:end])

    def _merge(self, rank: int, candidates: np.ndarray) -> None:
        """Apply one merge at the sorted candidate positions, equivalent to a left-to-right pass over each word."""
        positions = candidates
        overlaps = positions[1:] == self.next[positions[:-1]]
        if overlaps.any():
            indices = np.arange(len(positions))
            chain_starts = np.maximum.accumulate(
                np.where(np.append(False, overlaps), 0, indices)
            )
            positions = positions[(indices - chain_starts) % 2 == 0]

        removed = self.next[positions]
        before, after = self.previous[positions], self.next[removed]
        left_tokens = self.tokens[before]
        adjacent = np.flatnonzero(before[1:] == removed[:-1])
        before[adjacent + 1], left_tokens[adjacent + 1] = positions[adjacent], rank
        left_ranks, right_ranks = self.vocabulary.merge_of(
            left_tokens, rank
        ), self.vocabulary.merge_of(rank, self.tokens[after])

        # A merge can enable a lower-rank merge that must run first, so defer the rest of that word.
        preempting = positions[np.minimum(left_ranks, right_ranks) < rank]
        if len(preempting):
            word_starts = self.borders[self.borders.searchsorted(positions) - 1]
            is_ready = preempting.searchsorted(positions) == preempting.searchsorted(
                word_starts
            )
            self._post(candidates, self.due[candidates])
            positions, removed, before, after, left_ranks, right_ranks = (
                values[is_ready]
                for values in (
                    positions,
                    removed,
                    before,
                    after,
                    left_ranks,
                    right_ranks,
                )
            )

        self.tokens[positions] = rank
        self.tokens[removed] = self.due[removed] = self.vocabulary.none
        self.next[positions], self.previous[after] = after, positions
        self._post(positions, right_ranks)
        self._post(before, left_ranks)

    def run(self) -> pa.Array:
        """Apply all merges and return the token ids of each word."""
        while self.queue:
            rank = heapq.heappop(self.queue)
            positions = np.concatenate(self.index.pop(rank))
            positions = np.sort(positions[self.due[positions] == rank])
            if len(positions):
                self._merge(
                    rank,
                    positions[
                        np.concatenate(([True], positions[1:] != positions[:-1]))
                    ],
                )
        is_token = self.tokens != self.vocabulary.none
        return to_list_array(
            self.tokens[is_token],
            np.diff(np.cumsum(is_token, dtype=np.int32)[self.borders]),
        )


def encode_texts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    round_trip: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each full text into `token_ids`. With `round_trip`, also add the `decoded` bytes.

    Each match of the split pattern is encoded independently, and there are no special tokens. Null texts
    are treated as empty and have no tokens. Equal-rank merges are applied left to right. `shard_bytes` bounds
    task memory without affecting the ids, so duplicate rows get identical ids. A longer text gets its own shard.
    No shuffle is needed. Existing columns with the same names are replaced, and empty input gives empty output.
    """

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        ids = vocabulary.encode(texts)
        decoded = vocabulary.decode(ids) if round_trip else None
        # Python workers are reused and would otherwise retain a shard's working memory across later jobs.
        pa.default_memory_pool().release_unused()
        return {"token_ids": ids, "decoded": decoded}

    output_ddl = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    return map_text_batches(
        documents, text_column, encode, output_ddl, shard_bytes, _SHARD_ROWS
    )


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each list of ids to bytes, adding or replacing `decoded`. The bytes may end mid-character.

    A null list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(vocabulary.decode, batches)

    return expand_struct(
        df,
        F.struct(
            F.arrow_udf(decode, "binary")(F.col(quote_identifier(ids_column))).alias(
                "decoded"
            )
        ),
    )
