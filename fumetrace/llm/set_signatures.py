"""Prune candidate set pairs with bitmap signatures, comparing blocks before any pair is materialized as a row.

A signature stores the parity of a set's element count in each hash bucket. The Hamming distance between
two signatures is a lower bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo,
2020). The bound holds at any width, and is tight as long as there are a few bits per element.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fumetrace.llm.batches import (
    to_list_array,
    counts_to_offsets,
    mix64,
    portions,
    ranges,
    roll,
)

# A token represents several elements that always co-occur. Its low bits store the element count (its weight).
MAX_WEIGHT = 1023
_MAX_VALUES_PER_CHUNK = 1 << 18


def sign(tokens: pa.Array, widths: pa.Array) -> pa.Array:
    """Compute a signature for each token list. `widths` gives each size in 64-bit words, which must be a power of two."""
    n_words = widths.to_numpy().astype(np.int64)
    parent_indices = pc.list_parent_indices(tokens).to_numpy()
    values = tokens.flatten().to_numpy()
    weights = values & MAX_WEIGHT
    word_offsets = counts_to_offsets(n_words)
    parities = np.zeros(word_offsets[-1], np.int64)
    for chunk in portions(weights, _MAX_VALUES_PER_CHUNK):
        token_indices = np.repeat(chunk, weights[chunk])
        element_indices = ranges(np.zeros_like(chunk), weights[chunk])
        hashes = mix64(
            roll(values[token_indices].view(np.uint64), element_indices.view(np.uint64))
        ).view(np.int64)
        word_indices = word_offsets[parent_indices[token_indices]] + (
            hashes >> 6 & n_words[parent_indices[token_indices]] - 1
        )
        np.bitwise_xor.at(parities, word_indices, 1 << (hashes & 63))
    return to_list_array(parities, n_words)


class _SetBlocks:
    """The sets in a column of blocks, flattened into one array per field."""

    def __init__(self, blocks: pa.Array, width: int):
        sets = blocks.flatten()
        self.counts = pc.list_value_length(blocks).to_numpy()
        self.ids = sets.field("id")
        self.family, self.size, self.remaining, self.n_shared = (
            sets.field(name).to_numpy()
            for name in ("family", "size", "remaining", "n_shared")
        )
        self.parities = (
            sets.field("parities")
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(-1, width)
        )


def _compare_block_pairs(
    block_pairs: pa.RecordBatch, width: int, min_percent: int
) -> Iterator[pa.RecordBatch]:
    left = _SetBlocks(block_pairs["sets"], width)
    right = _SetBlocks(block_pairs["other_sets"], width)
    block_idx = np.repeat(np.arange(len(block_pairs)), left.counts)
    size_limit = 2 << block_pairs["size_class"].to_numpy().astype(np.int64)[block_idx]
    # When a block is paired with itself, compare each set only with the sets after it.
    is_same = block_pairs["is_same"].to_numpy(zero_copy_only=False)[block_idx]
    n_skipped = is_same * ranges(np.ones(len(block_pairs), np.int64), left.counts)
    right_starts = counts_to_offsets(right.counts)[block_idx] + n_skipped
    n_comparisons = right.counts[block_idx] - n_skipped
    for chunk in portions(n_comparisons * width, _MAX_VALUES_PER_CHUNK):
        left_idx = np.repeat(chunk, n_comparisons[chunk])
        right_idx = ranges(right_starts[chunk], n_comparisons[chunk])
        min_overlap = -(
            -min_percent
            * (left.size[left_idx] + right.size[right_idx])
            // (100 + min_percent)
        )
        is_eligible = (
            (left.family[left_idx] != right.family[right_idx])
            & (
                np.minimum(left.size[left_idx], right.size[right_idx])
                < size_limit[left_idx]
            )
            & (
                np.minimum(left.remaining[left_idx], right.remaining[right_idx])
                >= min_overlap
            )
        )
        left_idx = left_idx[is_eligible]
        right_idx = right_idx[is_eligible]
        min_overlap = min_overlap[is_eligible]
        hamming_distance = np.bitwise_count(
            left.parities[left_idx] ^ right.parities[right_idx]
        ).sum(axis=1, dtype=np.int64)
        is_candidate = (
            left.n_shared[left_idx] + right.n_shared[right_idx] - hamming_distance
            >= 2 * min_overlap
        )
        if is_candidate.any():
            yield pa.record_batch(
                {
                    "id": left.ids.take(left_idx[is_candidate]),
                    "other_id": right.ids.take(right_idx[is_candidate]),
                }
            )


def close_pairs(
    batches: Iterator[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield the `id` and `other_id` of pairs across two blocks that could reach a Jaccard similarity of `min_percent`.

    Each input row has the blocks `sets` and `other_sets`, whether they are the same block (`is_same`), their
    signature `width`, and a `size_class`. A pair is pruned if both sets share a `family`, if the smaller set
    is in a higher size class, or if a set's `remaining` count or the signatures rule out the required overlap.
    """
    for batch in batches:
        for width in pc.unique(batch["width"]).to_pylist():
            yield from _compare_block_pairs(
                batch.filter(pc.equal(batch["width"], width)), width, min_percent
            )
