"""Learn a lexicon of toxic word stems from labelled texts in two passes.

The first pass finds stems that are overrepresented in toxic texts. Many of these are harmless words
that happen to co-occur with an insult, so the second pass counts a toxic text only towards the stems
that could explain its label: those whose weight is close to the highest in that text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fumetrace.functions.formulas import aggregate_by
from fumetrace.llm.batches import to_list_array, iter_batch_slices, map_text_batches
from fumetrace.llm.toxicity_features import (
    TIER_THRESHOLDS,
    Lexicon,
    expand_stems,
    normalize_and_tokenize,
)

_MIN_TOXIC_TEXTS = 2
# Cap on the occurrences of a stem that are counted from a single text.
_MAX_OCCURRENCES_PER_TEXT = 8
# A stem can explain a text's label if its weight is within this margin of the highest weight in the text.
_COMPETING_STEM_MARGIN = 1.5

# (cell indices, occurrence counts) for a batch of examples. Each index also adds one to its cell's text count.
CellCounts = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class StemCounts:
    """Document frequency (`texts`) and term frequency (`uses`) by fold, label and stem, and total `words` by fold and label."""

    stems: np.ndarray
    texts: np.ndarray
    uses: np.ndarray
    words: np.ndarray


def _distinct_stems(texts: pa.Array) -> dict[str, pa.Array]:
    _, words, longest_stems = normalize_and_tokenize(texts)
    word_indices, stems = expand_stems(longest_stems)
    unique_stems, stem_indices = np.unique(stems, return_inverse=True)
    rows, stem_indices = np.divmod(
        np.unique(words.rows()[word_indices] * len(unique_stems) + stem_indices),
        max(len(unique_stems), 1),
    )
    return {
        "stems": to_list_array(
            unique_stems[stem_indices].view(np.int64),
            np.bincount(rows, minlength=len(texts)),
        )
    }


def _count_occurrences(texts: pa.Array, stems: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the row, stem index and capped count of each matching (text, stem) pair, plus each text's word count."""
    _, words, longest_stems = normalize_and_tokenize(texts)
    word_indices, stem_indices = Lexicon(stems, np.zeros(0)).find(longest_stems)
    pair_keys, counts = np.unique(
        words.rows()[word_indices] * len(stems) + stem_indices, return_counts=True
    )
    return (
        *np.divmod(pair_keys, max(len(stems), 1)),
        np.minimum(counts, _MAX_OCCURRENCES_PER_TEXT),
        words.counts(),
    )


def _aggregate_counts(
    examples: DataFrame,
    shape: tuple[int, ...],
    count_fn: Callable[[pa.RecordBatch], CellCounts],
) -> np.ndarray:
    """Sum document and term frequencies per cell. Partitions pre-aggregate, and the collected data is bounded by the model size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs, term_freqs = np.zeros((2, np.prod(shape)), np.int64)
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                for cells, counts in count_fn(batch[batch_slice]):
                    np.add.at(doc_freqs, cells, 1)
                    np.add.at(term_freqs, cells, counts)
        cells = np.flatnonzero(term_freqs)
        yield pa.record_batch(
            {"cell": cells, "texts": doc_freqs[cells], "uses": term_freqs[cells]}
        )

    partial_counts = examples.mapInArrow(
        count_partition, "cell long, texts long, uses long"
    )
    cell_counts = aggregate_by(
        partial_counts, ["cell"], texts="sum(texts)", uses="sum(uses)"
    ).toArrow()
    totals = np.zeros((2, np.prod(shape)), np.int64)
    totals[:, cell_counts["cell"].to_numpy()] = (
        cell_counts["texts"].to_numpy(),
        cell_counts["uses"].to_numpy(),
    )
    return totals.reshape(2, *shape)


def count_stems(examples: DataFrame, n_folds: int, max_stems: int) -> StemCounts:
    """Select the `max_stems` stems found in the most toxic texts and count them over all (`text`, `label`, `fold`) rows."""
    toxic_stems = map_text_batches(
        examples.filter("label = 1").select("text"),
        "text",
        _distinct_stems,
        "stems array<long>",
    )
    frequent_stems = (
        toxic_stems.selectExpr("explode(stems) AS stem")
        .groupBy("stem")
        .count()
        .filter(f"count >= {_MIN_TOXIC_TEXTS}")
    )
    top_stems = (
        frequent_stems.orderBy(F.desc("count"), "stem").limit(max_stems).toArrow()
    )
    stems = np.sort(top_stems["stem"].to_numpy().view(np.uint64))
    broadcast_stems = examples.sparkSession.sparkContext.broadcast(stems)
    # An extra cell after the stems holds the total word count.
    width = len(stems) + 1

    def count_batch(batch: pa.RecordBatch) -> CellCounts:
        cell_offsets = (
            2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
        ).astype(np.int64) * width
        rows, stem_indices, n_occurrences, n_words = _count_occurrences(
            batch["text"], broadcast_stems.value
        )
        yield cell_offsets[rows] + stem_indices, n_occurrences
        yield cell_offsets + width - 1, n_words

    doc_freqs, term_freqs = _aggregate_counts(
        examples, (n_folds, 2, width), count_batch
    )
    return StemCounts(
        stems, doc_freqs[..., :-1], term_freqs[..., :-1], term_freqs[..., -1]
    )


def _compute_stem_weights(
    texts: np.ndarray, term_freqs: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Compute a lower confidence bound on the toxic-to-clean log frequency ratio, per lexicon and stem.

    `texts` holds the document frequencies. Stems below the lowest tier or in too few toxic texts get weight 0.
    """
    rates = (term_freqs + 1) / (word_counts[..., None] + 1)
    weights = np.log(rates[:, 1] / rates[:, 0]) - 1.5 * np.sqrt(
        (1 / (texts + 1)).sum(axis=1)
    )
    return np.where(
        (texts[:, 1] >= _MIN_TOXIC_TEXTS) & (weights >= min(TIER_THRESHOLDS.values())),
        weights,
        0,
    )


def learn_lexicons(examples: DataFrame, n_folds: int, max_stems: int) -> list[Lexicon]:
    """Learn an out-of-fold lexicon for each fold, followed by one over all folds, from (`text`, `label`, `fold`) rows."""
    counts = count_stems(examples, n_folds, max_stems)
    fold_mask = 1 - np.eye(n_folds + 1, n_folds, dtype=np.int64)
    doc_freqs, term_freqs, word_counts = (
        np.tensordot(fold_mask, cells, 1)
        for cells in (counts.texts, counts.uses, counts.words)
    )
    first_pass = examples.sparkSession.sparkContext.broadcast(
        (counts.stems, _compute_stem_weights(doc_freqs, term_freqs, word_counts))
    )

    def count_batch(batch: pa.RecordBatch) -> CellCounts:
        stems, all_weights = first_pass.value
        rows, stem_indices, n_occurrences, _ = _count_occurrences(batch["text"], stems)
        folds = batch["fold"].to_numpy()[rows]
        for held_out_fold, weights in enumerate(all_weights[:, stem_indices]):
            max_weights = np.zeros(len(batch))
            np.maximum.at(max_weights, rows, weights)
            explains_label = (
                (folds != held_out_fold)
                & (weights > 0)
                & (weights >= max_weights[rows] - _COMPETING_STEM_MARGIN)
            )
            yield held_out_fold * len(stems) + stem_indices[
                explains_label
            ], n_occurrences[explains_label]

    doc_freqs[:, 1], term_freqs[:, 1] = _aggregate_counts(
        examples.filter("label = 1"), (n_folds + 1, len(counts.stems)), count_batch
    )
    return [
        Lexicon(counts.stems[weights > 0], weights[weights > 0])
        for weights in _compute_stem_weights(doc_freqs, term_freqs, word_counts)
    ]
