"""Detect benchmark contamination in training documents using winnowing.

Winnowing selects the k-gram with the smallest hash in each window of words (Schleimer, Wilkerson and
Aiken, 2003). The selection depends only on the window, so two texts that share a window also share a
fingerprint within it. Joining on fingerprints and expanding each match to the windows that selected
it therefore finds every shared window using about a quarter of the k-grams.

Documents are joined only to the benchmark's distinct fingerprints and distinct windows. Item ids are
joined last, so a prompt shared by thousands of items costs no more to match than a unique one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fumetrace.distributed.joins import null_safe_join, spread_join
from fumetrace.distributed.layout import repartition_without_coalescing
from fumetrace.distributed.scratch import materialize
from fumetrace.functions.formulas import with_columns, aggregate_by
from fumetrace.llm.batches import (
    ALPHANUMERIC,
    TextBatch,
    to_list_array,
    map_text_batches,
    mix64,
    ngram_hashes,
    ranges,
    roll,
)
from fumetrace.llm.columns import filter_by_text_key, select_keyed_texts

_FINGERPRINT_SCHEMA = "n_words long, fingerprints array<struct<fingerprint long, width int, start int, windows array<long>>>"


def _winnow(
    words: np.ndarray, window_starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the selected fingerprints, each with the start and count of the consecutive windows that selected it."""
    # Shorter k-grams would yield fewer fingerprints, but below five words they match by chance.
    k = max((width + 1) // 2, min(width, 5))
    kgrams = mix64(ngram_hashes(words, k) + np.uint64(width))
    n_windows = max(len(words) - width + 1, 0)
    min_hashes = kgrams[:n_windows]
    min_offsets = np.zeros(n_windows, np.int16)
    for offset in range(1, width - k + 1):
        candidates = kgrams[offset : offset + n_windows]
        min_offsets = np.maximum(
            min_offsets, (candidates <= min_hashes) * np.int16(offset)
        )
        min_hashes = np.minimum(min_hashes, candidates)
    positions = window_starts + min_offsets[window_starts]
    run_starts = np.flatnonzero(np.diff(positions, prepend=-1))
    return (
        kgrams[positions[run_starts]].view(np.int64),
        window_starts[run_starts],
        np.diff(run_starts, append=len(positions)),
    )


def _compute_fingerprints(
    texts: pa.Array,
    widths: list[int],
    has_windows: Callable[[np.ndarray, int], np.ndarray],
    fingerprint_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> dict:
    """Compute each text's fingerprints, with the hashes of the `windows` that selected them, starting at word `start`.

    `has_windows` takes the word counts and a width, and returns a mask of the texts that have windows of that width.
    """
    batch = TextBatch(texts, lower_ascii=True)
    spans = batch.words(ALPHANUMERIC)
    word_hashes = batch.hashes(spans)
    n_words = spans.counts()
    row_index_arrays, records = [], []
    for width in widths:
        starts = ranges(
            spans.bounds[:-1], has_windows(n_words, width) * (n_words - width + 1)
        )
        hashes, starts, counts = _winnow(word_hashes, starts, width)
        if fingerprint_filter:
            mask = fingerprint_filter(hashes)
            hashes = hashes[mask]
            starts = starts[mask]
            counts = counts[mask]
        row_indices, window_starts = np.searchsorted(
            spans.bounds, starts, "right"
        ) - 1, ranges(starts, counts)
        window_hashes = reduce(
            roll, (word_hashes[window_starts + offset] for offset in range(width))
        )
        fields = {
            "fingerprint": hashes,
            "width": np.full(len(starts), width),
            "start": starts - spans.bounds[row_indices],
            "windows": to_list_array(
                mix64(window_hashes + np.uint64(width)).view(np.int64), counts
            ),
        }
        row_index_arrays.append(row_indices)
        records.append(pa.record_batch(fields).to_struct_array())
    row_indices = np.concatenate(row_index_arrays)
    sorted_records = pa.concat_arrays(records).take(
        np.argsort(row_indices, kind="stable")
    )
    return {
        "n_words": n_words,
        "fingerprints": to_list_array(
            sorted_records, np.bincount(row_indices, minlength=len(texts))
        ),
    }


def _build_bloom_filter(
    fingerprints: DataFrame, n_cells: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a Bloom filter and return its membership test. Each fingerprint sets two bits in one 64-bit cell."""
    bit_masks = fingerprints.selectExpr(
        f"shiftright(fingerprint, 12) & {n_cells - 1} AS cell",
        "shiftleft(1L, int(fingerprint & 63)) | shiftleft(1L, int(shiftright(fingerprint, 6) & 63)) AS bits",
    )
    nonzero_cells = aggregate_by(bit_masks, ["cell"], bits="bit_or(bits)").toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    broadcast_cells = fingerprints.sparkSession.sparkContext.broadcast(cells)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        cell = broadcast_cells.value[(hashes >> 12) & (n_cells - 1)]
        return (cell >> (hashes & 63)) & (cell >> ((hashes >> 6) & 63)) & 1 == 1

    return might_contain


def _compute_window_sources(index: DataFrame) -> DataFrame:
    """Return each distinct `window` with its `source`, a digest of the set of items containing it."""
    window_items = index.select("window", "item_id").distinct()
    digest = "struct(count(*) AS n_items, min(item_id), bit_xor(xxhash64(item_id)))"
    return aggregate_by(window_items, ["window"], source=digest)


def _expand_fingerprint_matches(
    probes: DataFrame, index: DataFrame, sources: DataFrame
) -> DataFrame:
    """Expand fingerprint matches into occurrences of benchmark windows. Neither join fans out rows."""
    hits = spread_join(
        probes, index.select("fingerprint").distinct(), ["fingerprint"], "left_semi"
    )
    candidate_windows = hits.selectExpr(
        "* EXCEPT (windows)", "posexplode(windows) AS (shift, window)"
    )
    matched_windows = spread_join(candidate_windows, sources, ["window"], "inner")
    return with_columns(
        matched_windows, first_hit="start + shift", last_hit="first_hit + width - 1"
    )


def _aggregate_hits_by_document(spans: DataFrame, key: list[str]) -> DataFrame:
    """Aggregate each document's matched spans into `hit_words` and `sources`.

    Spans are merged into one bitmask per 64 words, so the cost per document does not grow with their overlap.
    """
    blocks = spans.selectExpr(
        "*", "explode(sequence(first_hit - first_hit % 64, last_hit, 64)) AS block"
    )
    start_mask = "shiftleft(-1L, greatest(first_hit - block, 0))"
    end_mask = "shiftrightunsigned(-1L, greatest(block + 63 - last_hit, 0))"
    masks = aggregate_by(
        blocks,
        [*key, "block"],
        mask=f"bit_or({start_mask} & {end_mask})",
        ids="collect_set(source)",
    )
    hit_positions = (
        "filter(sequence(block, block + 63), word -> bit_get(mask, word - block) = 1)"
    )
    return aggregate_by(
        masks,
        key,
        hit_words=f"sort_array(flatten(collect_list({hit_positions})))",
        sources="array_distinct(flatten(collect_set(ids)))",
    )


def _collect_items_by_document(
    hits: DataFrame, source_items: DataFrame, key: list[str]
) -> DataFrame:
    """Resolve each document's `sources` to `items` with a salted join. Sources with more items get more salt buckets."""
    n_salt_buckets = "int(ceil(sqrt(source.n_items)))"
    join_keys = ["source", "lane"]
    salted_hits = with_columns(
        hits.selectExpr(*key, "explode(sources) AS source"),
        lane=f"pmod(hash(id, text_key), {n_salt_buckets})",
    )
    replicated_items = source_items.selectExpr(
        "*", f"explode(sequence(0, {n_salt_buckets} - 1)) AS lane"
    )
    document_items = repartition_without_coalescing(salted_hits, join_keys).join(
        replicated_items, join_keys
    )
    return aggregate_by(document_items, key, items="sort_array(collect_set(item_id))")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    filter_bits: int = 26,
) -> DataFrame:
    """Return one row per document describing its overlap with `benchmark`, which needs `item_id` and `text`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item's windows
    are its sequences of `window` consecutive words, or the whole item if it is shorter. The output columns are
    `id`, `text_key`, `n_words`, `hit_words` (positions of the words within any matched window),
    `items` (ids of the matched items) and `contaminated` (at least `min_percent` of the words are matched).

    The benchmark is joined, so it can be any size. Only a Bloom filter of 2 ** `filter_bits` bits is
    broadcast. It prunes non-matching fingerprints before the shuffle and never affects the result.

    Null and empty texts have no words and match nothing. Rows are deduplicated on id and text, and a null
    id is treated like any other. Items with a null id count toward `hit_words` but are omitted from `items`.
    Texts of any length are searched in full, and ties between hashes go to the rightmost. An empty
    benchmark matches nothing, an empty corpus produces no rows, and other columns are ignored.
    """

    def fingerprint_items(texts: pa.Array) -> dict:
        return _compute_fingerprints(
            texts,
            list(range(1, window + 1)),
            lambda n_words, width: np.minimum(n_words, window) == width,
        )

    fingerprinted_items = map_text_batches(
        benchmark.select("item_id", "text"),
        "text",
        fingerprint_items,
        _FINGERPRINT_SCHEMA,
    )
    fingerprints = fingerprinted_items.selectExpr("item_id", "inline(fingerprints)")
    index = materialize(
        fingerprints.selectExpr(
            "item_id", "fingerprint", "width", "explode(windows) AS window"
        )
    )
    widths = [row.width for row in index.select("width").distinct().collect()] or [
        window
    ]
    might_contain = _build_bloom_filter(index, 2**filter_bits // 64)

    def fingerprint_documents(texts: pa.Array) -> dict:
        return _compute_fingerprints(texts, widths, np.greater_equal, might_contain)

    key = ["id", "text_key"]
    texts = select_keyed_texts(documents, id_column, text_column)
    fingerprinted_docs = materialize(
        map_text_batches(
            texts, "text", fingerprint_documents, _FINGERPRINT_SCHEMA
        ).drop("text")
    )
    probes = fingerprinted_docs.selectExpr(*key, "inline(fingerprints)")
    sources = _compute_window_sources(index)
    hits = materialize(
        _aggregate_hits_by_document(
            _expand_fingerprint_matches(probes, index, sources), key
        )
    )
    source_items = (
        spread_join(index, sources, ["window"]).select("source", "item_id").distinct()
    )
    findings = null_safe_join(
        hits.drop("sources"), _collect_items_by_document(hits, source_items, key), key
    )
    docs_with_findings = null_safe_join(
        fingerprinted_docs.select(*key, "n_words").distinct(), findings, key
    )
    return with_columns(
        docs_with_findings,
        hit_words="coalesce(hit_words, array())",
        items="coalesce(items, array())",
        contaminated=f"hit_words IS NOT NULL AND 100L * size(hit_words) >= {min_percent} * n_words",
    )


def drop_contaminated(
    documents: DataFrame,
    findings: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents that `find_contamination` flagged as contaminated, preserving all columns."""
    contaminated_keys = materialize(
        findings.filter("contaminated").select("id", "text_key")
    )
    return filter_by_text_key(
        documents, contaminated_keys, id_column, text_column, "left_anti"
    )
