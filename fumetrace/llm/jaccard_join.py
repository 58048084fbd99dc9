"""Exact Jaccard similarity self-join on word n-grams, using vertical partitioning.

N-grams are sorted in a global order, rarest first, which is partitioned into fragments (Rong et al.,
"Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics", 2017). Each document is
stored as one segment per fragment. The overlap of two documents is counted per fragment and summed
per pair. These lossless optimizations keep the cost roughly linear in the corpus size:

1. Identical sets are deduplicated before the join and represented by their smallest id.
2. Sets with too many n-grams that occur in no other set are pruned before the order is built.
3. N-grams that occur in exactly the same sets, such as a shared paragraph, collapse into one weighted token.
4. Two sets are compared only if they have similar sizes and share a token early enough in the order to
   meet the threshold. They are compared in blocks, and become a candidate pair only if their signatures are close.

N-grams are compared by 64-bit hashes, tokens by a 54-bit hash plus their weight, and whole sets by 128-bit digests.
"""

from __future__ import annotations

from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fumetrace.distributed.components import find_component_roots
from fumetrace.distributed.joins import last_per_group, spread_join
from fumetrace.distributed.scratch import materialize, release_materialized
from fumetrace.functions.formulas import with_columns, quote_identifier, aggregate_by
from fumetrace.llm.batches import (
    NON_SPACE,
    TextBatch,
    to_list_array,
    counts_to_offsets,
    map_text_batches,
    mix64,
    ngram_hashes,
    ranges,
)
from fumetrace.llm.columns import (
    broadcast_if_small,
    filter_by_text_key,
    select_keyed_texts,
)
from fumetrace.llm.jaccard_candidates import (
    add_other_prefix,
    meets_jaccard_threshold,
    generate_heuristic_pairs,
    generate_candidate_pairs,
)
from fumetrace.llm.set_signatures import MAX_WEIGHT

# Tokens are bucketed by log2 of document frequency, then split into fragments by this many top hash bits.
_FRAGMENT_BITS = 2


def _compute_ngram_sets(texts: pa.Array, n: int, share: float) -> dict:
    """Return the size and digest of each text's n-gram set, and its n-grams in the lowest `share` of the hash range."""
    batch = TextBatch(texts, lower_ascii=True)
    words = batch.words(NON_SPACE)
    n_words = words.counts()
    # Zero-pad each text so that one with fewer than `n` words still yields a single n-gram.
    text_offsets = words.bounds[:-1] + (n - 1) * np.arange(len(texts))
    padded_hashes = np.zeros(words.bounds[-1] + (n - 1) * len(texts), np.uint64)
    padded_hashes[ranges(text_offsets, n_words)] = batch.hashes(words)
    ngram_counts = np.maximum(n_words - n + 1, n_words > 0)
    ngrams = mix64(ngram_hashes(padded_hashes, n)[ranges(text_offsets, ngram_counts)])

    ngram_offsets = counts_to_offsets(ngram_counts)
    for start, end in pairwise(ngram_offsets.tolist()):
        ngrams[start:end].sort()
    is_distinct = ngrams != np.roll(ngrams, 1)
    is_distinct[ngram_offsets[:-1][ngram_counts > 0]] = True

    def sum_per_set(values: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(values * is_distinct)[ngram_offsets])

    is_sampled = is_distinct & (ngrams <= min(int(share * 2**64), 2**64 - 1))
    return {
        "size": sum_per_set(is_distinct),
        "digest": sum_per_set(ngrams.view(np.int64)),
        "digest_rest": sum_per_set(mix64(ngrams).view(np.int64)),
        "grams": to_list_array(
            ngrams[is_sampled].view(np.int64), sum_per_set(is_sampled)
        ),
    }


def _with_component_id(df: DataFrame, roots: DataFrame, node_column: str) -> DataFrame:
    """Set `component_id` to the root of `node_column`, falling back to the node itself if it is not in `roots`."""
    joined = spread_join(
        df, roots.withColumnRenamed("node", node_column), [node_column]
    )
    return with_columns(joined, component_id=f"coalesce(root, {node_column})").drop(
        "root"
    )


def _build_tokens(postings: DataFrame) -> DataFrame:
    """Return each weighted `token` with its `fragment` and one representative n-gram as `gram`.

    N-grams that occur in only one set sort first in the global order. They never contribute to an
    overlap, so they get no token.
    """
    fingerprint_aggs = {
        "n_sets": "count(*)",
        "first_id": "min(id)",
        "all_ids": "bit_xor(xxhash64(id))",
    }
    shared_ngrams = aggregate_by(postings, ["gram"], **fingerprint_aggs).filter(
        "n_sets > 1"
    )
    ngram_groups = aggregate_by(
        shared_ngrams, list(fingerprint_aggs), gram="min(gram)", n_grams="count(*)"
    )
    return with_columns(
        ngram_groups.selectExpr(
            "*", f"explode(sequence(0, n_grams - 1, {MAX_WEIGHT})) AS n_taken"
        ),
        token=f"(xxhash64(gram, n_taken) & ~{MAX_WEIGHT}) | least(n_grams - n_taken, {MAX_WEIGHT})",
        fragment=f"shiftleft(int(log2(n_sets)), {_FRAGMENT_BITS}) + int(shiftright(token, {64 - _FRAGMENT_BITS}))",
    ).select("gram", "token", "fragment")


class JaccardJoin:
    """Link documents whose word n-gram sets have a Jaccard similarity of at least `min_percent`.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `n` words
    yields a single n-gram. Null text or text without words has an empty set and never matches.

    Rows with the same id are treated as one document. If their texts differ, the one with the largest
    hash is used. Rows with a null id are excluded from the join. The threshold is inclusive. Texts are
    never truncated, other columns are ignored, and empty input returns no rows. Each stage is computed
    once, on first use, and materialized in the shared checkpoint directory.
    """

    def __init__(
        self,
        documents: DataFrame,
        n: int = 5,
        min_percent: int = 75,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        if n < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "n must be positive, and min_percent above 0 and at most 100"
            )
        self.documents = documents
        self.id_column = id_column
        self.text_column = text_column
        self.n, self.min_percent = n, min_percent
        self._texts = select_keyed_texts(documents, id_column, text_column).filter(
            "id IS NOT NULL"
        )

    def _sets(self, texts: DataFrame, schema: str, share: float = 1.0) -> DataFrame:
        return map_text_batches(
            texts, "text", partial(_compute_ngram_sets, n=self.n, share=share), schema
        ).drop("text")

    @cached_property
    def _screened(self) -> tuple[DataFrame, DataFrame]:
        """Compute `members` and the representatives that survive unique n-gram pruning, in one pass over the texts.

        Only the low end of the hash range is counted: 1.5 times the fraction of unique n-grams needed
        to prune a set. This decides most sets at a fraction of the shuffle cost, and the rest are kept.
        """
        max_unique_percent = 100 - self.min_percent
        digest_columns = ["digest", "digest_rest"]
        schema = "size long, digest long, digest_rest long, grams array<long>"
        sampled_sets = materialize(
            self._sets(self._texts, schema, share=1.5 * max_unique_percent / 100)
        )
        documents = last_per_group(
            sampled_sets.drop("grams"), ["id"], ["text_key"], n_rows="count(*)"
        )
        representatives = aggregate_by(
            documents.filter("size > 0"), digest_columns, representative="min(id)"
        )
        joined = spread_join(documents, representatives, digest_columns)
        members = materialize(
            with_columns(joined, representative="nvl(representative, id)")
        )

        postings = sampled_sets.selectExpr("digest", "explode(grams) AS gram")
        digest_ranges = aggregate_by(
            postings, ["gram"], digest="min(digest)", last_digest="max(digest)"
        )
        unique_counts = aggregate_by(
            digest_ranges.filter("digest = last_digest"), ["digest"], n_own="count(*)"
        )
        set_stats = spread_join(
            members.filter("id = representative AND size > 0"),
            unique_counts,
            ["digest"],
        )
        eligible_sets = materialize(
            set_stats.filter(
                f"100 * nvl(n_own, 0) <= {max_unique_percent} * size"
            ).select("id", "text_key")
        )
        release_materialized(sampled_sets)
        return members, eligible_sets

    @property
    def members(self) -> DataFrame:
        """One row per document `id`, with its set `size` and `representative`, the smallest id with an identical set."""
        return self._screened[0]

    @cached_property
    def _segments(self) -> DataFrame:
        """One row per `id` and `fragment`, with its `tokens` and `remaining`, the n-gram count from this fragment onward.

        `prefix` lists the tokens that could be the first one shared with a matching set. `n_early` is the
        total number of prefix tokens in the set.
        """
        texts = (
            filter_by_text_key(
                self._texts, self._screened[1], "id", "text", "left_semi"
            )
            .select("id", "text")
            .distinct()
        )
        sets = materialize(self._sets(texts, "size long, grams array<long>"))
        postings = sets.selectExpr("id", "size", "explode(grams) AS gram")
        tokens = materialize(_build_tokens(postings))
        ordered_tokens = with_columns(
            spread_join(postings, tokens, ["gram"], "inner"),
            remaining=f"sum(token & {MAX_WEIGHT}) OVER (PARTITION BY id ORDER BY fragment DESC, token DESC)",
        )
        is_in_prefix = f"100 * remaining >= {self.min_percent} * size"
        tokens_by_fragment = aggregate_by(
            ordered_tokens,
            ["id", "size", "fragment"],
            tokens="collect_list(token)",
            prefix=f"collect_list(struct(token, remaining)) FILTER (WHERE {is_in_prefix})",
            remaining="max(remaining)",
        )
        segments = materialize(
            with_columns(
                tokens_by_fragment, n_early="sum(size(prefix)) OVER (PARTITION BY id)"
            )
        )
        release_materialized(sets, tokens)
        return segments

    def _prefixes(self) -> DataFrame:
        """Return one row per set and prefix token, with the number of n-grams remaining from that token onward."""
        return self._segments.selectExpr("id", "size", "n_early", "inline(prefix)")

    def _verified(self, candidates: DataFrame, segments: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, summing their per-fragment overlaps."""
        segment_tokens = segments.select("id", "size", "fragment", "tokens")
        left_segments = spread_join(candidates, segment_tokens, ["id"], "inner")
        segment_pairs = spread_join(
            left_segments,
            add_other_prefix(segment_tokens, "fragment"),
            ["other_id", "fragment"],
            "inner",
        )
        overlap_expr = f"aggregate(array_intersect(tokens, other_tokens), 0L, (n, token) -> n + (token & {MAX_WEIGHT}))"
        overlaps = aggregate_by(
            segment_pairs,
            ["id", "other_id", "size", "other_size"],
            overlap=f"sum({overlap_expr})",
        )
        return overlaps.filter(
            meets_jaccard_threshold(self.min_percent, "overlap")
        ).selectExpr(
            "id",
            "other_id",
            "overlap",
            "overlap / (size + other_size - overlap) AS similarity",
        )

    def _links_across(self, prefixes: DataFrame) -> DataFrame:
        """Return all links between sets with different `component_id` values."""
        return self._verified(
            generate_candidate_pairs(prefixes, self._segments, self.min_percent),
            self._segments,
        )

    def links(self) -> DataFrame:
        """Return all links between the representatives in `members`: `id` < `other_id`, `overlap` and `similarity`.

        The number of links is quadratic in the size of a near-duplicate cluster. `components` avoids computing them all.
        """
        return self._links_across(with_columns(self._prefixes(), component_id="id"))

    @cached_property
    def components(self) -> DataFrame:
        """`members` with `component_id`, the smallest id in each document's connected component.

        Heuristic pairs are verified first, followed by only those pairs that could still merge two
        components. The result is exact without enumerating every pair in a near-duplicate cluster.
        """
        heuristic_links = self._verified(
            generate_heuristic_pairs(self._prefixes(), self.min_percent), self._segments
        )
        roots = find_component_roots(heuristic_links, "id", "other_id")
        cross_component_links = self._links_across(
            _with_component_id(self._prefixes(), roots, "id")
        )
        edges = cross_component_links.select("id", "other_id").union(
            roots.select("node", "root")
        )
        return _with_component_id(
            self.members,
            find_component_roots(edges, "id", "other_id"),
            "representative",
        )

    def deduplicated(self) -> DataFrame:
        """Return one row per component: the document with the smallest id, with all its columns.

        Rows with a null id are kept.
        """
        key_columns = (self.id_column, self.text_column)
        duplicates = self.components.filter("id != component_id OR n_rows > 1")
        duplicates = materialize(
            duplicates.selectExpr(
                "id", "if(id = component_id, text_key, NULL) AS text_key"
            )
        )
        join_condition = (
            self.documents[quote_identifier(self.id_column)] == duplicates["id"]
        )
        unique_rows = self.documents.join(
            broadcast_if_small(duplicates), join_condition, "left_anti"
        )
        repeated_roots = duplicates.filter("text_key IS NOT NULL")
        if repeated_roots.isEmpty():
            return unique_rows
        repeated_rows = filter_by_text_key(
            self.documents, repeated_roots, *key_columns, "left_semi"
        )
        packed = repeated_rows.select(
            F.col(quote_identifier(self.id_column)).alias("id"),
            F.struct("*").alias("row"),
        )
        return unique_rows.union(
            aggregate_by(packed, ["id"], row="min_by(row, string(row))").select("row.*")
        )
