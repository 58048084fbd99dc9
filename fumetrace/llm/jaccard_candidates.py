"""Candidate pair generation for the Jaccard join, using prefix filtering on each set's rarest tokens.

Each row of `prefixes` holds one prefix `token` of the set `id`, which has `size` n-grams and `n_early`
prefix tokens. `remaining` counts the set's n-grams from that token onward, so it is an upper bound
on the overlap with any set that shares no earlier token.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fumetrace.distributed.joins import spread_join
from fumetrace.distributed.scratch import materialize
from fumetrace.functions.formulas import with_columns, aggregate_by
from fumetrace.llm.set_signatures import MAX_WEIGHT, close_pairs, sign

# Sets are compared within posting lists, keyed by token and `size_class` (log2 of a pair's smaller set size).
_POSTING_LIST_KEY = ["token", "size_class"]
# A list's `leader` is its set with the smallest hash. Heavily overlapping lists tend to have the same leader.
_LEADER_GROUP_KEY = ["leader", "size_class"]
# Target number of sets per block, reduced if their signatures would exceed `_BLOCK_WORDS` 64-bit words.
_BLOCK_SETS = 256
_BLOCK_WORDS = 1 << 16
# Minimum number of pairwise comparisons for posting lists to be worth merging.
_MANY_MEETINGS = 100_000


def meets_jaccard_threshold(
    min_percent: int, overlap: str, other_size: str = "other_size"
) -> str:
    """Build a SQL predicate for whether sets of `size` and `other_size` meet the threshold given `overlap`."""
    return f"{100 + min_percent} * {overlap} >= {min_percent} * (size + {other_size})"


def add_other_prefix(df: DataFrame, *exclude: str) -> DataFrame:
    """Prefix every column not in `exclude` with `other_`, for use as the right side of a self-join."""
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in df.columns if name not in exclude}
    )


def _deduplicate_undirected_pairs(pairs: DataFrame) -> DataFrame:
    return materialize(
        pairs.selectExpr(
            "least(id, other_id) AS id", "greatest(id, other_id) AS other_id"
        ).distinct()
    )


def generate_heuristic_pairs(prefixes: DataFrame, min_percent: int) -> DataFrame:
    """Return a few likely matches per set, enough to connect a cluster of near-duplicates.

    Each token selects two of its sets as pivots: the one with the smallest fraction of rarer n-grams,
    and one chosen pseudo-randomly by hash.
    """
    pivot_fields = "id, size, remaining"
    pivots = aggregate_by(
        prefixes,
        ["token"],
        central=f"min(struct(-remaining / size AS lot, {pivot_fields}))",
        drawn=f"min(struct(double(xxhash64(id)) AS lot, {pivot_fields}))",
    ).selectExpr("token", "inline(array(central, drawn))")
    pairs = spread_join(
        prefixes, add_other_prefix(pivots.drop("lot"), "token"), ["token"], "inner"
    )
    feasible_pairs = pairs.filter(
        f"id != other_id AND {meets_jaccard_threshold(min_percent, 'least(remaining, other_remaining)')}"
    )
    ranked = with_columns(
        aggregate_by(
            feasible_pairs, ["id", "other_id"], votes=f"sum(token & {MAX_WEIGHT})"
        ),
        place="row_number() OVER (PARTITION BY id ORDER BY votes DESC, other_id)",
    )
    return _deduplicate_undirected_pairs(ranked.filter("place <= 3"))


def _find_cross_component_postings(postings: DataFrame, min_percent: int) -> DataFrame:
    """Return postings that could link two components, with their list's `n_sets`, `n_outsiders` and `leader`.

    `is_outsider` marks sets outside the list's largest component. A list is kept only if it contains a
    set that can be the smaller one of a pair, which requires the token to fall within a shorter prefix.
    """
    can_be_smaller = f"size < shiftleft(2L, size_class) AND {meets_jaccard_threshold(min_percent, 'remaining', 'size')}"
    component_stats = aggregate_by(
        postings,
        [*_POSTING_LIST_KEY, "component_id"],
        n="count(*)",
        n_grams="sum(size)",
        n_early="sum(n_early)",
        leader="min(xxhash64(id))",
        least_size=f"min(size) FILTER (WHERE {can_be_smaller})",
        reach=f"max(remaining) FILTER (WHERE {can_be_smaller})",
    )
    list_stats = aggregate_by(
        component_stats,
        _POSTING_LIST_KEY,
        largest="max(struct(n, component_id)).component_id",
        n_sets="sum(n)",
        n_outsiders="sum(n) - max(n)",
        grams_per_list="sum(n_grams) DIV sum(n_early)",
        leader="min(leader)",
        least_size="min(least_size)",
        reach="max(reach)",
    ).filter("n_outsiders > 0 AND reach IS NOT NULL")
    can_meet_threshold = meets_jaccard_threshold(
        min_percent, "least(remaining, reach)", "least_size"
    )
    eligible_postings = spread_join(
        postings, list_stats, _POSTING_LIST_KEY, "inner"
    ).filter(can_meet_threshold)
    return materialize(
        with_columns(eligible_postings, is_outsider="component_id != largest")
    )


def _merge_lists_by_leader(postings: DataFrame, min_percent: int) -> DataFrame:
    """Merge posting lists with the same leader where this avoids comparing the same sets repeatedly."""
    members = aggregate_by(
        postings,
        [*_LEADER_GROUP_KEY, "id"],
        n_meetings="sum(n_sets) FILTER (WHERE is_outsider)",
    )
    costs = aggregate_by(
        members,
        _LEADER_GROUP_KEY,
        apart="sum(n_meetings)",
        together="count(n_meetings) * count(*)",
    )
    groups_to_merge = materialize(
        costs.filter(f"apart >= greatest(2 * together, {_MANY_MEETINGS})")
    )
    if groups_to_merge.isEmpty():
        return postings
    rekeyed = with_columns(
        spread_join(postings, groups_to_merge, _LEADER_GROUP_KEY),
        token="if(apart IS NULL, token, leader)",
    )
    merged = aggregate_by(
        rekeyed,
        [*_POSTING_LIST_KEY, "id", "size", "n_early", "component_id"],
        remaining="max(remaining)",
    )
    return _find_cross_component_postings(merged, min_percent)


def _build_signature_blocks(postings: DataFrame, segments: DataFrame) -> DataFrame:
    """Split each posting list into blocks of `sets`, grouped by `is_outsider`, with signatures of the list's `width`.

    A signature uses two to four bits per n-gram, so it never saturates. Narrower signatures are used
    only for short lists whose sets each appear in very many lists, where the full width would cost
    more than the pairs it prunes.
    """
    assignments = with_columns(
        postings,
        affordable="ceil(log2(2 * n_sets + 4 * grams_per_list))",
        width="shiftleft(1, int(greatest(4, least(size_class - 4, affordable))))",
        capacity=f"least({_BLOCK_SETS}, {_BLOCK_WORDS} DIV width + 1)",
        block="pmod(xxhash64(id), ceil(if(is_outsider, n_outsiders, n_sets - n_outsiders) / capacity))",
        n_lanes="int(ceil(least(n_sets / capacity, 2 * sqrt(n_sets / capacity))))",
    )
    required_segments = segments.join(
        assignments.select("id", "width").distinct(), "id"
    )
    token_sets = aggregate_by(
        required_segments,
        ["id", "width"],
        n_shared="max(remaining)",
        tokens="flatten(collect_list(tokens))",
    )
    signatures = token_sets.withColumn(
        "parities", F.arrow_udf(sign, "array<long>")("tokens", "width")
    ).drop("tokens")
    return aggregate_by(
        assignments.join(signatures, ["id", "width"]),
        [*_POSTING_LIST_KEY, "width", "n_lanes", "is_outsider", "block"],
        sets="collect_list(struct(id, xxhash64(component_id) AS family, size, remaining, n_shared, parities))",
    )


def _meetings(blocks: DataFrame) -> DataFrame:
    """Pair each `is_outsider` block once with every block in its list, salting by `lane` to spread long lists across tasks."""
    left_blocks = blocks.filter("is_outsider").selectExpr(
        "*", "explode(sequence(0, n_lanes - 1)) AS lane"
    )
    right_blocks = add_other_prefix(
        with_columns(blocks, lane="int(block % n_lanes)"), *_POSTING_LIST_KEY, "lane"
    )
    block_pairs = left_blocks.join(right_blocks, [*_POSTING_LIST_KEY, "lane"]).filter(
        "block <= other_block OR NOT other_is_outsider"
    )
    is_same_expr = "other_is_outsider AND block = other_block AS is_same"
    return block_pairs.selectExpr(
        "size_class", "width", is_same_expr, "sets", "other_sets"
    )


def generate_candidate_pairs(
    prefixes: DataFrame, segments: DataFrame, min_percent: int
) -> DataFrame:
    """Return all pairs of sets with different `component_id` values that exact bounds cannot prune."""
    min_size_class, max_size_class = (
        f"length(bin({size})) - 1" for size in (f"size * {min_percent} DIV 100", "size")
    )
    postings = prefixes.selectExpr(
        "*", f"explode(sequence({min_size_class}, {max_size_class})) AS size_class"
    )
    blocks = materialize(
        _build_signature_blocks(
            _merge_lists_by_leader(
                _find_cross_component_postings(postings, min_percent), min_percent
            ),
            segments,
        )
    )
    pair_schema = prefixes.selectExpr("id", "id AS other_id").schema
    return _deduplicate_undirected_pairs(
        _meetings(blocks).mapInArrow(
            partial(close_pairs, min_percent=min_percent), pair_schema
        )
    )
