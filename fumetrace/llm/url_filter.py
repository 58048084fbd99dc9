"""Evaluate URLs against host and path rules using equi-joins on hashed lookup expressions.

A lookup expression is a suffix of a URL's host followed by a prefix of its path. A rule matches a URL if
it equals one of the URL's expressions. A semi-join on the first four bytes of each digest filters out
nearly all expressions, and only the remaining candidates are joined with the full rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fumetrace.distributed.joins import spread_join
from fumetrace.distributed.scratch import materialize_with_metrics
from fumetrace.functions.formulas import with_columns, aggregate_by, text
from fumetrace.llm.columns import ascii_lower, let_expr, sanitize_text

# 16 MB of hash prefixes. Larger lists use a shuffle join.
MAX_BROADCAST_PREFIXES = 4_000_000
# A hostname has at most 127 labels. The path limit bounds the list of distinct lengths collected to the driver.
_MAX_LABELS = 127
_MAX_RULE_PATH_LENGTH = 4096


def _parse_url(url_column: str) -> str:
    """Build a SQL expression that parses a URL into a struct of `host` and `path`."""
    host, path = (
        f"regexp_extract(url, '://([^/?#]*)([^?#]*)', {group})" for group in (1, 2)
    )
    return let_expr(
        f"struct({ascii_lower(host)} AS host, {path} AS path)",
        url=sanitize_text(url_column),
    )


def _with_digest(expressions: DataFrame) -> DataFrame:
    return with_columns(
        expressions,
        digest="unhex(sha2(host || path, 256))",
        prefix="bigint(conv(hex(substr(digest, 1, 4)), 16, 10))",
    )


def _prepare_rules(rules: DataFrame) -> tuple[DataFrame, dict]:
    """Validate, deduplicate and hash the rules. Also return metrics, including their distinct label counts and path lengths."""
    host = ascii_lower("host")
    normalized_rules = (
        rules.selectExpr(f"{host} AS host", "nvl(path, '') AS path", "verdict")
        .dropna()
        .filter("host != ''")
    )
    n_labels = "size(split(host, '[.]'))"
    hashed_rules, metrics = materialize_with_metrics(
        _with_digest(normalized_rules.distinct()),
        n_rules="count(*)",
        n_faulty=f"""count_if(verdict NOT IN ('allow', 'block') OR contains(host, '/') OR left(path, 1) NOT IN ('', '/')
            OR {n_labels} > {_MAX_LABELS} OR length(path) > {_MAX_RULE_PATH_LENGTH})""",
        label_counts=f"collect_set(least({n_labels}, {_MAX_LABELS}))",
        path_lengths=f"collect_set(least(length(path), {_MAX_RULE_PATH_LENGTH}))",
    )
    if metrics["n_faulty"]:
        raise ValueError(
            f"{metrics['n_faulty']} rules are not a host, a path from its root, and allow or block"
        )
    return hashed_rules, metrics


def _expand_lookup_expressions(
    addresses: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode each `address` into `host` suffixes and `path` prefixes, limited to the sizes that occur in the rules."""

    def explode_sizes(sizes: list[int], max_size: str) -> str:
        return f"explode(filter(cast(array({', '.join(map(str, sizes))}) AS array<int>), n -> n <= {max_size}))"

    with_labels = with_columns(addresses, labels="split(address.host, '[.]')")
    suffixes = with_labels.selectExpr(
        "address", f"{explode_sizes(label_counts, 'size(labels)')} AS n_labels"
    )
    return suffixes.selectExpr(
        "*", f"{explode_sizes(path_lengths, 'length(address.path)')} AS n_chars"
    ).selectExpr(
        "address",
        "substring_index(address.host, '.', -n_labels) AS host",
        "left(address.path, n_chars) AS path",
    )


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    otherwise: str = "allow",
) -> DataFrame:
    """Add each URL's `host` and `path`, its best matching `rule`, if any, and the `verdict`.

    `rules` has `host`, `path` and `verdict`, which is `allow` or `block`. A rule matches its host and
    all subdomains when the URL's path starts with the rule's path. The longest rule takes precedence,
    with ties broken by the longer host and then by `block`. If no rule matches, the verdict is `otherwise`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased, and the path runs
    up to `?` or `#`. Both are empty if the URL is null or has no `://`. Every row of `pages` is returned
    exactly once, regardless of URL length, and existing columns with the output names are replaced. Either
    input may be empty. Rules without a host or verdict are ignored, a null path matches every path,
    duplicate rules count once, and malformed rules raise `ValueError`.
    """
    hashed_rules, metrics = _prepare_rules(rules)
    prefixes = hashed_rules.select("prefix")
    if metrics["n_rules"] <= MAX_BROADCAST_PREFIXES:
        prefixes = F.broadcast(prefixes)

    parsed_pages = pages.select(
        F.struct("*").alias("page"), F.expr(_parse_url(url_column)).alias("address")
    )
    expressions = _with_digest(
        _expand_lookup_expressions(
            parsed_pages.select("address"),
            metrics["label_counts"],
            metrics["path_lengths"],
        )
    )
    candidates = expressions.join(prefixes, "prefix", "left_semi").select(
        "address", "digest"
    )
    precedence = "struct(length(host || path), length(host), verdict = 'block', host || path AS rule, verdict)"
    best_matches = aggregate_by(
        candidates.join(hashed_rules, "digest"),
        ["address"],
        winner=f"max({precedence})",
    )

    joined = spread_join(parsed_pages, best_matches, ["address"])
    output_exprs = [
        "address.*",
        "winner.rule",
        f"nvl(winner.verdict, {text(otherwise)}) AS verdict",
    ]
    passthrough_columns = [
        name
        for name in pages.columns
        if name.lower() not in ("host", "path", "rule", "verdict")
    ]
    return joined.select(
        *(F.col("page")[name].alias(name) for name in passthrough_columns),
        *map(F.expr, output_exprs),
    )
