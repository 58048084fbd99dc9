"""Tests that hash-based URL matching selects the same rule as a brute-force comparison with every rule."""

from __future__ import annotations

import random

import pytest

from fumetrace.llm import url_filter
from fumetrace.llm.queries import url_verdicts
from fumetrace.llm.statements import URL_VERDICTS
from fumetrace.llm.url_filter import evaluate_urls
from tests.llm.support import run_sql, sha256, table, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_tuples

# The rules and URLs are synthetic test data.
RULES = [
    ("test", "/", "block"),
    ("Shop.test", "/en/", "allow"),
    ("shop.test", "/en/ad", "block"),
    ("shop.test", "/en/ad", "block"),
    ("a.example", "/", "allow"),
    ("example", "/ab", "block"),
    ("both.example", None, "allow"),
    ("both.example", "", "block"),
    (None, "/", "block"),
    ("invalid", "/", None),
]
CASES = [
    (
        "https://WWW.SHOP.test/en/x?q=/de/#f",
        "www.shop.test",
        "/en/x",
        "shop.test/en/",
        "allow",
    ),
    (
        "https://shop.test/en/adverts",
        "shop.test",
        "/en/adverts",
        "shop.test/en/ad",
        "block",
    ),
    (
        "https://shop.test/en/adverts",
        "shop.test",
        "/en/adverts",
        "shop.test/en/ad",
        "block",
    ),
    ("https://shop.test/EN/", "shop.test", "/EN/", "test/", "block"),
    ("https://workshop.test/en/", "workshop.test", "/en/", "test/", "block"),
    ("https://shop.test?to=/en/", "shop.test", "", None, "allow"),
    ("https://shop.test:80/en/", "shop.test:80", "/en/", None, "allow"),
    ("x://a.example/abc", "a.example", "/abc", "a.example/", "allow"),
    ("x://both.example#/", "both.example", "", "both.example", "block"),
    ("://É.test/go/http://b\nc", "É.test", "/go/http://b\nc", "test/", "block"),
    (
        "x://" + "a." * 9999 + "test" + "/b" * 9999,
        "a." * 9999 + "test",
        "/b" * 9999,
        "test/",
        "block",
    ),
    ("x://invalid/", "invalid", "/", None, "allow"),
    ("shop.test/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def collect_url_verdicts(spark, urls, rules, **options) -> list[tuple]:
    pages_df = with_conflicting_columns(
        table(spark, enumerate(urls), "page_id long, url string"),
        "HOST",
        "address",
        "page",
    )
    verdicts_df = evaluate_urls(
        pages_df,
        table(spark, rules, "host string, path string, verdict string"),
        **options,
    )
    assert verdicts_df.columns == [
        "page_id",
        "url",
        "odd.name",
        "address",
        "page",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    return [
        row[1:]
        for row in collect_sorted_tuples(
            verdicts_df, "page_id", "url", "host", "path", "rule", "verdict"
        )
    ]


@pytest.mark.parametrize("most_broadcast", [0, url_filter.MAX_BROADCAST_PREFIXES])
def test_applies_longest_matching_rule(spark, monkeypatch, configure, most_broadcast):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_PREFIXES", most_broadcast)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert collect_url_verdicts(spark, [case[0] for case in CASES], RULES) == CASES


def test_random_url_verdicts_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path(
        max_labels: int, max_path_length: int
    ) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, max_labels))
        )
        return (
            host,
            ("/" + "".join(rng.choices("ab/", k=max_path_length)))[
                : rng.randint(0, max_path_length)
            ],
        )

    rules = [
        (*generate_host_and_path(3, 4), rng.choice(["allow", "block"]))
        for _ in range(60)
    ]
    url_parts = [generate_host_and_path(4, 6) for _ in range(1500)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        expected.append(
            (
                host,
                path,
                *(
                    (best_rule[0] + best_rule[1], best_rule[2])
                    if best_rule
                    else (None, "allow")
                ),
            )
        )
    urls = [
        f"x://{host.replace('a', 'A', 1)}{path}{rng.choice(['', '?a/b', '#/a'])}"
        for host, path in url_parts
    ]
    assert [row[1:] for row in collect_url_verdicts(spark, urls, rules)] == expected
    assert len({row[2] for row in expected}) > 25


def test_hash_prefix_collision_does_not_match_rule(spark):
    host_by_prefix: dict[str, str] = {}
    hosts = (f"h{i}.test" for i in range(10**6))
    host = next(
        host
        for host in hosts
        if host_by_prefix.setdefault(sha256(f"{host}/")[:8], host) != host
    )
    colliding_host = host_by_prefix[sha256(f"{host}/")[:8]]
    verdicts = collect_url_verdicts(
        spark,
        [f"x://{host}/", f"x://{colliding_host}/"],
        [(colliding_host, "/", "block")],
    )
    assert [row[-1] for row in verdicts] == ["allow", "block"]


def test_handles_empty_input_and_rejects_malformed_rules(spark):
    assert collect_url_verdicts(spark, [], RULES) == []
    assert collect_url_verdicts(spark, ["x://a/"], [], otherwise="block") == [
        ("x://a/", "a", "/", None, "block")
    ]
    with pytest.raises(ValueError, match="3 rules"):
        collect_url_verdicts(
            spark, [], [("a", "/", "maybe"), ("a/b", "/", "block"), ("a", "b", "block")]
        )


@pytest.mark.archive
def test_corpus_verdicts_match_reference_sql(spark, corpus):
    assert_same_rows(url_verdicts(spark, corpus), run_sql(corpus, URL_VERDICTS))
