"""Test sweep-based URL rule matching against a brute-force search. All URLs are synthetic."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.llm.queries import URL_RULES
from shelfcast.llm.sweep import with_running_aggregates
from shelfcast.llm.url_filter import apply_url_rules
from shelfcast.runtime import create_local_dataframe
from tests.checks import assert_rows_equal

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def test_known_urls(spark):
    expected = [
        (
            "http://EXAMPLE.com/en/a?b=/c",
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        (
            "https://a.www.example.com/en/#x",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("x://Ü.net/fr/a\nb://c", "Ü.net", "/fr/a\nb://c", "net/fr/", "block"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        ("http://a.net./fr/", "a.net.", "/fr/", None, "allow"),
        (
            f"://net/es/{'x' * 100_000}",
            "net",
            f"/es/{'x' * 100_000}",
            "net/es/",
            "block",
        ),
        *(
            (url, "", "", None, "allow")
            for url in (None, "", "example.com/en/", "http://")
        ),
    ] * 2
    pages = create_local_dataframe(spark, [(None, row[0]) for row in expected], PAGES)
    assert_rows_equal(
        apply_url_rules(pages, create_local_dataframe(spark, URL_RULES, RULES)).drop(
            "page_id"
        ),
        expected,
    )


def test_overlapping_rules_match_brute_force(spark, many_ranges):
    rng = random.Random(10)

    def make_host_and_path(max_labels):
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(
            rng.choices(["x", "/", "\U0010ffff", "y" * 17], k=rng.randrange(7))
        )

    rules = [
        (*make_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(900)
    ]
    url_parts = [make_host_and_path(4) for _ in range(600)] + [("a.ab", "/x")] * 300
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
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
                page_id,
                host,
                path,
                best_rule and best_rule[0] + best_rule[1],
                best_rule[2] if best_rule else "block",
            )
        )
    pages = create_local_dataframe(
        spark, [(row[0], f"http://{row[1]}{row[2]}") for row in expected], PAGES
    )
    assert_rows_equal(
        apply_url_rules(
            pages, create_local_dataframe(spark, rules, RULES), default="block"
        ).drop("url"),
        expected,
    )


def test_handles_edge_case_rules_and_empty_rule_set(spark):
    pages = create_local_dataframe(
        spark, [(1, "http://a.org"), (2, "http://b.org/")], PAGES
    )
    rules = create_local_dataframe(
        spark,
        [("A.org", None, "block"), (None, "/", "block"), ("b.org", "/", None)],
        RULES,
    )
    assert_rows_equal(
        apply_url_rules(pages, rules).select("rule", "verdict"),
        [("a.org", "block"), (None, "allow")],
    )
    assert_rows_equal(
        apply_url_rules(pages, rules.limit(0)).select("rule", "verdict"),
        [(None, "allow")] * 2,
    )


def test_running_aggregates_span_range_partitions(spark, many_ranges):
    df = spark.range(1000).selectExpr("IF(id < 700, 0, id) AS key", "id")
    result = with_running_aggregates(df, ["key", "id"], F.sum, {"total": col("id")})
    assert_rows_equal(result.drop("key"), [(n, n * (n + 1) // 2) for n in range(1000)])
