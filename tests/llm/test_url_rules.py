"""Tests for sweep-based URL rule matching against a brute-force reference."""

import random

from kithwork.llm import queries, sql
from kithwork.llm.url_rules import RULE_SCHEMA, judge_urls
from kithwork.session import using_settings
from tests.llm.support import assert_matches_sql, table, with_conflicting_columns
from tests.support import rows


def make_pages(spark, records):
    return with_conflicting_columns(
        table(spark, records, "page_id long, url string"), "host", "rule"
    )


def brute_force_match_rule(host, path, rules):
    matches = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return max(matches)[2:] if matches else (None, "allow")


def test_matches_sql(spark, sample_data):
    assert_matches_sql(
        queries.url_verdicts(spark, sample_data), sample_data, sql.URL_VERDICTS
    )


def test_nested_rules_across_range_partitions(spark, no_broadcast):
    rng = random.Random(4)

    def generate_address(depth):
        labels = rng.choices(
            ["a", "ab", "a-b", "é", "\U0010ffff"], k=rng.randint(1, depth)
        )
        return ".".join(labels), "/" + "".join(
            rng.choices("ab/.", k=rng.randint(0, depth))
        )

    rules = [(rng.choice(["allow", "block"]), *generate_address(3)) for _ in range(150)]
    addresses = [generate_address(4) for _ in range(2000)] + [
        ("a.a", generate_address(9)[1]) for _ in range(1000)
    ]
    pages = make_pages(
        spark, [(i, f"x://{h}{p}?q") for i, (h, p) in enumerate(addresses)]
    )
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = judge_urls(pages, table(spark, rules, RULE_SCHEMA))
    expected = [
        (i, *parts, *brute_force_match_rule(*parts, rules))
        for i, parts in enumerate(addresses)
    ]
    assert rows(result.select("page_id", "host", "path", "rule", "verdict")) == expected


def test_edge_case_rows(spark):
    rules = [("allow", "Shop.TEST", None), ("block", "test", "/x")]
    rules += [(None, "test", "/"), ("allow", None, "")]
    cases = [
        (None, "", "", None, "block"),
        ("", "", "", None, "block"),
        ("shop.test/x", "", "", None, "block"),
        ("http://SHOP.test#/x", "shop.test", "", "shop.test", "allow"),
        ("http://myshop.test/x?u=ftp://a/b", "myshop.test", "/x", "test/x", "block"),
        ("http://É.test:80/x", "É.test:80", "/x", None, "block"),
        (
            "://a.test/x" + "y" * 100_000,
            "a.test",
            "/x" + "y" * 100_000,
            "test/x",
            "block",
        ),
    ]
    pages = make_pages(
        spark, [(i or None, case[0]) for i, case in enumerate(cases)] * 2
    )
    result = judge_urls(pages, table(spark, rules, RULE_SCHEMA), default="block")
    assert result.columns == [*pages.columns, "path", "verdict"]
    actual = rows(result.select("page_id", "url", "host", "path", "rule", "verdict"))
    assert [row[1:] for row in actual] == [case for case in cases for _ in range(2)]


def test_empty_tables(spark):
    no_rules, rules = (
        table(spark, records, RULE_SCHEMA) for records in ([], queries.URL_RULES)
    )
    assert judge_urls(make_pages(spark, []), rules).isEmpty()
    result = judge_urls(make_pages(spark, [(1, "http://a.test/")]), no_rules)
    assert rows(result.select("rule", "verdict")) == [(None, "allow")]
