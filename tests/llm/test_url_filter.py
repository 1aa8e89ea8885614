"""Tests for Bloom filter cascades against exact sets and URL verdicts against brute force. Hosts are fictitious."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from metricwatch.llm.bloom_cascade import BloomCascade
from metricwatch.llm.queries import URL_RULES
from metricwatch.llm.url_filter import RULE_SCHEMA, filter_urls
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_physical_plan, collect_rows, table, collect_sorted_values


def make_pages(spark, urls):
    return table(spark, "url STRING", [(url,) for url in urls])


def test_cascade_is_exact_on_its_universe_and_compact(spark):
    universe = spark.range(30_000)
    members = universe.filter("id % 50 = 7")
    cascade = BloomCascade.build(members, universe)
    assert collect_sorted_values(
        universe.filter(cascade.contains(F.col("id"))), "id"
    ) == collect_sorted_values(members, "id")
    assert universe.filter(cascade.levels[0].passes(F.col("id"))).count() > 600
    assert len(cascade.levels) > 2
    assert sum(len(level.bits) for level in cascade.levels) < 2.5 * 600


@pytest.mark.parametrize("cascade_rules", [1000, 8])
def test_verdicts_match_brute_force(spark, cascade_rules):
    rng = random.Random(1)

    def make_host_and_path(num_labels, path_length):
        return ".".join(rng.choices(["a", "b", "ab"], k=num_labels)), "/" + "".join(
            rng.choices("xy/", k=path_length)
        )

    rules = [
        (
            rng.choice(["allow", "block"]),
            *make_host_and_path(rng.randint(1, 2), rng.randrange(3)),
        )
        for _ in range(15)
    ]
    url_parts = [
        make_host_and_path(rng.randint(1, 4), rng.randrange(5)) for _ in range(400)
    ]
    expected = Counter()
    for host, path in url_parts:
        matching_rules = [
            (len(h + p), v, h + p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected[host, path, *max(matching_rules, default=(0, "block", None))[1:]] += 1
    urls = make_pages(spark, [f"http://{host}{path}" for host, path in url_parts])
    result_df = filter_urls(
        urls,
        table(spark, RULE_SCHEMA, rules),
        default="block",
        cascade_rules=cascade_rules,
    )
    assert collect_rows(result_df, "host", "path", "verdict", "rule") == expected
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Join", "Exchange", "Python")
    )


def test_handles_edge_case_rows(spark):
    long_path = "/de/" + "x/" * 100_000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/x", "", "", None, "allow"),
        ("http://example.net", "example.net", "", None, "allow"),
        (
            "HTTP://WWW.Example.NET/EN/?u=http://a.org/fr/",
            "www.example.net",
            "/EN/",
            "net/",
            "block",
        ),
        (
            "x://É.example.net/en/a\nb#c",
            "É.example.net",
            "/en/a\nb",
            "example.net/en/",
            "allow",
        ),
        ("x://myexample.com/de/", "myexample.com", "/de/", None, "allow"),
        ("x://a.net:80/", "a.net:80", "/", None, "allow"),
        *[
            (
                f"x://example.com{long_path}",
                "example.com",
                long_path,
                "example.com/de/",
                "block",
            )
        ]
        * 2,
    ]
    rules = table(
        spark,
        RULE_SCHEMA,
        [*URL_RULES, *URL_RULES, ("block", None, "/"), (None, "com", "/")],
    )
    result_df = filter_urls(
        with_conflicting_columns(
            make_pages(spark, [row[0] for row in expected]), "host", "verdict"
        ),
        rules,
    )
    assert collect_rows(result_df, "url", "host", "path", "rule", "verdict") == Counter(
        expected
    )


def test_handles_empty_input(spark):
    assert (
        filter_urls(
            make_pages(spark, []), table(spark, RULE_SCHEMA, URL_RULES)
        ).collect()
        == []
    )
    assert filter_urls(
        make_pages(spark, ["x://net/"]), table(spark, RULE_SCHEMA)
    ).first()[3:] == (None, "allow")
