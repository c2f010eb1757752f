"""Test URL rule matching against a brute-force check of every rule on every URL."""

import random

import pytest
from pyspark.sql import functions as F

from needscope.llm.url_rules import apply_url_rules
from needscope.runtime import create_small_dataframe

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_longest_matching_rule_wins_despite_prefix_collisions(spark, prefix_bytes):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join([*rng.choices(["a", "b", "ab"], k=rng.randint(0, 3)), "test"])
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    urls = [generate_host_and_path() for _ in range(300)]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        expected.append((page_id, host, path, rule, verdict))
    pages_df = create_small_dataframe(
        spark,
        [(n, f"http://{host}{path}?x#y") for n, (host, path) in enumerate(urls)],
        PAGES,
    )
    result_df = apply_url_rules(
        pages_df, create_small_dataframe(spark, rules, RULES), prefix_bytes=prefix_bytes
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("Example.com", "/en/", "allow"),
        ("any.test", None, "allow"),
        (None, "/", "allow"),
        ("com", "/", None),
    ]
    long_host = "a." * 20_000 + "example.com"
    cases = [
        (1, None, "", "", None),
        (2, "example.com/en/", "", "", None),
        (
            3,
            "HTTP://WWW.Example.COM/en/É?u=http://x/",
            "www.example.com",
            "/en/É",
            "example.com/en/",
        ),
        (4, "http://example.com/EN/", "example.com", "/EN/", None),
        (5, "http://Éxample.com:80/en/", "Éxample.com:80", "/en/", None),
        (6, "http://any.test#/a", "any.test", "", "any.test"),
        (6, "http://any.test#/a", "any.test", "", "any.test"),
        (
            None,
            f"x://{long_host}{'/en' * 20_000}",
            long_host,
            "/en" * 20_000,
            "example.com/en/",
        ),
    ]
    pages_df = create_small_dataframe(
        spark, [case[:2] for case in cases], PAGES
    ).withColumn("host", F.lit("mine"))
    result_df = apply_url_rules(
        pages_df, create_small_dataframe(spark, rules, RULES), default="block"
    )
    expected = [
        (page_id, host, path, rule, "allow" if rule else "block")
        for page_id, _, host, path, rule in cases
    ]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)


def test_handles_empty_tables(spark):
    empty_rules_df = create_small_dataframe(spark, [], RULES)
    assert (
        apply_url_rules(
            create_small_dataframe(spark, [], PAGES), empty_rules_df
        ).collect()
        == []
    )
    [row] = apply_url_rules(
        create_small_dataframe(spark, [(1, "http://a.test/")], PAGES), empty_rules_df
    ).collect()
    assert tuple(row) == (1, "a.test", "/", None, "allow")
