"""Bloom filter cascades are exact over their key universe, and URLs are classified by the longest matching rule."""

import re
from random import Random

from pyspark.sql.functions import col

from shopreach.frames import create_local_frame
from shopreach.llm.bloom_cascade import BloomCascade
from shopreach.llm.queries import URL_RULES
from shopreach.llm.url_rules import RULE_SCHEMA, classify_urls
from tests.llm.corpora import table, with_conflicting_columns
from tests.support import assert_rows_equal, get_physical_plan


def make_pages(spark, rows):
    return with_conflicting_columns(table(spark, "page_id long, url string", rows))


def test_bloom_cascade_is_exact_despite_filter_false_positives(spark):
    universe_df = spark.range(20_000).select(
        "id", col("id").cast("string").alias("key")
    )
    is_member = col("id") % 20 == 0
    cascade = BloomCascade(
        universe_df.where(is_member), universe_df.union(universe_df), bits_per_key=6
    )
    assert {encoded for encoded, _ in cascade.levels} == {True, False}
    assert max(size for _, size in cascade.levels) <= 1_000 * 6 / 8 + 8
    assert universe_df.where(cascade.contains(col("key")) != is_member).isEmpty()


def test_edge_case_urls_and_rules(spark):
    long_host = "a." * 50_000 + "example.net"
    long_path = "/en/" + "x/" * 50_000
    cases = [
        (1, None, "", "", None, "allow"),
        (2, "", "", "", None, "allow"),
        (3, "example.net/de/", "", "", None, "allow"),
        *[
            (
                4,
                "HTTP://WWW.Example.NET/en/1?to=b://c/#d",
                "www.example.net",
                "/en/1",
                "example.net/en/",
                "allow",
            )
        ]
        * 2,
        (None, "http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        (5, "http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        (6, "http://example.net?/", "example.net", "", None, "allow"),
        (7, "http://example.net:80/", "example.net:80", "/", None, "allow"),
        (8, "http://net/", "net", "/", "net/", "block"),
        (9, "http://É.org/fr/\n", "É.org", "/fr/\n", "org/fr/", "allow"),
        (
            10,
            f"http://{long_host}{long_path}",
            long_host,
            long_path,
            "example.net/en/",
            "allow",
        ),
        (11, "http://both.test", "both.test", "", "both.test", "block"),
    ]
    edge_case_rules = [
        ("Both.test", None, "allow"),
        ("both.test", "", "block"),
        (None, "", "block"),
        ("É.org", "/fr/", None),
    ]
    rules_df = create_local_frame(spark, [*URL_RULES, *edge_case_rules], RULE_SCHEMA)
    classified_df = classify_urls(
        make_pages(spark, [case[:2] for case in cases]).coalesce(1), rules_df
    )
    assert not re.search(
        "Join|Exchange|Python|Pandas|Arrow", get_physical_plan(classified_df)
    )
    assert_rows_equal(classified_df, [(case[0], *case[2:]) for case in cases])


def test_rules_split_across_cascades_match_brute_force(spark):
    rng = Random(1)

    def generate_address(min_labels):
        return ".".join(
            rng.choices("abc", k=rng.randint(min_labels, 4))
        ), "/" + "".join(rng.choices("x/", k=3))

    rule_keys = [
        (host, path[: rng.randint(1, 4)])
        for host, path in map(generate_address, [2] * 90)
    ]
    verdicts = {rule: rng.choice(["allow", "block"]) for rule in rule_keys}
    addresses = list(map(generate_address, [1] * 500))

    def classify_brute_force(host, path):
        matching_rules = [
            rule
            for rule in verdicts
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        rule = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return host, path, rule and "".join(rule), verdicts.get(rule, "block")

    rules_df = create_local_frame(
        spark, [(*rule, verdict) for rule, verdict in verdicts.items()], RULE_SCHEMA
    )
    pages_df = make_pages(
        spark, [(0, f"https://{host}{path}") for host, path in addresses]
    )
    classified_df = classify_urls(
        pages_df, rules_df, default="block", rules_per_cascade=50
    )
    assert_rows_equal(
        classified_df.drop("page_id"),
        [classify_brute_force(*address) for address in addresses],
    )


def test_empty_tables(spark):
    assert_rows_equal(
        classify_urls(
            make_pages(spark, []), create_local_frame(spark, URL_RULES, RULE_SCHEMA)
        ),
        [],
    )
    classified_df = classify_urls(
        make_pages(spark, [(1, "a://b/c")]), create_local_frame(spark, [], RULE_SCHEMA)
    )
    assert_rows_equal(classified_df, [(1, "b", "/c", None, "allow")])
