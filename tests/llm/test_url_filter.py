"""Tests for URL filtering rules and the underlying Bloom filter cascade."""

import random

import duckdb
import pytest
from pyspark.sql.functions import col, expr

from gristwork.catalog import load_equivalent_sql
from gristwork.llm.bloom_cascade import BloomCascade
from gristwork.llm.jobs import url_verdicts
from gristwork.llm.url_filter import apply_url_rules
from tests.llm.corpus import get_executed_plan, get_test_data_dir, sort_rows, table

RULE_SCHEMA = "host string, path string, verdict string"


def pages(spark, urls):
    return table(spark, urls, "page_id long, url string")


def test_bloom_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(60_000).select(
        col("id"), col("id").cast("string").alias("key")
    )
    cascade = BloomCascade.of(universe.where("id % 30 = 0"), universe)
    assert len(cascade.levels) > 3
    assert sum(level.size for level in cascade.levels) * 8 < 3 * 2000
    assert universe.where(cascade.contains(col("key")) != expr("id % 30 = 0")).isEmpty()
    with pytest.raises(ValueError, match="needs more than"):
        BloomCascade.of(universe, universe, max_bytes=100)


def test_url_rules_match_hand_computed_verdicts(spark):
    rules = [
        ("net", "/", "block"),
        ("Example.net", "/en/", "allow"),
        ("b.org", None, "block"),
        ("b.org", "", "allow"),
    ]
    rules += [
        (None, "/", "block"),
        ("org", "/", None),
        ("ab.io", "/", "allow"),
        ("io", "/abc", "block"),
    ]
    cases = {
        "http://WWW.Example.NET/en/a?b/#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?x=/en/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://É.net:80/\n": ("É.net:80", "/\n", None, "allow"),
        "a/b://x.com/u=http://y.net/": ("x.com", "/u=http://y.net/", None, "allow"),
        "ftp://a.b.org": ("a.b.org", "", "b.org", "block"),
        "http://ab.io/abcd": ("ab.io", "/abcd", "ab.io/", "allow"),
        f"http://{'a.' * 50_000}net/": (f"{'a.' * 50_000}net", "/", "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), (None, "ftp://a.b.org"), (None, "ftp://a.b.org")]
    result = apply_url_rules(
        pages(spark, rows), spark.createDataFrame(rules, RULE_SCHEMA)
    )
    assert sort_rows(result.collect()) == sort_rows(
        (page_id, *cases[url], url) for page_id, url in rows
    )
    assert not any(
        operator in get_executed_plan(result)
        for operator in ("Join", "Exchange", "Python", "Arrow")
    )


def test_random_rules_match_brute_force(spark):
    rng = random.Random(6)

    def generate_host_and_path(max_length):
        return ".".join(
            rng.choices("abcde", k=rng.randint(1, max_length))
        ), "/" + "".join(rng.choices("xy/", k=max_length))

    rules = {
        generate_host_and_path(rng.randint(2, 4)): rng.choice(["allow", "block"])
        for _ in range(400)
    }
    urls = [(0, f"http://{''.join(generate_host_and_path(5))}") for _ in range(2000)]
    rules_df = spark.createDataFrame(
        [(*rule, verdict) for rule, verdict in rules.items()], RULE_SCHEMA
    )
    for row in apply_url_rules(pages(spark, urls), rules_df, "block").collect():
        matches = [
            rule
            for rule in rules
            if f".{row.host}".endswith(f".{rule[0]}") and row.path.startswith(rule[1])
        ]
        longest_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        assert (row.rule, row.verdict) == (
            longest_match and "".join(longest_match),
            rules.get(longest_match, "block"),
        )


def test_handles_empty_pages_or_rules(spark):
    single_rule_df = spark.createDataFrame([("a", "/", "block")], RULE_SCHEMA)
    empty_rules_df = spark.createDataFrame([], RULE_SCHEMA)
    assert apply_url_rules(pages(spark, []), single_rule_df).isEmpty()
    assert apply_url_rules(pages(spark, [(1, "http://a/")]), empty_rules_df).first()[
        3:5
    ] == (None, "allow")


def test_url_verdicts_job_matches_equivalent_sql(spark):
    connection = duckdb.connect()
    connection.read_parquet(f"{get_test_data_dir('sf0.01')}/pages.parquet").create_view(
        "pages"
    )
    expected = connection.sql(load_equivalent_sql(url_verdicts)).fetchall()
    assert sort_rows(
        url_verdicts(spark, get_test_data_dir("sf0.01")).collect()
    ) == sort_rows(expected)
