"""Tests for URL rules and the underlying Bloom filter cascade. The URLs are synthetic."""

import re

import pytest
from pyspark.sql.functions import col

from chargelens.llm import queries, sql
from chargelens.llm.bloom_cascade import build_cascade
from chargelens.llm.url_filter import apply_url_rules
from tests.support.compare import assert_same_rows

LONG_PATH = "/es/" + "a/" * 100_000

# Expected (host, path, rule, verdict) for each URL.
EXPECTED_BY_URL = {
    "https://a.com/x": ("a.com", "/x", "com/", "allow"),
    "HTTP://Blog.EXAMPLE.com/en/1?q=://#top": (
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "https://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "https://example.com?next=/en/": ("example.com", "", None, "allow"),
    "x://net/fr/\n": ("net", "/fr/\n", "net/fr/", "block"),
    "https://É.net/es": ("É.net", "/es", None, "allow"),
    "https://a.net" + LONG_PATH: ("a.net", LONG_PATH, "net/es/", "block"),
    "https://both.org#/": ("both.org", "", "both.org", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}
EDGE_CASE_RULES = [
    ("allow", "both.org", ""),
    ("block", "BOTH.org", None),
    ("block", None, "/"),
    (None, "com", "/x"),
]


@pytest.fixture
def rules(spark):
    return spark.createDataFrame(
        [*queries.URL_RULES * 2, *EDGE_CASE_RULES],
        "action string, host string, path string",
    )


@pytest.fixture
def pages(spark):
    return spark.createDataFrame(
        [(url, "old", 1) for url in EXPECTED_BY_URL] * 2,
        "url string, host string, best int",
    )


@pytest.mark.parametrize("max_filter_bytes", [1000, 0])
def test_longest_matching_rule_takes_precedence(pages, rules, max_filter_bytes):
    verdicts_df = apply_url_rules(pages, rules, max_filter_bytes=max_filter_bytes)
    assert verdicts_df.columns == ["url", "best", "host", "path", "rule", "verdict"]
    rows = verdicts_df.collect()
    assert (
        len(rows) == 2 * len(EXPECTED_BY_URL)
        and {row.url: row[2:] for row in rows} == EXPECTED_BY_URL
    )


def test_handles_empty_pages_or_rules(pages, rules):
    assert apply_url_rules(pages.limit(0), rules).collect() == []
    unmatched_df = apply_url_rules(pages, rules.limit(0), default="block")
    assert unmatched_df.select("rule", "verdict").distinct().collect() == [
        (None, "block")
    ]


def test_cascade_eliminates_bloom_filter_false_positives(spark):
    universe_df = spark.range(100_000)
    key = col("id")
    cascade = build_cascade(universe_df.filter("id % 50 = 0"), universe_df)
    assert (
        len(cascade.levels) > 2
        and sum(len(level.words) for level in cascade.levels) * 64 < 20 * 2000
    )
    assert universe_df.filter(cascade.levels[0].accepts(key)).count() > 2000
    assert universe_df.filter(cascade.contains(key) != (key % 50 == 0)).isEmpty()


def test_verdicts_match_sql_on_sample_without_joins_shuffles_or_udfs(
    spark, sample_dir, sample_sql, capsys
):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert_same_rows(verdicts_df, sample_sql(sql.URL_VERDICTS))
    verdicts_df.explain()
    assert not re.search("Join|Exchange|Python|html", capsys.readouterr().out)
