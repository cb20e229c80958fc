"""Tests for Bloom filter cascade exactness and longest-match URL rules. All URLs are synthetic."""

import pyarrow as pa
import pytest

from headline_signals.llm.bloom_cascade import cascade_contains, build_cascade
from headline_signals.llm.queries import URL_RULES, url_verdicts
from headline_signals.llm.queries_sql import URL_VERDICTS
from headline_signals.llm.url_filter import apply_url_rules
from headline_signals.sources.tables import create_dataframe
from tests.helpers import assert_matches_sql, assert_rows_equal, get_executed_plan
from tests.llm.helpers import with_conflicting_columns

EXTRA_RULES = [
    ("A.test", None, "allow"),
    ("test", "/b", "block"),
    ("both.test", "/", "allow"),
    ("both.test", "/", "block"),
    (None, "/", "block"),
    ("org", "/", None),
]
EXPECTED_DECISIONS = {
    "https://WWW.Example.NET/en/a?x=/de/": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/#top": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.net?to=/en/": ("example.net", "", None, "allow"),
    "x://net/": ("net", "/", "net/", "block"),
    "://É.example.com/de/ü\n://org/fr/": (
        "É.example.com",
        "/de/ü\n://org/fr/",
        "example.com/de/",
        "block",
    ),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "http://example.org/fr": ("example.org", "/fr", None, "allow"),
    "http://"
    + "a." * 9000
    + "org/fr/": ("a." * 9000 + "org", "/fr/", "org/fr/", "allow"),
    "http://a.test/b": ("a.test", "/b", "a.test", "allow"),
    "http://both.test/": ("both.test", "/", "both.test/", "block"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_pages(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, rows, "page_id bigint, url string")
    )


def make_rules(spark, rows):
    return create_dataframe(spark, rows, "host string, path string, action string")


def test_cascade_levels_eliminate_false_positives(spark):
    universe_df = spark.range(120_000).selectExpr("concat('key', id % 60000) AS key")
    members_df = universe_df.filter("key LIKE '%7'")
    levels = build_cascade(members_df, universe_df)
    keys = pa.array([f"key{n}" for n in range(60_000)])
    expected = [n % 10 == 7 for n in range(60_000)]
    assert (
        cascade_contains(levels, keys).tolist()
        == expected
        != cascade_contains(levels[:2], keys).tolist()
    )
    assert sum(words.nbytes for *_, words in levels) < 2 * 6000
    with pytest.raises(ValueError, match="more than 100 bytes"):
        build_cascade(members_df, universe_df, max_bytes=100)


def test_edge_case_urls_match_longest_rule_without_join(spark):
    rows = [*enumerate(EXPECTED_DECISIONS), (4, "x://net/"), (None, "x://net/")]
    decisions_df = apply_url_rules(
        make_pages(spark, rows), make_rules(spark, [*URL_RULES, *EXTRA_RULES])
    )
    assert_rows_equal(
        decisions_df, [(page_id, *EXPECTED_DECISIONS[url]) for page_id, url in rows]
    )
    assert (
        "Join" not in (plan := get_executed_plan(decisions_df))
        and "Exchange" not in plan
    )


def test_handles_empty_inputs_and_rejects_malformed_rule(spark):
    pages_df = make_pages(spark, [(1, "x://net/")])
    assert_rows_equal(
        apply_url_rules(pages_df, make_rules(spark, []), default="block"),
        [(1, "net", "/", None, "block")],
    )
    assert apply_url_rules(
        make_pages(spark, []), make_rules(spark, URL_RULES[1:2])
    ).isEmpty()
    with pytest.raises(ValueError, match="a rule needs"):
        apply_url_rules(pages_df, make_rules(spark, [("net", "en/", "block")]))


def test_job_matches_reference_sql(spark, medium_dir):
    assert (
        assert_matches_sql(url_verdicts(spark, medium_dir), medium_dir, URL_VERDICTS)
        > 0
    )
