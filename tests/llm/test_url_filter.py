"""Tests for URL filtering against hand-written cases and SQL, and the Bloom filter cascade against an exact set."""

import pytest
from pyspark.sql.functions import col, lit

from plumbline.llm.bloom import Cascade
from plumbline.llm.queries import URL_RULES, url_verdicts
from plumbline.llm.url_filter import classify_urls
from plumbline.sql import get_job_sql
from tests.support import (
    assert_matches_sql,
    sort_rows,
    get_query_plan,
    collect_sorted,
    sample_data_dir,
    make_df,
)

RULE_SCHEMA = "host string, path string, verdict string"
# All URLs are fictitious.
LONG_HOST = "a." * 50_000 + "net"
LONG_PATH = "/es/" + "b" * 100_000
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("http://Example.COM/en/1", "example.com", "/en/1", "example.com/en/", "block"),
    (
        "http://a.www.example.com/en/?x",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/#x",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://example.com?u=http://x.net/es/", "example.com", "", None, "allow"),
    ("http://x.net/es", "x.net", "/es", None, "allow"),
    ("http://x.net:80/es/", "x.net:80", "/es/", None, "allow"),
    ("://É.net/fr/a\nb", "É.net", "/fr/a\nb", "net/fr/", "block"),
    ("http://m.spam.org", "m.spam.org", "", None, "block"),
    ("http://m.spam.org", "m.spam.org", "", None, "block"),
    ("http://spam.com/", "spam.com", "/", "com/", "allow"),
    (f"http://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "net/es/", "block"),
]


def evaluate_url_cases(spark, cases: list[tuple], **options):
    pages = make_df(spark, "url string", [case[:1] for case in cases])
    pages = pages.withColumns(
        {name: lit(1) for name in ("host", "rule", "_stem", "_fitting")}
    )
    rules = make_df(
        spark,
        RULE_SCHEMA,
        [*URL_RULES, *URL_RULES, (None, "/", "block"), ("org", "/", None)],
    )
    return classify_urls(
        pages,
        rules,
        make_df(spark, "host string", [("SPAM.org",), ("spam.com",), (None,)]),
        **options,
    )


def test_hand_written_cases(spark):
    classified_df = evaluate_url_cases(spark, CASES)
    assert collect_sorted(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(CASES)
    assert "Join" not in get_query_plan(classified_df)


def test_verdicts_are_unchanged_when_cascade_exceeds_size_limit(either_spark):
    cases = CASES + CASES[3:4] * 2000
    classified_df = evaluate_url_cases(either_spark, cases, max_bytes=0)
    assert collect_sorted(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(cases)
    assert classified_df.dtypes == evaluate_url_cases(either_spark, []).dtypes
    assert collect_sorted(evaluate_url_cases(either_spark, [], max_bytes=0)) == []


def test_sample_matches_sql_join(spark):
    data_dir = sample_data_dir("sf0.1")
    assert_matches_sql(
        url_verdicts(spark, data_dir), get_job_sql(url_verdicts), data_dir
    )


def test_ties_resolve_to_block_and_empty_tables_are_handled(spark):
    pages = make_df(spark, "url string", [("http://a.org/x",)])
    rules = make_df(
        spark, RULE_SCHEMA, [("a.org", None, "allow"), ("org", "/x", "block")]
    )
    assert collect_sorted(classify_urls(pages, rules), "rule", "verdict") == [
        ("org/x", "block")
    ]
    assert collect_sorted(classify_urls(pages, rules.limit(0)), "rule", "verdict") == [
        (None, "allow")
    ]
    assert collect_sorted(classify_urls(pages.limit(0), rules)) == []


def test_cascade_eliminates_first_level_false_positives(spark):
    universe = spark.range(60_000).select(
        "id", col("id").cast("string").cast("binary").alias("key")
    )
    members = universe.where("id % 7 = 0")
    cascade = Cascade.build(members, universe, max_bytes=1 << 20)
    keys = [str(i).encode() for i in range(60_000)]
    assert cascade.contains(keys).nonzero()[0].tolist() == list(range(0, 60_000, 7))
    assert (
        len(cascade.levels) > 2
        and cascade.levels[0].passes(keys).sum() > members.count()
    )
    with pytest.raises(ValueError, match="1000 bytes"):
        Cascade.build(members, universe, max_bytes=1000)
