"""Tests for URL filtering against brute-force matching of every rule to every URL."""

import random
import re
from collections import Counter

import pytest

from kerbside.llm import queries
from kerbside.llm.urls import apply_url_rules
from kerbside.statements import load_statement
from tests.comparing import assert_same_rows
from tests.llm.corpus import count_occurrences, make_df, run_sql_on_pages, write_corpus
from tests.rows import get_executed_plan

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://com/",
    "HTTP://WWW.Example.COM/en/A?x=/#y",
    "http://www.example.com/EN/",
    "http://awww.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com:80/en/",
    "http://me@a.net/fr/",
    "http://a.net?/fr/",
    "http://a.net/fr",
    "http://É.net/es/\n😀",
    "x\n://a.org/?next=http://a.net/es/",
    "http://" + "a." * 50_000 + "net/es/" + "b/" * 50_000,
]


def test_query_matches_reference_sql(spark, corpus):
    verdicts_df = queries.url_verdicts(spark, corpus)
    assert_same_rows(
        verdicts_df, run_sql_on_pages(load_statement("url_verdicts"), corpus)
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(verdicts_df)
    )


def test_handles_edge_case_urls_and_duplicate_rows(spark, tmp_path):
    pages = [
        (page_id or None, url, None) for page_id, url in enumerate(EDGE_CASE_URLS)
    ] * 2
    corpus_dir = write_corpus(tmp_path, pages=pages)
    expected = run_sql_on_pages(load_statement("url_verdicts"), corpus_dir)
    assert_same_rows(queries.url_verdicts(spark, corpus_dir), expected)


@pytest.mark.parametrize("rule_count", [0, 150])
def test_handles_prefix_collisions_ties_and_partial_segment_rules(spark, rule_count):
    rng = random.Random(4)

    def make_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("xy/", k=5)))[: rng.randint(0, 6)]

    rules = [
        (*make_host_and_path(), rng.choice(["allow", "block"]))
        for _ in range(rule_count)
    ]
    url_parts = [make_host_and_path() for _ in range(500)]
    expected = Counter()
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (-len(h + p), verdict != "block", h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected[
            page_id, host, path, *min(matching_rules, default=(None, "review"))[-2:]
        ] += 1

    invalid_rules = [(None, "/", "block"), ("a", "b", "block"), ("a", "/", None)]
    rules_df = spark.createDataFrame(
        rules + invalid_rules, "host string, path string, verdict string"
    )
    pages_df = make_df(
        spark, "pages", [(n, f"s://{h}{p}", None) for n, (h, p) in enumerate(url_parts)]
    )
    assert (
        count_occurrences(
            apply_url_rules(pages_df, rules_df, default="review", prefix_bytes=1)
        )
        == expected
    )
