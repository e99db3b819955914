"""Tests for URL filter rules, using synthetic URLs with hand-computed expected results."""

import hashlib
from itertools import count

import pytest

from loanbook.llm import queries, sql
from loanbook.llm.url_filter import evaluate_urls
from tests.helpers import settings, collect_tuples
from tests.llm.corpora import assert_matches_corpus_sql, assert_same_rows

RULES = [(rule["host"], rule["path"], rule["verdict"]) for rule in queries.URL_RULES]
LONG_HOST = "a." * 20_000 + "net"
LONG_PATH = "/fr/" * 20_000
CASES = {
    "https://WWW.Example.com/en/1?q=/x#y": (
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
    ),
    "https://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    "https://blog.example.com/en/1": ("blog.example.com", "/en/1", "example.com/en/"),
    "https://example.com/EN/1": ("example.com", "/EN/1", "com/"),
    "https://example.com/en": ("example.com", "/en", "com/"),
    "https://badexample.com/en/": ("badexample.com", "/en/", "com/"),
    "https://example.com?to=http://a.net/es/": ("example.com", "", None),
    "https://example.com:80/en/": ("example.com:80", "/en/", None),
    "http://É.net/es/a\nb": ("É.net", "/es/a\nb", "net/es/"),
    "http://example.net/de/es/": ("example.net", "/de/es/", None),
    f"http://{LONG_HOST}{LONG_PATH}": (LONG_HOST, LONG_PATH, "net/fr/"),
    "file:///es/": ("", "/es/", None),
    "example.com/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def run_url_filter(spark, pages, rules, **options):
    pages_schema = "page_id long, url string, host string, rule string"
    return evaluate_urls(
        spark.createDataFrame(
            [(*page, "extra", "extra") for page in pages], pages_schema
        ),
        spark.createDataFrame(rules, "host string, path string, verdict string"),
        **options,
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_longest_matching_rule_takes_precedence(spark, as_if_huge, broadcast_bytes):
    verdicts = {host + path: verdict for host, path, verdict in RULES}
    pages = [(page_id, url) for url in CASES for page_id in (1, None, None)]
    expected = [
        (page_id, *CASES[url], verdicts.get(CASES[url][2], "allow"))
        for page_id, url in pages
    ]
    with settings(spark, {"spark.loanbook.maxBroadcastBytes": broadcast_bytes}):
        assert_same_rows(run_url_filter(spark, pages, RULES), expected)


def test_conflicting_rules_and_null_rule_fields(spark):
    rules = [
        ("A.org", "/x", "allow"),
        ("a.org", "/x", "block"),
        ("org", "/y/z", "block"),
    ]
    rules += [("b.org", "/y", "allow"), ("c.org", None, "allow"), (None, "/", "allow")]
    rules += [("d.org", "/", None)]
    urls = ["s://a.org/xyz", "s://b.org/y/z", "s://c.org", "s://d.org/"]
    assert collect_tuples(
        run_url_filter(spark, enumerate(urls), rules, default="block"),
        "rule",
        "verdict",
    ) == [
        (None, "block"),
        ("a.org/x", "block"),
        ("b.org/y", "allow"),
        ("c.org", "allow"),
    ]


def test_hash_prefix_collision_does_not_match(spark):
    hosts_by_hash_prefix = {}
    for host in (f"h{n}.org" for n in count()):
        colliding_host = hosts_by_hash_prefix.setdefault(
            hashlib.sha256(f"{host}#/".encode()).digest()[:4], host
        )
        if colliding_host != host:
            break
    pages = [(1, f"s://{host}/"), (2, f"s://{colliding_host}/")]
    report_df = run_url_filter(spark, pages, [(host, "/", "block")])
    assert collect_tuples(report_df, "page_id", "verdict") == [
        (1, "block"),
        (2, "allow"),
    ]


def test_empty_tables(spark):
    assert run_url_filter(spark, [], RULES).collect() == []
    assert collect_tuples(
        run_url_filter(spark, [(1, "s://a.org/")], []), "rule", "verdict"
    ) == [(None, "allow")]


def test_named_query_on_sample_data(spark, sample_data):
    result_df = queries.url_verdicts(spark, sample_data)
    assert_matches_corpus_sql(result_df, sample_data, sql.URL_VERDICTS)
