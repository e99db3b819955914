"""Tests for text statistics against brute force, and for host filtering on synthetic sites."""

import random
import re
from collections import Counter

import pytest

from loanbook.llm import queries
from loanbook.llm.quality_rules import (
    STATISTICS,
    drop_low_quality,
    fit_beta_prior,
    evaluate_quality,
)
from tests.helpers import collect_by_key, read_table, collect_tuples
from tests.llm.corpora import (
    documents,
    generate_overlapping_rows,
    generate_text,
    assert_same_rows,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_stats(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def site(host, n_passing, n_failing):
    return [(None, generate_text(n, 40), host) for n in range(n_passing)] + [
        (None, "too short", host)
    ] * n_failing


def test_statistics_match_brute_force(spark):
    long_text = generate_text("long", 50_000)
    rows = (
        generate_overlapping_rows(1)
        + [(None, "x\n\n \n \nx\nx\r\n😀\u00a0<b>\n😀\u00a0<b>")] * 2
    )
    rows += [
        (901, f"{long_text} {long_text[:5000]}"),
        (902, "a b c d e " * 2),
        (903, "\u2028\n\u2028"),
    ]
    report_df = evaluate_quality(documents(spark, rows)).select(
        "doc_id", *STATISTICS, "base_failed"
    )
    assert_same_rows(
        report_df, [(doc_id, *compute_expected_stats(text)) for doc_id, text in rows]
    )


def test_drops_large_failing_host_but_smoothing_keeps_small_one(spark, as_if_huge):
    rows = [row for n in range(30) for row in site(f"fine{n}", 18, n % 3)]
    rows += site("spam", 50, 350) + site("unlucky", 1, 2) + site(None, 1, 30)
    docs = documents(spark, rows)
    hosts = (
        evaluate_quality(docs)
        .select("host", "host_failure_rate", "host_kept")
        .distinct()
    )
    hosts = collect_by_key(hosts, "host")
    assert [host for host, row in hosts.items() if not row.host_kept] == ["spam"]
    assert 0.1 < hosts["unlucky"].host_failure_rate < 0.5
    assert hosts["spam"].host_failure_rate == pytest.approx(350 / 400, abs=0.02)
    assert hosts[None].host_failure_rate is None

    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    counts_by_source = Counter(
        source for (source,) in collect_tuples(filtered_df, "source")
    )
    assert counts_by_source == {f"fine{n}": 18 for n in range(30)} | {
        "unlucky": 1,
        None: 1,
    }


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng, hosts = random.Random(1), []
    for _ in range(4000):
        n_docs, failure_rate = rng.randint(1, 60), rng.betavariate(2, 8)
        hosts.append((n_docs, sum(rng.random() < failure_rate for _ in range(n_docs))))
    prior = fit_beta_prior(
        spark.createDataFrame(hosts, "documents long, failures long")
    )
    assert prior == pytest.approx((2, 8), rel=0.2)


def test_keeps_single_host_at_failure_threshold(spark):
    assert drop_low_quality(documents(spark, site("only", 4, 4))).count() == 4


def test_empty_input(spark):
    assert drop_low_quality(documents(spark, [])).collect() == []


def test_named_query_on_sample_data(spark, sample_data):
    docs = read_table(sample_data, "documents")
    expected_stats = [
        (row["doc_id"], *compute_expected_stats(row["text"])) for row in docs
    ]
    report_df = queries.quality_verdicts(spark, sample_data).drop(
        "host", "host_failure_rate"
    )
    assert_same_rows(report_df, [(*row, not row[-1]) for row in expected_stats])
