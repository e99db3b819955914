"""Tests for suffix-array deduplication against a brute-force reference."""

import hashlib
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanbook.llm import queries
from loanbook.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from loanbook.llm.repeated_bytes import remove_repeated_bytes
from tests.helpers import read_table
from tests.llm.corpora import (
    documents,
    generate_overlapping_rows,
    generate_text,
    assert_same_rows,
)


def brute_force_repeated_bytes(rows, min_length):
    ranked_docs = [
        (np.inf if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_substring = {}
    for rank, _, text in sorted(ranked_docs, key=lambda row: row[0]):
        for start in range(len(text) - min_length + 1):
            min_rank_by_substring.setdefault(text[start : start + min_length], rank)
    for rank, doc_id, text in ranked_docs:
        spans = []
        for start in range(len(text) - min_length + 1):
            if min_rank_by_substring[text[start : start + min_length]] < rank:
                extends_previous = spans and spans[-1][1] >= start
                spans.append(
                    (spans.pop()[0] if extends_previous else start, start + min_length)
                )
        deduped = bytearray(text)
        for start, end in reversed(spans):
            del deduped[start:end]
        yield doc_id, len(text), spans, bytes(deduped)


def assert_matches_brute_force(spark, rows, min_length=50, **options):
    results = remove_repeated_bytes(
        documents(spark, rows), min_length, **options
    ).collect()
    actual = [
        (doc_id, n_bytes, list(map(tuple, spans)), deduped)
        for doc_id, n_bytes, spans, deduped in results
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_repeated_bytes(rows, min_length), key=repr
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from([1, 2, 257]), max_size=80), st.integers(1, 12))
def test_lcp_array_matches_common_prefixes_capped_at_threshold(content, threshold):
    text = [*content, 0]
    symbols = np.array(text, np.int16)
    suffix_array = build_suffix_array(symbols)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        min(len(commonprefix(pair)), threshold) for pair in zip(suffixes, suffixes[1:])
    ]
    assert build_lcp_array(symbols[suffix_array - 1], threshold).tolist() == [
        0,
        *expected_lcp,
    ]


@pytest.mark.parametrize(("seed", "length"), [(1, 50), (2, 8), (3, 23)])
def test_matches_brute_force(spark, seed, length):
    assert_matches_brute_force(spark, generate_overlapping_rows(seed), length)


def test_splitting_hot_anchors_does_not_change_result(spark, as_if_huge):
    boilerplate = generate_text("notice", 12)
    boilerplate_rows = [
        (1000 + n, f"{generate_text(n, 6)} {boilerplate} {generate_text(-n, 6)}")
        for n in range(1, 80)
    ]
    assert_matches_brute_force(
        spark, generate_overlapping_rows(4) + boilerplate_rows, shard_bytes=100
    )


def test_null_ids_duplicate_ids_and_long_text(spark):
    shared_text = generate_text("shared", 30)
    long_text = generate_text("long", 60_000)
    rows = [
        (5, shared_text),
        (5, shared_text),
        (5, f"{shared_text}!"),
        (None, shared_text),
        (None, f"so {shared_text}"),
    ]
    rows += [
        (7, long_text),
        (8, long_text[200_000:]),
        (9, "z" * 200_000),
        (10, "z" * 50),
        (11, "z" * 49),
    ]
    assert_matches_brute_force(spark, rows)


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text("whole", 40).encode("ascii", "ignore").decode()[:80]
    assert_matches_brute_force(spark, [(1, text[:40]), (2, text[40:]), (3, text)])


def test_empty_input(spark):
    assert_matches_brute_force(spark, [])


def test_named_query_on_sample_data(spark, sample_data):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table(sample_data, "documents")
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in brute_force_repeated_bytes(rows, 50)
    ]
    assert_same_rows(queries.repeated_bytes(spark, sample_data), expected)
