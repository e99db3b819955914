"""Tests for De Bruijn substring deduplication against a brute-force reference."""

import random

import pytest

from loanbook.llm import queries, sql
from loanbook.llm.repeated_passages import remove_repeated_passages
from tests.helpers import collect_by_key, values
from tests.llm.corpora import (
    assert_matches_corpus_sql,
    documents,
    generate_overlapping_rows,
    generate_text,
)


def brute_force_repeated_passages(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        results[doc_id, text] = (
            doc_id,
            len(words),
            sorted(removed_positions),
            remaining_words,
        )
    return [results[row] for row in rows]


def assert_matches_brute_force(spark, rows, window=20):
    results = remove_repeated_passages(documents(spark, rows), window).collect()
    actual = [
        (
            doc_id,
            n_words,
            [pos for span in spans for pos in range(*span)],
            deduped.encode().split(),
        )
        for doc_id, n_words, spans, deduped in results
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_repeated_passages(rows, window), key=repr
    )


@pytest.mark.parametrize(("seed", "window"), [(1, 20), (2, 2), (3, 7)])
def test_matches_brute_force(spark, seed, window):
    assert_matches_brute_force(spark, generate_overlapping_rows(seed), window)


def test_graph_with_many_branches_and_cycles(spark, as_if_huge):
    rng = random.Random(5)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(80)]
    assert_matches_brute_force(spark, rows, window=11)


def test_null_ids_duplicate_ids_and_long_text(spark):
    shared_text = generate_text("shared", 30)
    long_text = generate_text("long", 60_000)
    rows = [
        (5, shared_text),
        (5, shared_text),
        (None, shared_text),
        (7, long_text),
        (8, long_text[200_000:]),
    ]
    assert_matches_brute_force(spark, [*rows, (9, "z " * 100_000)])


def test_deduplicates_passage_across_texts_with_same_id(spark):
    shared_text = generate_text("shared", 25)
    result_df = remove_repeated_passages(
        documents(spark, [(1, f"x {shared_text}"), (1, f"y {shared_text}")])
    )
    assert sorted(len(deduped.split()) for deduped in values(result_df, "kept")) == [
        1,
        26,
    ]


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "one two three"), (2, " Title\n\none  two\tthree\nend\u00a0here\n")]
    rows_by_id = collect_by_key(
        remove_repeated_passages(documents(spark, rows), window=3), "doc_id"
    )
    assert rows_by_id[2].kept == " Title\n\nend\u00a0here\n"


def test_empty_input(spark):
    assert_matches_brute_force(spark, [])


def test_named_query_on_sample_data(spark, sample_data):
    result_df = queries.repeated_passages(spark, sample_data)
    assert_matches_corpus_sql(result_df, sample_data, sql.REPEATED_PASSAGES)
