"""Tests for winnowing-based decontamination against a brute-force n-gram search."""

import random
import re

import pytest

from loanbook.llm import queries, sql
from loanbook.llm.decontamination import build_contamination_report, drop_contaminated
from tests.helpers import settings, values
from tests.llm.corpora import assert_matches_corpus_sql, documents, generate_text


def items(spark, rows):
    return spark.createDataFrame(
        [(*row, 1) for row in rows], "item_id long, text string, mark int"
    )


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(rows, benchmark, window):
    item_ids_by_ngram = {}
    for item_id, text in benchmark:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), sorted(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def assert_matches_brute_force(spark, rows, benchmark, window=13):
    report = build_contamination_report(
        documents(spark, rows), items(spark, benchmark), window
    ).collect()
    actual = []
    for row in report:
        hit_positions = [pos for span in row.spans for pos in range(*span)]
        assert row.n_hit == len(hit_positions)
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))
        actual.append(
            (row.doc_id, row.n_words, hit_positions, row.item_ids, row.contaminated)
        )
    assert sorted(actual, key=repr) == sorted(
        brute_force_contamination(rows, benchmark, window), key=repr
    )


@pytest.mark.parametrize(
    ("window", "broadcast_bytes"), [(13, 1 << 20), (13, 0), (8, 1 << 20)]
)
def test_matches_items_of_varying_length_with_hash_ties(
    spark, as_if_huge, window, broadcast_bytes
):
    rng = random.Random(window)

    def random_text(n_words):
        return " ".join(
            rng.choices(["a", "A,", "b", "É", "é", "7"], [9, 9, 9, 1, 1, 1], k=n_words)
        )

    benchmark = [(size, random_text(size)) for size in range(4, 30)] + [
        (1, "lone"),
        (2, "7 é"),
        (3, "b7"),
    ]
    rows = [
        (n, f"{random_text(n)}-{rng.choice(benchmark)[1]}\n{random_text(n % 3)}")
        for n in range(90)
    ]
    with settings(spark, {"spark.loanbook.maxBroadcastBytes": broadcast_bytes}):
        assert_matches_brute_force(spark, rows, benchmark, window)


def test_edge_case_rows_and_long_text(spark):
    question = generate_text("question", 30)
    other = generate_text("other", 15)
    benchmark = [
        (10, question),
        (10, question),
        (9, question),
        (None, other),
        (2, None),
        (3, "?"),
    ]
    rows = [
        (1, question),
        (1, question),
        (1, other),
        (None, question),
        (2, None),
        (3, ""),
    ]
    rows += [(4, f"{generate_text(4, 50_000)} {question}"), (5, "no " * 20_000)]
    assert_matches_brute_force(spark, rows, [*benchmark, (4, "no " * 40)])


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    question = " ".join(f"q{n}" for n in range(13))
    docs = documents(
        spark, [(n, question + " filler" * n) for n in (0, 247, 248)] + [(1, None)]
    )
    clean_df = drop_contaminated(docs, items(spark, [(1, question)]))
    assert clean_df.columns == docs.columns
    assert values(clean_df, "doc_id") == [1, 248]


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "some question")])
    assert_matches_brute_force(spark, [(1, "some text")], [])


def test_named_query_on_sample_data(spark, sample_data):
    result_df = queries.benchmark_contamination(spark, sample_data)
    assert_matches_corpus_sql(result_df, sample_data, sql.BENCHMARK_CONTAMINATION)
