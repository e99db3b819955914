"""Tests for SimHash fingerprints and near-duplicate grouping against a brute-force reference."""

import random
from itertools import combinations

import pytest
import xxhash

from loanbook.llm import queries
from loanbook.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    group_fingerprints,
    group_near_duplicates,
)
from tests.helpers import read_table, collect_tuples
from tests.llm.corpora import (
    documents,
    generate_overlapping_rows,
    generate_text,
    assert_same_rows,
)


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = [
        column.count("1") for column in zip(*(f"{value:064b}" for value in hashes))
    ]
    return sum(
        1 << (63 - pos)
        for pos, n_ones in enumerate(bit_counts)
        if 2 * n_ones > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            fingerprints[a] ^ fingerprints[b]
        ).bit_count() <= max_distance and components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {doc_id: min(component) for doc_id, component in components.items()}


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_fingerprints_match_reference(spark):
    rows = generate_overlapping_rows(1) + [(900, "ÉA b"), (901, "A\u00a0b C\x0bd e")]
    rows.append((902, generate_text(1, 70_000)))
    expected = [(doc_id, to_signed_int64(simhash(text))) for doc_id, text in rows]
    assert_same_rows(
        compute_fingerprints(documents(spark, rows)).drop("text_hash"), expected
    )


@pytest.mark.parametrize(("distance", "max_bucket"), [(0, 64), (2, 64), (2, 4), (3, 8)])
def test_oversized_buckets_preserve_connected_components(
    spark, as_if_huge, distance, max_bucket
):
    rng = random.Random(distance)
    hashes = [rng.getrandbits(64) for _ in range(3)] + [0, 2**64 - 1]
    while len(hashes) < 400:
        flipped_bits = rng.sample(range(64), rng.randint(0, 5))
        base_hash = rng.choice(hashes[: rng.choice([5, len(hashes)])])
        hashes.append(base_hash ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = dict(zip(rng.sample(range(1000), len(hashes)), hashes, strict=True))
    fingerprints_df = spark.createDataFrame(
        [
            (doc_id, doc_id, to_signed_int64(value))
            for doc_id, value in fingerprints.items()
        ],
        "doc_id long, text_hash long, fingerprint long",
    )
    groups_df = group_fingerprints(fingerprints_df, distance, max_bucket)
    assert_same_rows(
        groups_df.select("doc_id", "component_id"),
        brute_force_components(fingerprints, distance).items(),
    )


def test_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 200) for seed in range(3))
    rows = [
        (4, text_a, "b"),
        (4, text_a, "a"),
        (4, f"{text_a} "),
        (9, text_a),
        (None, text_a),
    ]
    rows += [
        (None, text_b, None),
        (None, text_b, None),
        (6, text_c),
        (7, None),
        (8, ""),
        (3, " "),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.schema.simpleString() == docs.schema.simpleString()
    assert [
        (doc_id, text.strip())
        for doc_id, text in collect_tuples(deduped_df, "doc_id", "text")
    ] == [
        (None, text_b),
        (3, ""),
        (4, text_a),
        (6, text_c),
    ]
    groups_df = (
        group_near_duplicates(docs).select("component_id", "component_size").distinct()
    )
    assert collect_tuples(groups_df) == [(None, 2), (3, 3), (4, 5), (6, 1)]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_named_query_on_sample_data(spark, sample_data):
    fingerprints = {
        row["doc_id"]: simhash(row["text"])
        for row in read_table(sample_data, "documents")
    }
    component_ids = brute_force_components(fingerprints, 2)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(queries.near_duplicates(spark, sample_data), expected)
