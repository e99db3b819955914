"""Tests for the join helpers and anchor search used by the corpus operators."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import (
    array_distinct,
    greatest,
    lit,
    size,
    spark_partition_id,
    xxhash64,
)

from loanbook.llm.anchors import find_shared_anchors
from loanbook.llm.steps import broadcast_if_small, lookup_join, salted_join
from tests.helpers import get_executed_plan, settings, collect_tuples, values


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_huge):
    skewed_df = spark.range(30_000).select(
        "id", greatest("id", lit(10_000)).alias("key")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        joined_df = salted_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], "count", ["id"]
        )
        partition_sizes = values(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 3000


def test_broadcasts_only_when_measured_size_is_within_limit(spark, as_if_huge):
    lookup_df = spark.range(100)
    with settings(spark, {"spark.loanbook.maxBroadcastBytes": "10000"}):
        plans = [
            get_executed_plan(
                spark.range(1000).join(broadcast_if_small(lookup_df, row_bytes), "id")
            )
            for row_bytes in (0, 500)
        ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_large_lookup_join_prefilters_rows_and_spreads_hot_key(
    spark, as_if_huge, output
):
    # A third of the rows share one hot key, 99 more rows have a match, and the rest are unmatched.
    skewed_df = spark.range(30_000).select(
        "id", xxhash64(greatest("id", lit(9999))).alias("key")
    )
    lookup_df = spark.range(9999, 10_099).select(xxhash64("id").alias("key"))
    no_broadcast_conf = {
        "spark.loanbook.maxBroadcastBytes": "0",
        "spark.sql.shuffle.partitions": "20",
    }
    with settings(spark, no_broadcast_conf):
        joined_df = lookup_join(skewed_df, lookup_df, "key", 0, ["id"], output)
        row_partitions = collect_tuples(joined_df, "id", spark_partition_id())
    assert joined_df.columns == ["key", "id"]
    assert [row_id for row_id, _ in row_partitions] == list(range(10_099))
    assert max(Counter(partition for _, partition in row_partitions).values()) < 2500
    assert spark.read.parquet(f"{output}/*").count() < 10_300


def test_finds_hot_anchor_in_every_text_containing_it(spark):
    def extract_anchors(text):
        return np.array([0, *map(int, text.split())], np.uint64)

    # Every text has anchor 0 and one unique anchor; the first and last texts also share anchor 1.
    rows = [(n, b"%d %d" % (n + 10, 1 if n in (0, 199) else 0)) for n in range(200)]
    texts_df = spark.createDataFrame(rows, "text_hash long, text binary").repartition(
        40, "text_hash"
    )
    shared_anchors_df = find_shared_anchors(texts_df, extract_anchors, text_bytes=10**9)
    anchor_counts = collect_tuples(
        shared_anchors_df, "text_hash", size(array_distinct("shared"))
    )
    assert anchor_counts == [(n, 2 if n in (0, 199) else 1) for n in range(200)]
