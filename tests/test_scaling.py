"""Tests for the data skew utilities, checked against brute-force results."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from loanbook.scaling.components import connected_components
from loanbook.scaling.joins import IdSet
from loanbook.scaling.numbering import add_global_row_number
from loanbook.scaling.slices import (
    running_max,
    running_min,
    running_sum,
    slice_hot_keys,
)
from tests.helpers import settings, collect_tuples, values


@pytest.fixture(scope="module")
def rows():
    """Return (key, position, tie-breaker, value) rows with a hot key, a hot null key and null positions."""
    rng = Random(2)
    return [
        (
            rng.choice([1, None, rng.randrange(50)]),
            rng.choice([None, *range(30)]),
            row_id,
            rng.choice([None, None, rng.randrange(-99, 99)]),
        )
        for row_id in range(600)
    ]


@pytest.fixture
def table(spark, rows):
    return spark.createDataFrame(
        rows, "key long, position long, number long, value long"
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_running_aggregates_match_brute_force(
    as_if_huge, table, rows, keys, descending
):
    value_col = col("value")
    sliced = slice_hot_keys(table, keys, ["position", "number"]).running(
        descending=descending,
        total=running_sum(value_col),
        lowest=running_min(value_col),
        highest_before=running_max(value_col).before_current_row(),
    )
    assert sliced.cuts is not None

    values_by_key, expected = defaultdict(list), []
    sorted_rows = sorted(
        rows, key=lambda row: (row[1] is not None, row[1:3]), reverse=descending
    )
    for row in sorted_rows:
        window_values = values_by_key[row[0] if keys else None]
        preceding_max = max(window_values, default=None)
        window_values += [] if row[3] is None else [row[3]]
        total = sum(window_values) if window_values else None
        expected.append(
            (row[2], total, min(window_values, default=None), preceding_max)
        )
    assert collect_tuples(
        sliced.rows, "number", "total", "lowest", "highest_before"
    ) == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_sliced_join_matches_regular_join(as_if_huge, table, how):
    key_counts_df = table.groupBy("key").count().filter("count > 4")
    joined_df = slice_hot_keys(table, ["key"], ["number"]).join(key_counts_df, how)
    assert collect_tuples(joined_df) == collect_tuples(
        table.join(key_counts_df, "key", how)
    )


def test_only_hot_key_is_split_into_small_slices(spark):
    skewed_df = spark.range(3_000_000).selectExpr(
        "if(id % 3 = 0, -1, id div 30) AS key", "id"
    )
    sliced = slice_hot_keys(skewed_df, ["key"], ["id"])
    max_slice_size = (
        sliced.frame.groupBy(*sliced.slice_keys).count().agg(F.max("count")).first()[0]
    )
    assert values(sliced.cuts, "key") == [-1]
    assert max_slice_size < 3_000_000 / 10


def test_global_row_numbers_follow_sort_order_across_partitions(spark, table, rows):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_global_row_number(
            table.withColumn("rank", -col("number")), ["rank"], "line"
        )
        numbered_rows = numbered_df.select(
            "line", "number", spark_partition_id()
        ).collect()
    assert [row[:2] for row in numbered_rows] == list(
        enumerate(reversed(range(len(rows))), start=1)
    )
    assert len({row[2] for row in numbered_rows}) > 1


def test_connected_components_of_long_chain_star_and_small_cycles(spark):
    nodes = Random(3).sample(range(-(10**6), 10**6), 1300)
    chain = nodes[:1000]
    star = nodes[1000:1290]
    ring = nodes[1290:1297]
    pair, self_loop = nodes[1297:1299], nodes[1299:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        *pairwise(ring + ring),
        *pairwise(pair + pair),
        *pairwise(self_loop + self_loop),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    members = defaultdict(list)
    for node, component in collect_tuples(components_df):
        members[component].append(node)
    assert sorted(members.values()) == sorted(
        map(sorted, (chain, star, ring, pair, self_loop))
    )
    assert all(component in group for component, group in members.items())


@pytest.mark.parametrize(("listed", "broadcast"), [(1000, 1000), (10, 1000), (10, 10)])
def test_id_set_is_materialized_and_never_rereads_source(
    spark, tmp_path, listed, broadcast
):
    ids = [-(2**63), *range(-50, 300, 7), 2**63 - 1]
    source_path = tmp_path / "ids.csv"
    source_path.write_text("\n".join(map(str, ids * 2)))
    limits = {
        "spark.loanbook.maxListedIds": listed,
        "spark.loanbook.maxBroadcastIds": broadcast,
    }
    with settings(spark, limits):
        id_set = IdSet.of(spark.read.csv(str(source_path), "id long"), "id")
    source_path.write_text("1\n2")
    df = spark.createDataFrame([(value,) for value in {*ids, *range(400)}], "id long")
    assert values(id_set.pick(df), "id") == values(id_set.ids, "id") == ids
