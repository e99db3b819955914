"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the member of its neighbourhood with the lowest hash. The
graph shrinks by a constant factor regardless of its shape, so the iteration count is logarithmic
even for a long chain. Every iteration is materialized to shared storage, so losing an executor
recomputes only part of one iteration, and Spark can split join partitions skewed by a hub node.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from loanbook.sources.folders import materialize, temporary_work_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``(node, component)`` row for every node in the edge list ``(a, b)``.

    The component id is the id of an arbitrary node in that component.
    """
    with temporary_work_folder(edges.sparkSession, "components") as work_dir:
        edges = materialize(edges.select("a", "b"), work_dir)
        merge_history = []
        while not merge_history or not edges.isEmpty():
            merges = materialize(
                _merge_into_lowest_neighbour(edges, seed=len(merge_history)), work_dir
            )
            edges = materialize(_contract_edges(edges, merges), work_dir)
            merge_history.append(merges)
        return materialize(_compose_merges(merge_history))


def _merge_into_lowest_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    hash_a = xxhash64(lit(seed), "a")
    hash_b = xxhash64(lit(seed), "b")
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("lower_end"),
        least(hash_a, hash_b).alias("draw"),
    )
    return endpoints.groupBy("node").agg(min_by("lower_end", "draw").alias("component"))


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    return (
        edges.join(merges.toDF("a", "new_a"), "a")
        .join(merges.toDF("b", "new_b"), "b")
        .filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )


def _compose_merges(merge_history: list[DataFrame]) -> DataFrame:
    """Compose the per-iteration mappings into final labels, from the last (smallest) to first."""
    labels = merge_history[-1]
    for merges in reversed(merge_history[:-1]):
        labels = merges.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels
