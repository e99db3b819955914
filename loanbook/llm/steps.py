"""Helpers for materializing intermediate results and for joining on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
)

from loanbook.sources.folders import materialize

# Session config key and its default value.
MAX_BROADCAST_BYTES_CONF = ("spark.loanbook.maxBroadcastBytes", str(32 << 20))

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_OVERHEAD_BYTES = 32
_BITMAP_WORDS = 1 << 20


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its upstream shuffle files.

    A job built from such steps only needs enough scratch disk for its largest step rather than for
    all steps combined, and losing an executor only recomputes part of the current step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, folder)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def total(df: DataFrame, column: Column | str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_group_count(df: DataFrame, total_size: int, size_per_group: int) -> int:
    """Return a hash group count that targets ``size_per_group`` and leaves no partition idle."""
    return max(total_size // size_per_group, 3 * get_shuffle_partitions(df))


def group_round_robin(df: DataFrame, group_col: str) -> GroupedData:
    """Group by consecutive integer ids, assigned to partitions round-robin rather than by hash."""
    return df.repartitionById(get_shuffle_partitions(df), group_col).groupBy(group_col)


def broadcast_if_small(df: DataFrame, variable_bytes: Column | int = 0) -> DataFrame:
    """Measure ``df`` and add a broadcast hint if it is small; otherwise a join shuffles it.

    ``variable_bytes`` is the size of a row's strings and arrays.
    """
    return broadcast(df) if _is_broadcastable(df, variable_bytes) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    variable_bytes: Column | int,
    spread_by: Sequence[str],
    folder: str | None = None,
) -> DataFrame:
    """Inner join a large DataFrame to a materialized lookup table of any size on a hashed ``key``.

    A small lookup table is broadcast. For a larger one, only a fixed-size bitmap of its keys is
    broadcast, which filters out most unmatched rows before the shuffle. The remaining rows go
    through a salted join.
    """
    if _is_broadcastable(lookup_df, variable_bytes):
        return df.join(broadcast(lookup_df), key)
    candidates = stored(_prefilter_by_bitmap(df, lookup_df, key), folder)
    key_counts = candidates.groupBy(key).agg(count("*").alias("_load"))
    matched_lookup = stored(lookup_df.join(key_counts, key), folder)
    return salted_join(candidates, matched_lookup, [key], "_load", spread_by).drop(
        "_load"
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Inner join ``df`` to a materialized lookup table, salting hot keys to avoid skew.

    ``count_col`` is the column of ``lookup_df`` that holds the row count of each key in ``df``.
    A key that would fill more than half a partition is split across as many salts as it needs, by
    the hash of ``spread_by``. Fewer than two keys per partition can be that large, which bounds
    the size of the broadcast list of hot keys.
    """
    rows_per_salt = total(lookup_df, count_col) // (2 * get_shuffle_partitions(df)) + 1
    n_salts = ceil(col(count_col) / rows_per_salt).cast("int")
    hot_keys = (
        lookup_df.filter(col(count_col) > rows_per_salt)
        .select(*keys, n_salts.alias("_salts"))
        .distinct()
    )
    salt = pmod(F.hash(*spread_by), coalesce("_salts", lit(1)))
    salted_df = df.join(broadcast(hot_keys), list(keys), "left").withColumn(
        "_salt", salt
    )
    replicated_lookup = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_salts").join(replicated_lookup, [*keys, "_salt"]).drop("_salt")
    )


def _is_broadcastable(df: DataFrame, variable_bytes: Column | int) -> bool:
    row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)) + variable_bytes
    return total(df, row_bytes) <= int(
        df.sparkSession.conf.get(*MAX_BROADCAST_BYTES_CONF)
    )


def _prefilter_by_bitmap(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key has the same low-order bits as some key in ``lookup_df``."""
    word_index = pmod(shiftright(key, 6), _BITMAP_WORDS).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key, 64).cast("int")
    )
    bitmap = lookup_df.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    joined = df.select("*", word_index).join(broadcast(bitmap), "_word")
    return joined.filter(col("_bits").bitwiseAND(bit_mask) != 0).drop("_word", "_bits")
