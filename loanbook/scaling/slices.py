"""Running aggregates and joins that stay parallel under data skew.

A window function sends all rows of a key to one task. This module first splits each hot key into
slices, which are contiguous ranges of the sort order. The window runs per slice, and its result is
merged with the aggregate of the preceding slices. Slice boundaries affect only the distribution of
work, never the results. Without hot keys, the plan is a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from loanbook.scaling.joins import null_safe_join, materialize_and_broadcast
from loanbook.sources.folders import materialize

# Spark config key and default for the average slice size.
ROWS_PER_SLICE = ("spark.loanbook.rowsPerSlice", "50000")

# These limits bound the broadcast size. Once they are reached, slices exceed the configured size.
BOUNDARIES_PER_SHUFFLE_PARTITION = 16
MAX_BOUNDARIES = 16_383

_SLICE = "_slice"
_CUTS = "_cuts"
_HOT = "_hot"
_POSITION = "_position"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of ``value``. ``merge`` combines two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    includes_current_row: bool = True

    def before_current_row(self) -> Self:
        return replace(self, includes_current_row=False)


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


@dataclass(frozen=True)
class SlicedFrame:
    """Rows partitioned by ``keys`` and ordered by ``order``, with hot keys split into slices.

    Attributes:
        frame: the input rows, plus helper columns if any key is hot.
        cuts: one row per hot key, with the boundaries at which new slices start.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_SLICE, _HOT)

    @property
    def slice_keys(self) -> tuple[str, ...]:
        """The columns of ``frame`` that identify a slice."""
        return self.keys if self.cuts is None else (*self.keys, _HOT, _SLICE)

    def running(
        self, *, descending: bool = False, **aggregates: RunningAggregate
    ) -> Self:
        """Add one column per running aggregate, computed per key in sort order."""
        direction = desc if descending else asc
        window = Window.partitionBy(*self.slice_keys).orderBy(
            *map(direction, self.order)
        )

        def aggregate_within_slice(agg: RunningAggregate) -> Column:
            frame_end = Window.currentRow if agg.includes_current_row else -1
            running_window = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return agg.aggregate(agg.value).over(running_window)

        df = self.frame.withColumns(
            {name: aggregate_within_slice(agg) for name, agg in aggregates.items()}
        )
        if self.cuts is not None:
            preceding_totals = self._totals_of_earlier_slices(aggregates, direction)
            merged_cols = {
                name: agg.merge(col(name), col("_carried")[name])
                for name, agg in aggregates.items()
            }
            df = null_safe_join(df, preceding_totals, self.slice_keys, "left")
            df = df.withColumns(merged_cols).drop("_carried")
        return replace(self, frame=df)

    def spread(self, other: DataFrame) -> DataFrame:
        """Replicate each row of ``other`` once per slice of its key, to join on ``slice_keys``."""
        if self.cuts is None:
            return other
        slice_ids = sequence(lit(0), coalesce(array_size(_CUTS), lit(0)))
        return null_safe_join(other, self.cuts, self.keys, "left").select(
            *other.columns,
            col(_CUTS).isNotNull().alias(_HOT),
            explode(slice_ids).alias(_SLICE),
        )

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner or left join with a DataFrame that has one row per key.

        Spark's skew join optimization does not apply when the other side is an aggregation on the
        join key. Joining per slice handles the skew in that case too.
        """
        return self.frame.join(self.spread(lookup_df), list(self.slice_keys), how).drop(
            _SLICE, _HOT
        )

    def _totals_of_earlier_slices(
        self,
        aggregates: dict[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        """Aggregate each hot slice's preceding slices, giving under ``2 * MAX_BOUNDARIES`` rows."""
        slice_totals = (
            self.frame.filter(_HOT)
            .groupBy(*self.slice_keys)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(direction(_SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        preceding_totals = [
            agg.aggregate(col(name)).over(preceding_window).alias(name)
            for name, agg in aggregates.items()
        ]
        return materialize_and_broadcast(
            slice_totals.select(
                *self.slice_keys, struct(*preceding_totals).alias("_carried")
            )
        )


def slice_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *, costly: bool = False
) -> SlicedFrame:
    """Detect keys with too many rows for one task and split them into ordered slices.

    With no ``keys``, the whole table is treated as one hot key. Each call to ``running`` rereads
    the rows of hot keys, so the input must not change between reads. Set ``costly`` to materialize
    an expensive input first.
    """
    boundaries_df = _sample_slice_boundaries(df, keys, order_by)
    arrow_boundaries = boundaries_df.toArrow()
    if not arrow_boundaries.num_rows:
        return SlicedFrame(df, tuple(keys), tuple(order_by), cuts=None)
    boundaries_df = broadcast(
        df.sparkSession.createDataFrame(arrow_boundaries, boundaries_df.schema)
    )
    if costly:
        df = materialize(df)
    if keys:
        sliced_df = null_safe_join(df, boundaries_df, keys, "left")
    else:
        sliced_df = df.withColumn(_CUTS, boundaries_df.scalar())
    sliced_df = _assign_slice_ids(
        sliced_df, order_by, most_cuts=max(map(len, arrow_boundaries[_CUTS]))
    )
    return SlicedFrame(sliced_df, tuple(keys), tuple(order_by), boundaries_df)


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Sample the lowest-hash rows as boundaries, so each key is split in proportion to its size.

    Candidates are first rebalanced into full partitions, so each emits only its lowest hashes.
    """
    conf = df.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    hash_threshold = 2**64 // int(conf.get(*ROWS_PER_SLICE)) - 2**63 - 1
    row_hash = xxhash64(*keys, *order_by)
    boundaries_df = (
        df.filter(row_hash <= hash_threshold)
        .select(*keys, *order_by)
        .hint("rebalance")
        .orderBy(row_hash)
        .limit(min(num_partitions * BOUNDARIES_PER_SHUFFLE_PARTITION, MAX_BOUNDARIES))
        .groupBy(*keys)
        .agg(sort_array(collect_set(struct(*order_by))).alias(_CUTS))
    )
    # Any key may be sampled once by chance; only hot keys are sampled repeatedly.
    return boundaries_df.filter(size(_CUTS) > 1) if keys else boundaries_df


def _assign_slice_ids(
    df: DataFrame, order_by: Sequence[str], most_cuts: int
) -> DataFrame:
    """Assign each row a slice id by binary search, unrolled to stay within Spark codegen."""
    df = df.withColumns(
        {_HOT: col(_CUTS).isNotNull(), _POSITION: struct(*order_by), _SLICE: lit(0)}
    )
    for bit in reversed(range(max(most_cuts, 1).bit_length())):
        step = 2**bit
        reached_boundary = get(_CUTS, col(_SLICE) + (step - 1)) <= col(_POSITION)
        df = df.withColumn(
            _SLICE, col(_SLICE) + when(reached_boundary, step).otherwise(0)
        )
    return df.drop(_CUTS, _POSITION)
