"""Join helpers that choose a strategy from measured sizes rather than optimizer estimates."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, shiftright

from loanbook.sources.folders import materialize

# Spark config keys and their defaults.
MAX_LISTED_IDS = ("spark.loanbook.maxListedIds", "1000")
MAX_BROADCAST_IDS = ("spark.loanbook.maxBroadcastIds", "2000000")

_SCAN_RANGES = 32
_TERMS_PER_CONDITION = 500


@dataclass(frozen=True)
class IdSet:
    """A materialized set of integer ids of known size, used to filter much larger tables.

    Up to ``MAX_LISTED_IDS`` ids are pushed down as an ``IN`` list, which skips most of a sorted
    table. Larger sets push down range predicates and then use a semi join: a broadcast join if
    ``is_small``, otherwise a regular join, which lets Spark apply its skew handling to hot ids.
    """

    ids: DataFrame
    is_small: bool
    span: int
    listed: tuple[int, ...] | None

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Self:
        """Snapshot a column's distinct non-null values, unaffected by later source changes."""
        conf = df.sparkSession.conf
        ids = materialize(df.select(col(column).cast("long")).dropna().distinct())
        id_count, min_id, max_id = ids.select(
            count("*"), F.min(column), F.max(column)
        ).first()
        use_in_list = id_count <= int(conf.get(*MAX_LISTED_IDS))
        return cls(
            ids,
            is_small=id_count <= int(conf.get(*MAX_BROADCAST_IDS)),
            span=max_id - min_id + 1 if id_count else 0,
            listed=_collect_ids(ids) if use_in_list else None,
        )

    @property
    def column(self) -> str:
        return self.ids.columns[0]

    @property
    def is_empty(self) -> bool:
        return self.span == 0

    def pick(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows whose id is in this set, matching the column by name."""
        if self.listed is not None:
            return self.prune(df)
        ids = broadcast(self.ids) if self.is_small else self.ids
        return self.prune(df).join(ids, self.column, "semi")

    def prune(self, df: DataFrame) -> DataFrame:
        """Return a superset of ``pick``, using only a filter that supports data skipping."""
        return df.filter(self._scan_filter)

    def sql_conditions(self) -> list[str]:
        """Return mutually exclusive SQL predicates that cover all ids, for database reads.

        Small sets use ``IN`` lists; larger sets use a bounded number of ranges.
        """
        if self.is_small:
            values = self.listed or _collect_ids(self.ids)
            terms, template, separator = (
                list(map(str, values)),
                f"{self.column} IN ({{}})",
                ", ",
            )
        else:
            max_ranges = int(self.ids.sparkSession.conf.get(*MAX_BROADCAST_IDS))
            terms, template, separator = (
                self._ranges(max(max_ranges, _SCAN_RANGES)),
                "({})",
                " OR ",
            )
        offsets = range(0, len(terms), _TERMS_PER_CONDITION)
        chunks = (
            separator.join(terms[start : start + _TERMS_PER_CONDITION])
            for start in offsets
        )
        return list(map(template.format, chunks)) or ["1 = 0"]

    @cached_property
    def _scan_filter(self) -> str:
        """Build the pushdown predicate. Ranges align to coarse buckets, so successive polls
        usually produce the same filter and hit Spark's codegen cache."""
        if self.listed is not None:
            return f"{self.column} IN ({', '.join(f'{n}L' for n in self.listed) or 'NULL'})"
        shift = (self.span // _SCAN_RANGES).bit_length()
        buckets = _collect_ids(
            self.ids.select(shiftright(self.column, shift)).distinct()
        )
        lows = [bucket << shift for bucket in buckets if bucket - 1 not in buckets]
        highs = [
            ((bucket + 1) << shift) - 1
            for bucket in buckets
            if bucket + 1 not in buckets
        ]
        return " OR ".join(
            map(f"{self.column} BETWEEN {{}} AND {{}}".format, lows, highs)
        )

    def _ranges(self, max_ranges: int) -> list[str]:
        bucket = floor(col(self.column) / (self.span / (max_ranges - 1)))
        bounds = (
            self.ids.groupBy(bucket)
            .agg(F.min(self.column), F.max(self.column))
            .collect()
        )
        return [
            f"{self.column} BETWEEN {low} AND {high}" for _, low, high in sorted(bounds)
        ]


def _collect_ids(ids: DataFrame) -> tuple[int, ...]:
    return tuple(sorted(value for (value,) in ids.collect()))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join on shared key columns, using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def materialize_and_broadcast(df: DataFrame) -> DataFrame:
    """Collect a DataFrame that is known to be small and return it with a broadcast hint."""
    # Arrow rejects a null struct that has a non-nullable field.
    df = df.select(*(col(name).cast(dtype) for name, dtype in df.dtypes))
    return broadcast(df.sparkSession.createDataFrame(df.toArrow(), df.schema))
