"""Interpolated Kneser-Ney bigram models of ordinary and toxic text, fitted on shared counts.

Independently fitted models would disagree on every rare n-gram that happens to occur in only one
class. Instead, both models start from an n-gram's pooled, discounted count and scale it by a
class-specific factor. An n-gram gets its own factor only if it is significantly associated with
toxic text. Otherwise a bigram backs off to the factor of its last token, and a token to the
unscaled shared count. The test is one-sided because ordinary text should not offset toxic content.

    P(token | history) = (factor * (count - discount) + backoff weight * token weight) / total

A history's backoff weight is the total discount subtracted from its bigrams. A token's weight is
its factor times its continuation probability. All of these are computed in Spark from the full
counts.

An n-gram is packed into one integer, with the predicted token in the lowest ``TOKEN_BITS`` bits.
Tokens are hashed, which bounds the token and history tables regardless of corpus size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    log2,
    shiftright,
    struct,
    when,
)

from loanbook.llm.steps import broadcast_if_small, stored

CLASSES = ("ordinary", "toxic")
TOKEN_BITS = 22
TOKEN_MASK = (1 << TOKEN_BITS) - 1
DISCOUNT = 0.75

# An n-gram is significant if a G-test at the 0.1% level puts its toxic odds above 3x the baseline.
_MIN_ODDS_RATIO = 3.0
_CRITICAL_G = 10.83


@dataclass(frozen=True)
class _LookupTable:
    """Sorted keys with one row of values each, plus a final default row for missing keys."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def collect(cls, df: DataFrame, default: Sequence[float]) -> Self:
        """Collect a bounded DataFrame, a key column followed by value columns, to the driver."""
        keys, *columns = (column.to_numpy() for column in df.toArrow().columns)
        order = np.argsort(keys)
        values = np.vstack([np.column_stack(columns)[order], default])
        return cls(np.append(keys[order], np.iinfo(np.int64).max), values)

    def get(self, query_keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.keys, query_keys)
        return self.values.take(
            np.where(self.keys[indices] == query_keys, indices, -1), axis=0
        )


@dataclass(frozen=True)
class ModelShard:
    """Lookup tables a task needs to score the bigrams where ``bigram % n_parts == number``."""

    number: int
    n_parts: int
    tokens: _LookupTable
    histories: _LookupTable
    bigrams: _LookupTable

    def log_probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return log P(token | history), one column per class; 0 for bigrams in other shards."""
        backoff_weights, totals = np.hsplit(
            self.histories.get(bigrams >> TOKEN_BITS), [1]
        )
        weights = self.bigrams.get(bigrams) + backoff_weights * self.tokens.get(
            bigrams & TOKEN_MASK
        )
        return (
            np.log(weights / totals) * (bigrams % self.n_parts == self.number)[:, None]
        )


@dataclass(frozen=True)
class ClassModels:
    """The ordinary and toxic language models.

    ``bigrams`` stays distributed, with the columns ``gram``, ``seen`` (total count), ``typical``
    (significantly associated with toxic text) and one weight per class.
    """

    tokens: _LookupTable
    histories: _LookupTable
    bigrams: DataFrame

    @classmethod
    def fit(cls, counts_df: DataFrame, work_dir: str) -> Self:
        """Fit both models from materialized ``ordinary`` and ``toxic`` counts, one row per ``gram``."""
        last_token = col("gram").bitwiseAND(TOKEN_MASK).alias("token")
        # A token's continuation count is the number of distinct tokens that precede it.
        tokens_df = counts_df.groupBy(last_token).agg(
            *_class_sums(), count("*").alias("count")
        )
        tokens_df = stored(tokens_df, work_dir)
        *class_totals, n_bigrams, n_tokens = tokens_df.agg(
            *_class_sums(), F.sum("count"), count("*")
        ).first()
        tokens_df = tokens_df.withColumn(
            "inherited", _class_specific_factors(class_totals)
        )

        unseen_prob = (DISCOUNT * n_tokens / n_bigrams if n_tokens else 1) / (
            TOKEN_MASK + 1
        )
        continuation_prob = (col("count") - DISCOUNT) / lit(n_bigrams) + unseen_prob
        weights_df = tokens_df.select(
            "token", *_scale_by_class(continuation_prob, col("inherited"))
        )
        unseen_mass = (TOKEN_MASK + 1 - n_tokens) * unseen_prob
        masses = [
            (seen_mass or 0) + unseen_mass
            for seen_mass in weights_df.agg(*_class_sums()).first()
        ]

        significant_tokens_df = broadcast_if_small(
            tokens_df.select("token", "inherited").dropna()
        )
        bigrams_df = (
            counts_df.select(
                "*", last_token, _class_specific_factors(class_totals).alias("own")
            )
            .join(significant_tokens_df, "token", "left")
            .select(
                "gram",
                _total_count().alias("seen"),
                col("own").isNotNull().alias("typical"),
                *_scale_by_class(
                    _total_count() - DISCOUNT, coalesce("own", "inherited")
                ),
            )
        )
        backoff_weight = DISCOUNT * count("*")
        histories_df = bigrams_df.groupBy(shiftright("gram", TOKEN_BITS)).agg(
            backoff_weight,
            *(
                F.sum(name) + backoff_weight * mass
                for name, mass in zip(CLASSES, masses, strict=True)
            ),
        )
        return cls(
            _LookupTable.collect(weights_df, [unseen_prob, unseen_prob]),
            _LookupTable.collect(histories_df, [1.0, *masses]),
            bigrams_df,
        )

    def parts(self, max_bigrams: int) -> Iterator[ModelShard]:
        """Yield model shards of up to roughly ``max_bigrams`` bigrams, collected one at a time.

        All significant bigrams are included, and the most frequent others fill the remaining
        capacity. A pruned bigram backs off, which lowers both class probabilities by the same
        factor, so their ratio matches that of the unpruned models for any ``max_bigrams``.
        """
        frequency_bucket = when(~col("typical"), floor(4 * log2("seen")))
        bucket_sizes = dict(self.bigrams.groupBy(frequency_bucket).count().collect())
        n_significant = bucket_sizes.pop(None, 0)
        # Use an odd shard count so that the shard assignment depends on both tokens of a bigram.
        n_shards = (n_significant // max_bigrams + 1) | 1
        buckets = sorted(bucket_sizes, reverse=True)
        cumulative_sizes = n_significant + np.cumsum(
            [bucket_sizes[bucket] for bucket in buckets]
        )
        retained_buckets = buckets[
            : np.count_nonzero(cumulative_sizes <= n_shards * max_bigrams)
        ]
        retained_df = self.bigrams.filter(
            col("typical") | frequency_bucket.isin(retained_buckets)
        ).select("gram", *CLASSES)
        for shard_id in range(n_shards):
            bigrams = _LookupTable.collect(
                retained_df.filter(col("gram") % n_shards == shard_id), [0.0, 0.0]
            )
            yield ModelShard(shard_id, n_shards, self.tokens, self.histories, bigrams)


def _total_count() -> Column:
    return col("ordinary") + col("toxic")


def _class_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in CLASSES]


def _scale_by_class(shared_weight: Column, factors: Column) -> list[Column]:
    return [
        (shared_weight * coalesce(factors[name], lit(1.0))).alias(name)
        for name in CLASSES
    ]


def _class_specific_factors(class_totals: Sequence[int | None]) -> Column:
    """Return per-class factors for n-grams significantly associated with toxic text, else null."""
    if not all(class_totals):
        return lit(None).cast("struct<ordinary:double,toxic:double>")
    priors = dict(
        zip(CLASSES, (total / sum(class_totals) for total in class_totals), strict=True)
    )
    threshold = 1 / (1 + priors["ordinary"] / (_MIN_ODDS_RATIO * priors["toxic"]))
    expected = {
        "ordinary": _total_count() * (1 - threshold),
        "toxic": _total_count() * threshold,
    }
    g_statistic = 2 * sum(
        col(c) * log(greatest(c, lit(1)) / expected[c]) for c in CLASSES
    )
    factors = (
        ((col(c) + priors[c] / 2) / (_total_count() + 1 / 2) / priors[c]).alias(c)
        for c in CLASSES
    )
    return when(
        (col("toxic") > expected["toxic"]) & (g_statistic > _CRITICAL_G),
        struct(*factors),
    )
