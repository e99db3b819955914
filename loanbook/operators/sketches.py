"""Distinct counts, heavy hitters and quantiles from mergeable sketches and partial aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    trunc,
    when,
)

from loanbook.functions.outcomes import has_response
from loanbook.operators.portfolio import get_open_portfolio

# 2**14 HLL registers give a standard error of 0.8%; the quantile rank error is at most 0.05%.
HLL_LG_CONFIG_K = 14
QUANTILE_ACCURACY = 2_000

TRAILING_DAYS = 30
HEAVY_HITTER_PERCENT = 1


def estimate_active_loans(
    movements: DataFrame, window_days: int = TRAILING_DAYS
) -> DataFrame:
    """Estimate distinct loans with movements per day and over the trailing ``window_days`` days.

    Movements are scanned once into one HyperLogLog sketch per day; only the sketches are replicated.
    """
    daily_sketches = (
        movements.filter(col("loan_id").isNotNull() & col("op_date").isNotNull())
        .groupBy("op_date")
        .agg(
            count("*").alias("movements"),
            hll_sketch_agg("loan_id", HLL_LG_CONFIG_K).alias("loans"),
        )
    )
    is_same_day = col("days_on") == 0
    return (
        daily_sketches.withColumn(
            "days_on", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("op_date", "days_on").alias("op_date"))
        .agg(
            F.max(when(is_same_day, col("movements"))).alias("movements"),
            F.max(when(is_same_day, hll_sketch_estimate("loans"))).alias("loans_day"),
            hll_sketch_estimate(hll_union_agg("loans")).alias(f"loans_{window_days}d"),
        )
        .filter(col("movements").isNotNull())
    )


def find_heavy_hitter_loans(
    movements: DataFrame, min_percent: float = HEAVY_HITTER_PERCENT
) -> DataFrame:
    """Return the loans that account for at least ``min_percent`` percent of a month's movements.

    The counts are exact, since partial aggregation already reduces a hot key to one row per task.
    """
    monthly_movements = movements.filter(
        col("loan_id").isNotNull() & col("op_date").isNotNull()
    ).select(trunc("op_date", "month").alias("month_start"), "loan_id")
    # One row per calendar month, so the totals are safe to broadcast.
    monthly_totals = monthly_movements.groupBy("month_start").agg(
        count("*").alias("month_movements")
    )
    return (
        monthly_movements.groupBy("month_start", "loan_id")
        .agg(count("*").alias("estimated_movements"))
        .join(broadcast(monthly_totals), "month_start")
        .filter(
            col("estimated_movements") * 100 >= col("month_movements") * min_percent
        )
        .select("month_start", "loan_id", "month_movements", "estimated_movements")
    )


def estimate_delivery_latency(deliveries: DataFrame) -> DataFrame:
    """Estimate median and tail latency per endpoint and day for deliveries with a response."""
    has_timed_response = (
        has_response() & col("elapsed_ms").isNotNull() & col("finished_at").isNotNull()
    )
    finished_date = col("finished_at").cast("date").alias("finished_date")
    return (
        deliveries.filter(has_timed_response)
        .select("delivery_id", "end_point", finished_date, "elapsed_ms")
        .distinct()
        .groupBy("end_point", "finished_date")
        .agg(
            count("*").alias("responses"),
            *_approx_quantiles("elapsed_ms", p50_ms=0.5, p95_ms=0.95, p99_ms=0.99),
            F.max("elapsed_ms").alias("max_ms"),
        )
    )


def estimate_balance_quantiles(loans: DataFrame) -> DataFrame:
    """Estimate quantiles of the non-null principal balances of open loans, per product."""
    return (
        get_open_portfolio(loans)
        .filter(col("principal_balance").isNotNull())
        .groupBy("product_id")
        .agg(
            count("*").alias("loans"),
            *_approx_quantiles(
                "principal_balance", p25=0.25, p50=0.5, p75=0.75, p95=0.95
            ),
        )
    )


def _approx_quantiles(column: str, **quantiles: float) -> list[Column]:
    """Return an aggregate expression for each named quantile, all computed from a single sketch."""
    estimates = percentile_approx(column, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
