"""Effective annual yield: the rate that discounts a loan's scheduled cash flows to its amount."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DoubleType

from loanbook.functions.money import or_zero, to_cents
from loanbook.operators.schedules import compact_schedule
from loanbook.scaling.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

DAYS_PER_YEAR = 365
LOWEST_FACTOR, HIGHEST_FACTOR = 0.01, 100.0
TOLERANCE = 1e-12
MAX_ITERATIONS = 100


def compute_effective_yield(loans: DataFrame, installments: DataFrame) -> DataFrame:
    """Compute each loan's ``annual_factor`` (1 + yield), or null if the yield is undefined."""
    flow = to_cents(col("scheduled_principal") + col("scheduled_interest"))
    is_valid = ((flow >= 0) & col("due_date").isNotNull()).cast("int")
    schedules = (
        compact_schedule(
            installments, col("due_date"), flow=flow, usable=is_valid, rows=lit(1)
        )
        .groupBy("loan_id")
        .agg(
            F.sum("rows").alias("installments"),
            F.sum("usable").alias("usable"),
            F.sum("flow").alias("repaid"),
            F.min("day").alias("first_due"),
            collect_list(struct(unix_date("day").alias("day"), "flow")).alias("flows"),
        )
    )
    amount = to_cents(col("amount"))
    repaid = col("repaid")
    is_solvable = (
        (amount > 0)
        & (repaid > 0)
        & (col("usable") == col("installments"))
        & (col("first_due") > col("start_date"))
    )
    flows = when(is_solvable, sort_array("flows"))
    solver_udf = arrow_udf(_solve_annual_factors, DoubleType())
    factor = solver_udf(flows, unix_date("start_date"), amount)
    return loans.join(schedules, "loan_id", "left").select(
        "loan_id",
        or_zero("installments").alias("installments"),
        when(is_solvable & (repaid == amount), 1.0)
        .otherwise(factor)
        .alias("annual_factor"),
    )


def _solve_annual_factors(
    flows: pa.Array, start_day: pa.Array, amount: pa.Array
) -> pa.Array:
    """Solve the annual factors for a batch of loans, returning null where ``flows`` is null."""
    has_flows = flows.is_valid()
    lengths = flows.filter(has_flows).value_lengths().to_numpy()
    loan_idx = np.repeat(np.arange(len(lengths)), lengths)
    days, amounts = (
        field.to_numpy() for field in flows.filter(has_flows).flatten().flatten()
    )
    years = (days - start_day.filter(has_flows).to_numpy()[loan_idx]) / DAYS_PER_YEAR
    normalized_flows = amounts / amount.filter(has_flows).to_numpy()[loan_idx]

    rates = np.full(len(flows), np.nan)
    is_positive = normalized_flows > 0
    rates[has_flows.to_numpy(zero_copy_only=False)] = _solve_continuous_rates(
        loan_idx[is_positive], years[is_positive], normalized_flows[is_positive]
    )
    min_rate = np.log(LOWEST_FACTOR)
    max_rate = np.log(HIGHEST_FACTOR)
    in_range = (rates >= min_rate - TOLERANCE) & (rates <= max_rate + TOLERANCE)
    return pa.array(np.exp(np.clip(rates, min_rate, max_rate)), mask=~in_range)


def _solve_continuous_rates(
    loan_idx: np.ndarray, years: np.ndarray, normalized_flows: np.ndarray
) -> np.ndarray:
    """Solve ``sum(normalized_flows * exp(-r * years)) == 1`` for each loan's rate ``r``.

    The log of the sum is convex and decreasing in ``r``, so Newton's method converges from any
    initial guess. Working in log space also prevents overflow on very long schedules.
    """
    loan_offsets = np.flatnonzero(np.diff(loan_idx, prepend=-1))
    log_flows = np.log(normalized_flows)
    rates = np.zeros(len(loan_offsets))
    for _ in range(MAX_ITERATIONS):
        exponents = log_flows - rates[loan_idx] * years
        max_exponents = np.maximum.reduceat(exponents, loan_offsets)
        weights = np.exp(exponents - max_exponents[loan_idx])
        weight_sums = np.add.reduceat(weights, loan_offsets)
        duration = np.add.reduceat(weights * years, loan_offsets) / weight_sums
        residual = max_exponents + np.log(weight_sums)
        rates += residual / duration
        if np.all(np.abs(residual) < TOLERANCE):
            break
    return rates
