"""Exact money arithmetic, and the ledger columns that make up each balance."""

from collections.abc import Iterable
from decimal import Decimal
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

MONEY_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(18,2)"
CENT = Decimal("0.01")

PRINCIPAL_PARTS = (
    "principal_current",
    "principal_late",
    "principal_overdue",
    "principal_not_due",
)
PAST_DUE_PARTS = ("principal_late", "principal_overdue")
INTEREST_PARTS = (
    "interest_accrued",
    "interest_late",
    "interest_overdue",
    "interest_off_book",
)
PENALTY_PARTS = ("penalty_current", "penalty_overdue", "penalty_nonperforming")
PAID_PRINCIPAL_PARTS = ("principal_regular", "principal_late", "principal_overdue")
PAID_INTEREST_PARTS = ("interest_regular", "interest_late", "interest_overdue")


def or_zero(amount: Column | str) -> Column:
    """Replace a null amount with a zero of the same type."""
    return coalesce(amount, lit(0))


def strict_sum(columns: Iterable[str]) -> Column:
    """Sum the columns row-wise, returning null if any of them is null."""
    return reduce(add, map(col, columns)).cast(TOTAL_TYPE)


def null_safe_sum(columns: Iterable[str]) -> Column:
    """Sum the columns row-wise, treating nulls as 0."""
    return reduce(add, map(or_zero, columns)).cast(TOTAL_TYPE)


def any_nonzero(columns: Iterable[str]) -> Column:
    """Return whether any column is nonzero. Unlike a filter on their sum, this allows data skipping."""
    return reduce(or_, (col(name) != lit(0).cast(MONEY_TYPE) for name in columns))


def total(amount: Column | str) -> Column:
    """Aggregate the non-null amounts into a sum, returning 0 if there are none."""
    return or_zero(F.sum(amount)).cast(TOTAL_TYPE)


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents.

    Spark sums decimals in buffers too wide for a machine word. Aggregations with dozens of sums
    add cents instead, which is just as exact and several times faster.
    """
    return (amount * 100).cast("long")


def from_cents(cents: Column, factor: Decimal = Decimal(1)) -> Column:
    """Convert cents to a decimal amount, multiply by ``factor``, then round half away from zero."""
    return (cents * lit(factor * CENT)).cast(TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    numerator, denominator = (
        col(term) if isinstance(term, str) else term
        for term in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))
