"""Ledger status codes and their predicates. Status comparisons are case-insensitive."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

# Loan and installment status codes.
PAID = "P"
WRITTEN_OFF = "K"
CANCELLED = "C"
LATE = "A"
OVERDUE = "B"

# The partner's account status codes.
ACCOUNT_ACTIVE = "0001"
ACCOUNT_PAID = "0002"
ACCOUNT_CANCELLED = "0008"


def has_status(*codes: str) -> Column:
    """Return whether ``status`` is one of the given codes, or null if the status is null.

    Listing both cases instead of uppercasing the column allows predicate pushdown.
    """
    return col("status").isin(*codes, *(code.lower() for code in codes))


def is_open() -> Column:
    """Match loans with a non-null status other than paid, written off or cancelled."""
    return ~has_status(PAID, WRITTEN_OFF, CANCELLED)


def is_not_cancelled() -> Column:
    """Match loans in the portfolio history: any that are not cancelled, including null statuses."""
    return col("status").isNull() | ~has_status(CANCELLED)


def is_unpaid() -> Column:
    """Match installments with a non-null status other than paid."""
    return ~has_status(PAID)


def is_in_arrears() -> Column:
    """Match installments that the ledger marks as late or overdue."""
    return has_status(LATE, OVERDUE)


def account_status() -> Column:
    """Map loan status to the partner's code. Written-off loans are still owed, so they stay active."""
    return (
        when(has_status(PAID), ACCOUNT_PAID)
        .when(has_status(CANCELLED), ACCOUNT_CANCELLED)
        .otherwise(ACCOUNT_ACTIVE)
    )


def product_code(codes: Mapping[int, str]) -> Column:
    """Look up the code for ``product_id``, falling back to the id as a string."""
    product_col = col("product_id")
    cases = (
        when(product_col == product_id, code) for product_id, code in codes.items()
    )
    return coalesce(*cases, product_col.cast("string"))
