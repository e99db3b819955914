"""Latest principal and interest payment dates per loan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from loanbook.functions.money import (
    PAID_INTEREST_PARTS,
    PAID_PRINCIPAL_PARTS,
    strict_sum,
)
from loanbook.rules import DEFAULT_STATEMENT_RULES, StatementRules


def is_principal_payment() -> Column:
    """Return whether a payment line is a principal payment.

    Statements count ``principal_regular`` twice in this check. This only affects rebookings, whose
    components have mixed signs.
    """
    return strict_sum(PAID_PRINCIPAL_PARTS) + col("principal_regular") > 0


def is_interest_payment() -> Column:
    return strict_sum(PAID_INTEREST_PARTS) > 0


def payment_activity(payments: DataFrame) -> DataFrame:
    """Return each loan's line count, principal payment flag and latest date per payment type.

    Uses a single aggregation with map-side combine, so it supports streaming and tolerates skew.
    """
    payment_lines_df = payments.filter(col("loan_id").isNotNull())
    return payment_lines_df.groupBy("loan_id").agg(
        count("*").alias("payment_lines"),
        (count_if(is_principal_payment()) > 0).alias("has_principal"),
        F.max(when(is_principal_payment(), col("paid_date"))).alias("principal_date"),
        F.max(when(is_interest_payment(), col("paid_date"))).alias("interest_date"),
    )


def get_latest_payments(payments: DataFrame) -> DataFrame:
    """Return the latest principal and interest payment dates for loans that have paid either."""
    eligible_df = payments.filter(is_principal_payment() | is_interest_payment())
    return payment_activity(eligible_df).select(
        "loan_id", "principal_date", "interest_date"
    )


def with_last_payment_dates(
    loans: DataFrame,
    activity: DataFrame,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> DataFrame:
    """Add the last principal and interest payment dates from the output of ``payment_activity``.

    Each date falls back to the loan's start date when there is no payment to report.
    """
    interest_date = col("interest_date")
    if rules.interest_needs_principal:
        interest_date = when(col("has_principal"), interest_date)
    return loans.join(activity, "loan_id", "left").withColumns(
        {
            "last_principal_date": coalesce("principal_date", "start_date"),
            "last_interest_date": coalesce(interest_date, "start_date"),
        }
    )


def get_last_payment_dates(
    loans: DataFrame,
    payments: DataFrame,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> DataFrame:
    """Return the last principal and interest payment dates reported on each loan's statement."""
    loans_with_dates_df = with_last_payment_dates(
        loans, payment_activity(payments), rules
    )
    return loans_with_dates_df.select(
        "loan_id", "last_principal_date", "last_interest_date"
    )
