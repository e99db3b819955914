"""Loan delinquency metrics derived from installment statuses and due dates."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from loanbook.functions.codes import is_in_arrears, is_unpaid
from loanbook.functions.dates import day
from loanbook.functions.money import or_zero


def oldest_due_date() -> Column:
    """Return an aggregate expression for the earliest due date among installments in arrears."""
    return F.min(when(is_in_arrears(), col("due_date"))).alias("oldest_due_date")


def days_past_due(as_of: date | None) -> Column:
    """Return the days since ``oldest_due_date``, or 0 if it is null.

    The result is negative if the installment was marked as in arrears before its due date.
    """
    return or_zero(datediff(day(as_of), "oldest_due_date"))


def get_oldest_arrears(installments: DataFrame) -> DataFrame:
    """Return the oldest due date in arrears for each loan that has one."""
    return (
        installments.filter(is_in_arrears()).groupBy("loan_id").agg(oldest_due_date())
    )


def with_days_past_due(
    loans: DataFrame, installments: DataFrame, as_of: date
) -> DataFrame:
    joined_df = loans.join(get_oldest_arrears(installments), "loan_id", "left")
    return joined_df.withColumn("days_past_due", days_past_due(as_of))


def active_installment_aggregates(as_of: date) -> list[Column]:
    """Return aggregates over unpaid installments started by ``as_of``; null if there are none."""
    is_active = is_unpaid() & (col("start_date") <= day(as_of))
    return [
        F.max(when(is_active, col("installment_no"))).alias("current_installment"),
        F.sum(when(is_active, is_in_arrears().cast("int"))).alias("late_count"),
    ]


def build_delinquency_profile(
    loans: DataFrame, installments: DataFrame, as_of: date
) -> DataFrame:
    """Return each loan's days past due, oldest due date, current installment and late count."""
    unpaid_df = installments.filter(is_unpaid())
    per_loan_df = unpaid_df.groupBy("loan_id").agg(
        oldest_due_date(), *active_installment_aggregates(as_of)
    )
    return loans.join(per_loan_df, "loan_id", "left").select(
        "loan_id",
        "first_default_date",
        "oldest_due_date",
        days_past_due(as_of).alias("days_past_due"),
        "current_installment",
        "late_count",
    )
