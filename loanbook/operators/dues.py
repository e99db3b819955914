"""Amounts due per loan and calendar month, starting with the statement month.

Month 0 is the full calendar month containing the statement date. Arrears from earlier months are
reported by aging and excluded here.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when, zip_with

from loanbook.functions.codes import is_unpaid
from loanbook.functions.dates import day, month_start, calendar_months_between
from loanbook.functions.money import (
    INTEREST_PARTS,
    PRINCIPAL_PARTS,
    TOTAL_TYPE,
    from_cents,
    strict_sum,
    to_cents,
)
from loanbook.rules import DEFAULT_STATEMENT_RULES, StatementRules


def is_coming_due(as_of: date | None, rules: StatementRules) -> Column:
    """Return whether an installment is unpaid and due in a month the statement covers."""
    due_date = col("due_date")
    return (
        is_unpaid()
        & (due_date >= month_start(as_of))
        & (due_date < month_start(as_of, rules.months))
    )


def assign_due_month(
    installments: DataFrame,
    as_of: date | None,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> DataFrame:
    """Add ``month_no`` and the principal and interest due; null for installments not coming due.

    Principal is the outstanding amount once the due date has passed, and the scheduled amount until
    then. Interest is the accrued amount, plus the remaining scheduled interest on or after the due
    date. Unaccrued interest on future installments is therefore not reported.
    """
    due_date = col("due_date")
    as_of_date = day(as_of)
    is_included = is_coming_due(as_of, rules)
    principal = when(due_date < as_of_date, strict_sum(PRINCIPAL_PARTS)).otherwise(
        col("scheduled_principal")
    )
    unaccrued_interest = col("scheduled_interest") - col("accrued_to_date")
    interest = strict_sum(INTEREST_PARTS) + when(
        due_date <= as_of_date, unaccrued_interest
    ).otherwise(0)
    return installments.withColumns(
        {
            "month_no": when(
                is_included, calendar_months_between(as_of_date, due_date)
            ),
            "principal_cents": when(is_included, to_cents(principal)),
            "interest_cents": when(is_included, to_cents(interest)),
        }
    )


def monthly_pivot(rules: StatementRules) -> Column:
    """Aggregate the output of ``assign_due_month`` into ``dues``, an array of monthly totals.

    Tax is applied with ``zip_with`` over the array. With a separate expression per month, codegen
    would produce a method too large for the JVM to compile.
    """

    def sum_by_month(cents_column: str) -> Column:
        sum_exprs = (
            f"sum(if(month_no = {month}, {cents_column}, NULL))"
            for month in range(rules.months)
        )
        return expr(f"array({', '.join(sum_exprs)})")

    def total_with_tax(principal: Column, interest: Column) -> Column:
        return (from_cents(principal) + from_cents(interest, rules.tax_factor)).cast(
            TOTAL_TYPE
        )

    dues = zip_with(
        sum_by_month("principal_cents"), sum_by_month("interest_cents"), total_with_tax
    )
    return dues.alias("dues")


def due_columns(rules: StatementRules) -> dict[str, Column]:
    """Expand ``dues`` into one column per month, using 0 where principal or interest is null."""
    indexed_columns = enumerate(rules.due_columns)
    return {
        name: expr(f"coalesce(dues[{month}], 0)") for month, name in indexed_columns
    }


def compute_monthly_dues(
    installments: DataFrame,
    as_of: date,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> DataFrame:
    """Return principal and interest per loan and month. Interest is summed, taxed, then rounded."""
    due_df = assign_due_month(
        installments.filter(is_coming_due(as_of, rules)), as_of, rules
    )
    return due_df.groupBy("loan_id", "month_no").agg(
        month_start(as_of, col("month_no")).alias("month_start"),
        from_cents(F.sum("principal_cents")).alias("principal"),
        from_cents(F.sum("interest_cents"), rules.tax_factor).alias("interest"),
    )


def compute_monthly_dues_wide(
    installments: DataFrame,
    as_of: date,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> DataFrame:
    """Return one row per loan with amounts due, pivoted to one column per month."""
    due_df = assign_due_month(
        installments.filter(is_coming_due(as_of, rules)), as_of, rules
    )
    per_loan_df = due_df.groupBy("loan_id").agg(monthly_pivot(rules))
    return per_loan_df.withColumns(due_columns(rules)).drop("dues")
