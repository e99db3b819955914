"""Build loan statements: one row of identifiers, balances, aging, dues and last payment dates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, StructType

from loanbook.functions.codes import is_in_arrears
from loanbook.functions.money import PRINCIPAL_PARTS, any_nonzero, or_zero
from loanbook.operators.aging import aging_pivot, assign_aging_band, is_overdue
from loanbook.operators.delinquency import days_past_due, oldest_due_date
from loanbook.operators.dues import (
    assign_due_month,
    due_columns,
    is_coming_due,
    monthly_pivot,
)
from loanbook.operators.payments import payment_activity, with_last_payment_dates
from loanbook.operators.profile import with_balances, with_profile
from loanbook.operators.scope import LoanTables
from loanbook.rules import DEFAULT_STATEMENT_RULES, StatementRules
from loanbook.sources.schemas import AMOUNT, DATE, INT, LONG, TEXT, columns


def statement_schema(rules: StatementRules = DEFAULT_STATEMENT_RULES) -> StructType:
    """Return the statement schema, with columns in output order."""
    balance_type = DecimalType(18, 2)
    return columns(
        loan_id=LONG,
        customer_id=LONG,
        person_ref=TEXT,
        partner_account=LONG,
        tax_id=TEXT,
        national_id=TEXT,
        product_code=TEXT,
        branch_id=LONG,
        term_days=INT,
        account_status=TEXT,
        credit_limit=AMOUNT,
        principal_balance=balance_type,
        past_due_principal=balance_type,
        **dict.fromkeys(rules.aged_columns, balance_type),
        interest_balance=balance_type,
        penalty_balance=balance_type,
        days_past_due=INT,
        **dict.fromkeys(rules.due_columns, balance_type),
        last_principal_date=DATE,
        last_interest_date=DATE,
        first_default_date=DATE,
    )


def with_schedule_figures(
    loans: DataFrame,
    installments: DataFrame,
    as_of: date | None,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> DataFrame:
    """Add aging, days past due and monthly dues, defaulting to zero for loans without installments.

    Installments are scanned once and pre-aggregated to one row per loan for the shuffle. Settled
    installments make up most of a mature ledger and affect no metric, so a pushed-down filter
    drops them at the scan.
    """
    has_overdue_principal = is_overdue(as_of) & any_nonzero(PRINCIPAL_PARTS)
    schedule_metrics = (
        installments.filter(
            is_coming_due(as_of, rules) | is_in_arrears() | has_overdue_principal
        )
        .transform(assign_aging_band, as_of, rules)
        .transform(assign_due_month, as_of, rules)
        .groupBy("loan_id")
        .agg(oldest_due_date(), *aging_pivot(rules), monthly_pivot(rules))
    )
    return loans.join(schedule_metrics, "loan_id", "left").withColumns(
        {
            "days_past_due": days_past_due(as_of),
            **{name: or_zero(name) for name in rules.aged_columns},
            **due_columns(rules),
        }
    )


def build_loan_statements(
    tables: LoanTables,
    as_of: date | None,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> DataFrame:
    """Build one statement per loan in ``tables`` with a matching product, frequency and customer.

    The credit line and customer joins run first. Their inputs are plain tables, so Spark can split
    the skewed partitions of a customer with many loans. All later joins use the unique loan id.
    """
    activity = tables.payment_activity or payment_activity(tables.payments)
    return (
        with_balances(tables.loans)
        .transform(
            with_profile,
            tables.products,
            tables.frequencies,
            tables.credit_lines,
            rules,
        )
        .join(tables.customers, "customer_id")
        .transform(with_schedule_figures, tables.installments, as_of, rules)
        .transform(with_last_payment_dates, activity, rules)
        .select(*statement_schema(rules).names)
    )
