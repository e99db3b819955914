"""Loan attributes and current balances, derived from the loans table and its reference tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, upper, when

from loanbook.functions.codes import account_status, product_code
from loanbook.functions.money import (
    INTEREST_PARTS,
    MONEY_TYPE,
    PAST_DUE_PARTS,
    PENALTY_PARTS,
    PRINCIPAL_PARTS,
    or_zero,
    strict_sum,
)
from loanbook.rules import DEFAULT_STATEMENT_RULES, StatementRules
from loanbook.scaling.slices import slice_hot_keys

BALANCE_COLUMNS = (
    "principal_balance",
    "past_due_principal",
    "interest_balance",
    "penalty_balance",
)
PROFILE_COLUMNS = (
    "loan_id",
    "customer_id",
    "branch_id",
    "start_date",
    "product_code",
    "account_status",
    "term_days",
    "frequency_label",
    "rate",
    "credit_line_id",
    "credit_limit",
    "available_credit",
)


def with_balances(loans: DataFrame) -> DataFrame:
    """Add the four balances. A null component makes a balance null, or 0 for past-due principal."""
    return loans.withColumns(
        {
            "principal_balance": strict_sum(PRINCIPAL_PARTS),
            "past_due_principal": or_zero(strict_sum(PAST_DUE_PARTS)),
            "interest_balance": strict_sum(INTEREST_PARTS),
            "penalty_balance": strict_sum(PENALTY_PARTS),
        }
    )


def loan_balances(loans: DataFrame) -> DataFrame:
    """Return each loan's principal, past-due principal, interest and penalty balances."""
    return with_balances(loans).select("loan_id", *BALANCE_COLUMNS)


def term_days() -> Column:
    return datediff("maturity_date", "start_date")


def with_loan_terms(
    loans: DataFrame, products: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Add term, frequency label and rate, dropping loans with an unknown product or frequency."""
    frequency_labels = frequencies.select(
        "frequency_id", upper("description").alias("frequency_label")
    )
    term_columns = {
        "frequency_id": upper("frequency_id"),
        "term_days": term_days(),
        "rate": col("fixed_rate").cast(MONEY_TYPE),
    }
    matched_loans = loans.join(products, "product_id", "semi")
    return matched_loans.withColumns(term_columns).join(
        frequency_labels, "frequency_id"
    )


def with_credit_limits(loans: DataFrame, credit_lines: DataFrame) -> DataFrame:
    """Add the credit line's limit and available credit. The limit defaults to the loan amount."""
    line_lookup = credit_lines.select("*", col("credit_line_id").alias("known_line_id"))
    limit_columns = {
        "credit_line_id": col("known_line_id"),
        "credit_limit": coalesce("authorized", "amount"),
        "available_credit": or_zero("available"),
    }
    joined = loans.join(line_lookup, "credit_line_id", "left")
    return joined.withColumns(limit_columns).drop(
        "known_line_id", "authorized", "available"
    )


def with_profile(
    loans: DataFrame,
    products: DataFrame,
    frequencies: DataFrame,
    credit_lines: DataFrame,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> DataFrame:
    """Add terms, credit limits and partner codes to every reportable loan."""
    codes = {
        "product_code": product_code(rules.product_codes),
        "account_status": account_status(),
    }
    return with_credit_limits(
        with_loan_terms(loans, products, frequencies), credit_lines
    ).withColumns(codes)


def build_loan_profile(
    loans: DataFrame,
    products: DataFrame,
    frequencies: DataFrame,
    credit_lines: DataFrame,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> DataFrame:
    """Return each reportable loan's product code, account status, term, frequency, rate and limit."""
    return with_profile(loans, products, frequencies, credit_lines, rules).select(
        *PROFILE_COLUMNS
    )


def customer_profile(
    customers: DataFrame, loans: DataFrame, products: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Return the unmodified identifiers of every customer with a reportable loan."""
    customer_ids = (
        with_loan_terms(loans, products, frequencies).select("customer_id").distinct()
    )
    return customers.join(customer_ids, "customer_id")


def legacy_crosswalk(loans: DataFrame, migration_xref: DataFrame) -> DataFrame:
    """Map each loan to its legacy system id and flag whether its customer was migrated.

    Only ids that exist in the legacy system are matched. Multiple matches are a conflict: they are
    counted in ``legacy_matches`` and the legacy id is null.
    """

    def select_xref(kind: str, *columns: str) -> DataFrame:
        xref = migration_xref.filter(col("kind") == kind)
        return (
            xref.withColumn("legacy_id", upper("legacy_loan_id"))
            .select(*columns)
            .dropna()
        )

    mappings = select_xref("loan_xref", "legacy_id", "loan_id").distinct()
    matches = (
        slice_hot_keys(mappings, ["legacy_id"], ["loan_id"])
        .join(select_xref("legacy_loan", "legacy_id").distinct())
        .groupBy("loan_id")
        .agg(count("*").alias("matches"), F.min("legacy_id").alias("legacy_id"))
    )
    migrated_customers = (
        select_xref("customer_xref", "customer_id")
        .distinct()
        .withColumn("migrated", lit(True))
    )
    loan_customers = slice_hot_keys(
        loans.select("loan_id", "customer_id"), ["customer_id"], ["loan_id"]
    )
    return (
        loan_customers.join(migrated_customers, "left")
        .join(matches, "loan_id", "left")
        .select(
            "loan_id",
            when(col("matches") == 1, col("legacy_id")).alias("legacy_loan_id"),
            or_zero("matches").alias("legacy_matches"),
            col("migrated").isNotNull().alias("customer_migrated"),
        )
    )
