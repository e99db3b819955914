"""Data quality checks for ledger issues that would cause incorrect, missing or stale statements."""

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    upper,
    when,
)

from loanbook.functions.codes import is_in_arrears, is_open
from loanbook.functions.documents import to_json_document
from loanbook.functions.money import (
    INTEREST_PARTS,
    PAID_INTEREST_PARTS,
    PAID_PRINCIPAL_PARTS,
    PENALTY_PARTS,
    PRINCIPAL_PARTS,
    TOTAL_TYPE,
    null_safe_sum,
    or_zero,
    strict_sum,
    total,
)
from loanbook.operators import aging
from loanbook.operators.changelog import filter_by_business_date
from loanbook.operators.delinquency import days_past_due, oldest_due_date
from loanbook.operators.scope import LoanTables
from loanbook.rules import DEFAULT_STATEMENT_RULES, AgingBand, StatementRules
from loanbook.scaling.joins import IdSet

LOAN_RULES = (
    "loan_customer",
    "loan_product",
    "loan_frequency",
    "loan_credit_line",
    "loan_dates",
    "loan_balances",
    "loan_schedule",
)
PAYMENT_KINDS = ("principal_payment", "interest_payment")


def find_integrity_violations(tables: LoanTables, movements: DataFrame) -> DataFrame:
    """Return one row per violation: ``rule_name``, ``loan_id`` and the offending row as JSON.

    To avoid shuffling the large tables, their distinct loan ids are checked first, and the tables
    are then filtered to the unknown ids.
    """
    child_tables = _get_loan_child_tables(tables, movements)
    referenced_ids = reduce(
        DataFrame.union, (df.select("loan_id") for df in child_tables.values())
    )
    unmatched = _flag_key_exists(
        referenced_ids.distinct(), tables.loans, "loan_id", "known"
    ).filter("NOT known")
    unknown_ids = IdSet.of(unmatched, "loan_id")

    violations = _find_loan_violations(tables)
    for rule, df in child_tables.items():
        orphans = unknown_ids.pick(df).unionByName(df.filter(col("loan_id").isNull()))
        rule_violations = orphans.select(
            lit(rule), "loan_id", to_json_document(df.columns)
        )
        violations = violations.union(rule_violations)
    return violations


def build_integrity_report(
    tables: LoanTables, movements: DataFrame, violations: DataFrame
) -> DataFrame:
    """Count checked rows and violations per rule, including rules with no violations."""

    def count_checked_rows(df: DataFrame, *rules: str) -> DataFrame:
        row_count = df.select(count("*").alias("checked"))
        return row_count.select(explode(lit(list(rules))).alias("rule_name"), "checked")

    checked_counts = count_checked_rows(tables.loans, *LOAN_RULES)
    for rule, df in _get_loan_child_tables(tables, movements).items():
        checked_counts = checked_counts.union(count_checked_rows(df, rule))
    rule_counts = checked_counts.join(
        violations.groupBy("rule_name").count(), "rule_name", "left"
    )
    return rule_counts.select(
        "rule_name", "checked", or_zero("count").alias("violations")
    )


def find_statement_exclusions(
    loans: DataFrame,
    movements: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    frequencies: DataFrame,
) -> DataFrame:
    """Return loans excluded from all statements, with the first reason and their movement activity."""
    activity = (
        movements.filter(col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(count("*").alias("movements"), F.max("op_date").alias("last_op_date"))
    )
    reason = (
        when(col("known_product").isNull(), "unknown_loan")
        .when(~col("known_product"), "unknown_product")
        .when(~col("known_frequency"), "unknown_frequency")
        .when(~col("known_customer"), "unknown_customer")
    )
    return (
        _flag_required_references(loans, customers, products, frequencies)
        .join(activity, "loan_id", "full")
        .withColumns({"reason": reason, "movements": or_zero("movements")})
        .filter(col("reason").isNotNull())
        .select("loan_id", "reason", "movements", "last_op_date")
    )


def balance_reconciliation(loans: DataFrame, installments: DataFrame) -> DataFrame:
    """Return loans whose principal or interest is null or differs from their installment totals."""
    schedule_totals = installments.groupBy("loan_id").agg(
        total(null_safe_sum(PRINCIPAL_PARTS)).alias("principal"),
        total(null_safe_sum(INTEREST_PARTS)).alias("interest"),
    )
    principal = strict_sum(PRINCIPAL_PARTS)
    interest = strict_sum(INTEREST_PARTS)
    is_reconciled = principal.eqNullSafe(or_zero("principal")) & interest.eqNullSafe(
        or_zero("interest")
    )
    finding = (
        when(principal.isNull() | interest.isNull(), "null_balance")
        .when(col("principal").isNull(), "no_installments")
        .otherwise("mismatch")
    )
    return (
        loans.join(schedule_totals, "loan_id", "left")
        .filter(~is_reconciled)
        .select(
            "loan_id",
            finding.alias("finding"),
            principal.alias("loan_principal"),
            or_zero("principal").alias("schedule_principal"),
            interest.alias("loan_interest"),
            or_zero("interest").alias("schedule_interest"),
        )
    )


def payment_movement_reconciliation(
    payments: DataFrame, movements: DataFrame
) -> DataFrame:
    """Return the loans and dates where payment line totals differ from the booked payments."""
    payment_lines = payments.select(
        "loan_id",
        col("paid_date").alias("value_date"),
        null_safe_sum(PAID_PRINCIPAL_PARTS + PAID_INTEREST_PARTS).alias("paid"),
    )
    ledger_entries = movements.filter(col("kind").isin(*PAYMENT_KINDS)).select(
        "loan_id",
        col("op_date").alias("value_date"),
        (-or_zero("amount")).alias("booked"),
    )
    return (
        payment_lines.unionByName(ledger_entries, allowMissingColumns=True)
        .filter(col("loan_id").isNotNull() & col("value_date").isNotNull())
        .groupBy("loan_id", "value_date")
        .agg(
            count("paid").alias("payment_lines"),
            count("booked").alias("ledger_entries"),
            total("paid").alias("paid"),
            total("booked").alias("booked"),
        )
        .withColumn("difference", (col("paid") - col("booked")).cast(TOTAL_TYPE))
        .filter(col("difference") != 0)
    )


def silently_aged_loans(
    loans: DataFrame,
    installments: DataFrame,
    movements: DataFrame,
    as_of: date,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> DataFrame:
    """Return open loans whose arrears figures changed since the previous day without a movement.

    Incremental updates are triggered by movements, so these changes are never sent to the partner.
    """
    band_yesterday = aging.aging_band_id(
        aging.days_late(as_of - timedelta(days=1)), rules.bands
    )

    def aged_principal_delta(band: AgingBand) -> Column:
        current_amount = aging.sum_aged_principal(col("band_id") == band.band_id, rules)
        previous_amount = aging.sum_aged_principal(
            col("band_yesterday") == band.band_id, rules
        )
        return (current_amount - previous_amount).cast(TOTAL_TYPE)

    deltas = {
        band.column.replace("aged", "change"): aged_principal_delta(band)
        for band in rules.bands
    }
    # Days past due increases daily for any loan with an oldest due date.
    has_changed = reduce(
        or_, (col(name) != 0 for name in deltas), isnotnull("oldest_due_date")
    )
    aged_loans = (
        installments.filter(aging.is_overdue(as_of) | is_in_arrears())
        .transform(aging.assign_aging_band, as_of, rules)
        .withColumn("band_yesterday", band_yesterday)
        .groupBy("loan_id")
        .agg(
            oldest_due_date(), *(amount.alias(name) for name, amount in deltas.items())
        )
        .filter(has_changed)
    )
    daily_movements = filter_by_business_date(movements, as_of)
    return (
        _flag_key_exists(
            aged_loans, daily_movements.select("loan_id").distinct(), "loan_id", "moved"
        )
        .filter(~col("moved"))
        .join(loans.filter(is_open()), "loan_id", "semi")
        .select("loan_id", days_past_due(as_of).alias("days_past_due"), *deltas)
    )


def _get_loan_child_tables(
    tables: LoanTables, movements: DataFrame
) -> dict[str, DataFrame]:
    return {
        "installment_loan": tables.installments,
        "payment_loan": tables.payments,
        "movement_loan": movements,
    }


def _find_loan_violations(tables: LoanTables) -> DataFrame:
    scheduled_loan_ids = tables.installments.select("loan_id").distinct()
    flagged_loans = (
        _flag_required_references(
            tables.loans, tables.customers, tables.products, tables.frequencies
        )
        .transform(
            _flag_key_exists, tables.credit_lines, "credit_line_id", "known_line"
        )
        .transform(_flag_key_exists, scheduled_loan_ids, "loan_id", "has_schedule")
    )
    balance_parts = PRINCIPAL_PARTS + INTEREST_PARTS + PENALTY_PARTS
    checks = {
        "loan_customer": col("known_customer"),
        "loan_product": col("known_product"),
        "loan_frequency": col("known_frequency"),
        "loan_credit_line": col("credit_line_id").isNull() | col("known_line"),
        "loan_dates": col("maturity_date") >= col("start_date"),
        "loan_balances": strict_sum(balance_parts).isNotNull()
        & (least(*balance_parts) >= 0),
        "loan_schedule": col("has_schedule"),
    }
    violated_rules = array(
        *(when(~checks[rule].eqNullSafe(True), rule) for rule in LOAN_RULES)
    )
    return (
        flagged_loans.withColumn("rule_name", explode(violated_rules))
        .filter(col("rule_name").isNotNull())
        .select(
            "rule_name",
            "loan_id",
            to_json_document(tables.loans.columns).alias("offending_row"),
        )
    )


def _flag_required_references(
    loans: DataFrame, customers: DataFrame, products: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Flag whether each loan has the product, frequency and customer that a statement needs."""
    frequency_codes = frequencies.select(col("frequency_id").alias("frequency_code"))
    return (
        loans.withColumn("frequency_code", upper("frequency_id"))
        .transform(_flag_key_exists, products, "product_id", "known_product")
        .transform(
            _flag_key_exists, frequency_codes, "frequency_code", "known_frequency"
        )
        .transform(_flag_key_exists, customers, "customer_id", "known_customer")
    )


def _flag_key_exists(
    rows: DataFrame, known: DataFrame, key: str, flag: str
) -> DataFrame:
    """Flag whether each row's ``key`` exists in ``known``, which must be unique on ``key``."""
    lookup = known.select(key, lit(True).alias(flag))
    return rows.join(lookup, key, "left").withColumn(flag, col(flag).isNotNull())
