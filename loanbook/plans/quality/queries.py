"""Named queries that load and validate the ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanbook.jobs.exports import validate_ledger
from loanbook.operators import quality
from loanbook.plans.defaults import AS_OF
from loanbook.sources.folders import new_work_path
from loanbook.sources.ledger import ParquetLedger


def ledger_integrity_report(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Count the violations of each integrity rule and quarantine the violating rows."""
    return validate_ledger(
        ParquetLedger(spark, data), output or new_work_path(spark, "quarantine")
    )


def statement_exclusions(spark: SparkSession, data: str) -> DataFrame:
    """Find loans that are silently excluded from statements, with the exclusion reason."""
    ledger = ParquetLedger(spark, data)
    return quality.find_statement_exclusions(
        ledger["loans"],
        ledger["movements"],
        ledger["customers"],
        ledger["products"],
        ledger["frequencies"],
    )


def balance_reconciliation(spark: SparkSession, data: str) -> DataFrame:
    """Find loans whose principal or interest balance does not match their installments."""
    ledger = ParquetLedger(spark, data)
    return quality.balance_reconciliation(ledger["loans"], ledger["installments"])


def payment_movement_reconciliation(spark: SparkSession, data: str) -> DataFrame:
    """Find mismatches between payment lines and ledger movements, per loan and day."""
    ledger = ParquetLedger(spark, data)
    return quality.payment_movement_reconciliation(
        ledger["payments"], ledger["movements"]
    )


def silently_aged_loans(
    spark: SparkSession, data: str, as_of: date = AS_OF
) -> DataFrame:
    """Find open loans whose arrears changed overnight with no movement to trigger a refresh."""
    ledger = ParquetLedger(spark, data)
    return quality.silently_aged_loans(
        ledger["loans"], ledger["installments"], ledger["movements"], as_of
    )
