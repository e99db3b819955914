"""Named queries for individual statement components."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanbook.jobs.exports import export_schedule
from loanbook.operators import aging, delinquency, dues, payments, profile, yields
from loanbook.plans.defaults import AS_OF
from loanbook.sources.folders import new_work_path
from loanbook.sources.ledger import ParquetLedger


def loan_balances(spark: SparkSession, data: str) -> DataFrame:
    """Return each loan's principal, past-due principal, interest and penalty balances."""
    return profile.loan_balances(ParquetLedger(spark, data)["loans"])


def loan_profile(spark: SparkSession, data: str) -> DataFrame:
    """Return each reportable loan's product code, status, term, frequency, rate and limit."""
    ledger = ParquetLedger(spark, data)
    return profile.build_loan_profile(
        ledger["loans"],
        ledger["products"],
        ledger["frequencies"],
        ledger["credit_lines"],
    )


def customer_profile(spark: SparkSession, data: str) -> DataFrame:
    """Return the identifiers of every customer with a reportable loan."""
    ledger = ParquetLedger(spark, data)
    return profile.customer_profile(
        ledger["customers"], ledger["loans"], ledger["products"], ledger["frequencies"]
    )


def legacy_crosswalk(spark: SparkSession, data: str) -> DataFrame:
    """Map each loan to its legacy system id, flagging mapping conflicts and migrated customers."""
    ledger = ParquetLedger(spark, data)
    return profile.legacy_crosswalk(ledger["loans"], ledger["migration_xref"])


def latest_payments(spark: SparkSession, data: str) -> DataFrame:
    """Return each loan's latest principal and latest interest payment, selected independently."""
    return payments.get_latest_payments(ParquetLedger(spark, data)["payments"])


def last_payment_dates(spark: SparkSession, data: str) -> DataFrame:
    """Return the last principal and interest payment dates reported on each loan's statement."""
    ledger = ParquetLedger(spark, data)
    return payments.get_last_payment_dates(ledger["loans"], ledger["payments"])


def delinquency_profile(
    spark: SparkSession, data: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each loan's days past due, oldest arrears, and current and late installments."""
    ledger = ParquetLedger(spark, data)
    return delinquency.build_delinquency_profile(
        ledger["loans"], ledger["installments"], as_of
    )


def overdue_installments(
    spark: SparkSession, data: str, as_of: date = AS_OF
) -> DataFrame:
    """Return installments past their payable date, with days late, principal and aging band."""
    return aging.get_overdue_installments(
        ParquetLedger(spark, data)["installments"], as_of
    )


def aging_by_band(spark: SparkSession, data: str, as_of: date = AS_OF) -> DataFrame:
    """Aggregate overdue installments and principal by loan and aging band, keeping empty bands."""
    return aging.aggregate_by_aging_band(
        ParquetLedger(spark, data)["installments"], as_of
    )


def aging_buckets(spark: SparkSession, data: str, as_of: date = AS_OF) -> DataFrame:
    """Return each loan's principal that is 1-30, 31-60, 61-90 and over 90 days past due."""
    return aging.aging_buckets(ParquetLedger(spark, data)["installments"], as_of)


def monthly_dues(spark: SparkSession, data: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each loan's unpaid principal and taxed interest per calendar month, for 19 months."""
    return dues.compute_monthly_dues(ParquetLedger(spark, data)["installments"], as_of)


def monthly_dues_wide(spark: SparkSession, data: str, as_of: date = AS_OF) -> DataFrame:
    """Pivot each loan's dues into 19 monthly columns."""
    return dues.compute_monthly_dues_wide(
        ParquetLedger(spark, data)["installments"], as_of
    )


def ordered_schedule_export(
    spark: SparkSession, data: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Export all aging bands and monthly dues as globally sorted, numbered CSV rows."""
    installments = ParquetLedger(spark, data)["installments"]
    return export_schedule(
        installments, as_of, output or new_work_path(spark, "schedule")
    )


def loan_effective_yield(spark: SparkSession, data: str) -> DataFrame:
    """Compute each loan's effective annual yield from its amount and scheduled payments."""
    ledger = ParquetLedger(spark, data)
    return yields.compute_effective_yield(ledger["loans"], ledger["installments"])
