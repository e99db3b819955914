"""Named queries for portfolio-level reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanbook.jobs.exports import write_month_end_snapshots
from loanbook.operators import arrears, closing, identity, portfolio, sketches
from loanbook.operators import roll_rates as rolls
from loanbook.plans.defaults import AS_OF, FIRST_MONTH_END, LAST_MONTH_END
from loanbook.sources.folders import new_work_path
from loanbook.sources.ledger import Ledger, ParquetLedger


def portfolio_aging_report(
    spark: SparkSession, data: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate open principal by aging band, per branch and product, with subtotals."""
    ledger = ParquetLedger(spark, data)
    return portfolio.portfolio_aging_report(
        ledger["loans"], ledger["installments"], as_of
    )


def ledger_roll_forward(spark: SparkSession, data: str) -> DataFrame:
    """Roll opening balances forward to closing per product and month, with net credit loss."""
    ledger = ParquetLedger(spark, data)
    return closing.build_roll_forward(
        ledger["movements"], ledger["recoveries"], ledger["loans"]
    )


def portfolio_at_risk(spark: SparkSession, data: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each product's share of open principal over 30, 60 and 90 days past due."""
    ledger = ParquetLedger(spark, data)
    return portfolio.portfolio_at_risk(ledger["loans"], ledger["installments"], as_of)


def cash_flow_projection(
    spark: SparkSession, data: str, as_of: date = AS_OF
) -> DataFrame:
    """Project the open portfolio's dues per product over the 19 statement months."""
    ledger = ParquetLedger(spark, data)
    return portfolio.cash_flow_projection(
        ledger["loans"], ledger["installments"], as_of
    )


def customer_exposure(spark: SparkSession, data: str, as_of: date = AS_OF) -> DataFrame:
    """Aggregate debt, arrears and current-month dues across each customer's open loans."""
    ledger = ParquetLedger(spark, data)
    return portfolio.customer_exposure(
        ledger["customers"], ledger["loans"], ledger["installments"], as_of
    )


def credit_line_usage(spark: SparkSession, data: str) -> DataFrame:
    """Compare each credit line's limit and reported availability with its drawn principal."""
    ledger = ParquetLedger(spark, data)
    return portfolio.credit_line_usage(ledger["credit_lines"], ledger["loans"])


def collections_worklist(
    spark: SparkSession, data: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each branch's top five delinquent open loans by past-due principal."""
    ledger = ParquetLedger(spark, data)
    return portfolio.collections_worklist(
        ledger["loans"], ledger["installments"], ledger["payments"], as_of
    )


def customer_identity_groups(spark: SparkSession, data: str) -> DataFrame:
    """Group the customer records of the same person and total that person's open principal."""
    ledger = ParquetLedger(spark, data)
    return identity.customer_identity_groups(ledger["customers"], ledger["loans"])


def approx_balance_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Estimate quantiles of open loans' principal balances per product."""
    return sketches.estimate_balance_quantiles(ParquetLedger(spark, data)["loans"])


def vintage_default_curves(
    spark: SparkSession, data: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the cumulative default rate of each monthly loan cohort by age."""
    return portfolio.vintage_default_curves(ParquetLedger(spark, data)["loans"], as_of)


def payment_allocation(
    spark: SparkSession, data: str, as_of: date = AS_OF
) -> DataFrame:
    """Allocate principal payments to installments in FIFO order, with each settlement date."""
    ledger = ParquetLedger(spark, data)
    allocated = arrears.payment_allocation(
        ledger["installments"], ledger["payments"], as_of
    )
    return allocated.drop("payable_date")


def month_end_arrears(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    first: date = FIRST_MONTH_END,
    last: date = LAST_MONTH_END,
) -> DataFrame:
    """Write a snapshot of each loan's balance, arrears and aging band for every past month end."""
    output_dir = output or new_work_path(spark, "month-ends")
    return write_month_end_snapshots(
        ParquetLedger(spark, data), first, last, output_dir
    )


def roll_rates(
    spark: SparkSession,
    data: str,
    first: date = FIRST_MONTH_END,
    last: date = LAST_MONTH_END,
) -> DataFrame:
    """Compute the transition rates between aging bands across consecutive month ends."""
    return rolls.roll_rates(
        _build_arrears_snapshots(ParquetLedger(spark, data), first, last), last
    )


def roll_rate_projection(
    spark: SparkSession,
    data: str,
    first: date = FIRST_MONTH_END,
    last: date = LAST_MONTH_END,
) -> DataFrame:
    """Project each product's aging band distribution over 18 months at constant roll rates."""
    ledger = ParquetLedger(spark, data)
    return rolls.roll_rate_projection(
        _build_arrears_snapshots(ledger, first, last), ledger["loans"], last
    )


def _build_arrears_snapshots(ledger: Ledger, first: date, last: date) -> DataFrame:
    return arrears.month_end_arrears(
        ledger["loans"], ledger["installments"], ledger["payments"], first, last
    )
