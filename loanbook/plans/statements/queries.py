"""Named queries that build complete statements."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from loanbook.delivery.layout import to_partner_layout
from loanbook.jobs import increments, statements
from loanbook.plans.defaults import NOW
from loanbook.sources.control import ControlStore
from loanbook.sources.folders import new_work_path
from loanbook.sources.ledger import ParquetLedger
from loanbook.sources.tables import Table
from loanbook.streaming.per_loan import with_streaming_payments

LAGGING_CURSOR = "cursor_2_1"


def portfolio_statements(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Build statements for all open loans and write them as the business date's snapshot."""
    output_dir = output or new_work_path(spark, "snapshots")
    return statements.snapshot_portfolio(ParquetLedger(spark, data), output_dir)


def customer_statements(
    spark: SparkSession, data: str, customer_id: int | None = None
) -> DataFrame:
    """Build one customer's open-loan statements; defaults to the customer with the most loans."""
    ledger = ParquetLedger(spark, data)
    if customer_id is None:
        loan_counts = (
            ledger["loans"].dropna(subset="customer_id").groupBy("customer_id").count()
        )
        top_customer = loan_counts.orderBy(desc("count"), "customer_id").first()
        customer_id = top_customer["customer_id"] if top_customer else None
    return statements.build_customer_statements(ledger, customer_id)


def loan_statement_lookup(
    spark: SparkSession, data: str, loan_ids: int | DataFrame | None = None
) -> DataFrame:
    """Build statements for the given open loans; defaults to those the partner ever rejected."""
    ledger = ParquetLedger(spark, data)
    if loan_ids is None:
        rejected = ledger["deliveries"].filter(col("status_code").between(400, 499))
        loan_ids = rejected.select(col("object_key").alias("loan_id"))
    return statements.lookup_statements(ledger, loan_ids)


def incremental_statements(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    payments_inbox: str | None = None,
) -> DataFrame:
    """Build statements for loans changed today since the cursor, then advance the cursor."""
    output_dir = output or new_work_path(spark, "increments")
    control_store = ControlStore.at(spark, f"{output_dir}/control")
    target_table = Table(spark, f"{output_dir}/statements")
    ledger = with_streaming_payments(
        ParquetLedger(spark, data), payments_inbox, output_dir
    )
    return increments.run_increment(ledger, control_store, target_table)


def backlog_catch_up(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    cursor: str = LAGGING_CURSOR,
) -> DataFrame:
    """Backfill statements for all loans changed since a lagging cursor, regardless of date."""
    output_dir = output or new_work_path(spark, "backlog")
    control_store = ControlStore.at(spark, f"{output_dir}/control")
    target_table = Table(spark, f"{output_dir}/backlog")
    return increments.catch_up(
        ParquetLedger(spark, data), control_store, target_table, cursor
    )


def partner_statement_feed(
    spark: SparkSession, data: str, now: datetime = NOW
) -> DataFrame:
    """Return every open loan's statement in the partner's 68-column layout."""
    return to_partner_layout(
        statements.build_portfolio_statements(ParquetLedger(spark, data)), now
    )


def statement_messages(
    spark: SparkSession, data: str, output: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Write every open loan's statement to an outbox directory as a keyed JSON document."""
    portfolio = statements.build_portfolio_statements(ParquetLedger(spark, data))
    return statements.export_messages(
        portfolio, output or new_work_path(spark, "messages"), now
    )
