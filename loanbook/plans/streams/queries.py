"""Named queries that replay full tables through the streaming jobs.

``output`` must be a new directory, because jobs treat replayed rows as new input.
"""

from pyspark.sql import DataFrame, SparkSession

from loanbook.sources.folders import new_work_path
from loanbook.sources.ledger import ParquetLedger
from loanbook.streaming.alerts import FailureAlerts
from loanbook.streaming.per_loan import (
    LastPayments,
    PartnerView,
    with_streaming_payments,
)
from loanbook.streaming.periods import (
    ChangeWindows,
    DeliveryConfirmation,
    EndpointHealth,
)
from loanbook.streaming.replay import batch_by_range, replay
from loanbook.streaming.routing import MovementRouting
from loanbook.streaming.statements import StatementStream


def statement_stream(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    payments_inbox: str | None = None,
) -> DataFrame:
    """Return the statements table maintained from the movement stream."""
    output_dir = output or new_work_path(spark, "statements")
    ledger = with_streaming_payments(
        ParquetLedger(spark, data), payments_inbox, output_dir
    )
    return replay(StatementStream(ledger, output_dir), ledger)


def stream_change_windows(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Count movements and distinct changed loans per three-minute window."""
    job = ChangeWindows(spark, output or new_work_path(spark, "change-windows"))
    return replay(job, ParquetLedger(spark, data))


def stream_movement_routing(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Route on-time, late and invalid movements to separate outputs and return their totals."""
    job = MovementRouting(spark, output or new_work_path(spark, "routing"))
    return replay(job, ParquetLedger(spark, data))


def stream_last_payments(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Return each loan's last payment dates, maintained from the payment stream."""
    job = LastPayments(spark, output or new_work_path(spark, "last-payments"))
    return replay(job, ParquetLedger(spark, data))


def stream_partner_view(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Return the latest document the partner accepted for each loan, from the delivery stream."""
    job = PartnerView(spark, output or new_work_path(spark, "partner-view"))
    return replay(job, ParquetLedger(spark, data))


def stream_endpoint_health(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Aggregate hourly volume, failures, timeouts and latency per endpoint."""
    job = EndpointHealth(spark, output or new_work_path(spark, "endpoint-health"))
    return replay(job, ParquetLedger(spark, data))


def stream_failure_alerts(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Return the throttled alerts raised for consecutive failures in the run log stream."""
    job = FailureAlerts(spark, output or new_work_path(spark, "alerts"))
    return replay(job, ParquetLedger(spark, data), arrival=batch_by_range("run_id"))


def stream_delivery_confirmation(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Count movements delivered within 15 minutes per day, from movement and delivery streams."""
    job = DeliveryConfirmation(spark, output or new_work_path(spark, "confirmation"))
    return replay(job, ParquetLedger(spark, data))
