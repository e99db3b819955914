"""Named queries that deliver statements to stub endpoints or report on past deliveries."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanbook.delivery.layout import extract_key_metrics
from loanbook.delivery.outbox import Outbox
from loanbook.delivery.sender import Sender
from loanbook.delivery.standins import StubAuditService, StandInPartner
from loanbook.jobs.audit import append_audit, audit_table, forward_new_audit
from loanbook.jobs.exports import validate_sent_documents
from loanbook.jobs.restart_drill import run_restart_drill
from loanbook.jobs.service import ServiceState, StatementService
from loanbook.operators import deliveries, partner, runs, sketches
from loanbook.plans.defaults import NOW
from loanbook.rules import DEFAULT_SERVICE_HOURS, ServiceHours
from loanbook.sources.folders import new_work_path
from loanbook.sources.ledger import ParquetLedger
from loanbook.sources.tables import Table
from loanbook.streaming.per_loan import with_streaming_payments

OVERNIGHT_HOURS = ServiceHours.between("22:00", "06:00")


def refresh_cycle(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    now: datetime = NOW,
    payments_inbox: str | None = None,
) -> DataFrame:
    """Run one increment (build, send, audit, advance the cursor) and return the audit records."""
    output_dir = output or new_work_path(spark, "service")
    service = _build_simulated_service(spark, data, output_dir, now)
    service = replace(
        service,
        ledger=with_streaming_payments(service.ledger, payments_inbox, output_dir),
    )
    service.refresh()
    return service.state.audit.read().select(
        "object_key",
        "status_code",
        "reason",
        "ok",
        "accepted_at",
        "audit_date",
        "attempts",
        "original_request",
        *extract_key_metrics("original_request"),
        lit(service.context().cursor).cast("long").alias("cursor_after"),
    )


def refresh_restart(
    spark: SparkSession, data: str, output: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Interrupt and resume an increment twice, then return the persisted state per loan."""
    return run_restart_drill(_build_simulated_service(spark, data, output, now))


def portfolio_delivery(
    spark: SparkSession, data: str, output: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Deliver the whole open portfolio, as in an initial load, and return the stored outcomes."""
    service = _build_simulated_service(spark, data, output, now, audit=False)
    attempts = service.deliver_portfolio(label=f"{now:%Y%m%dT%H%M%S}")
    return deliveries.classify_outcomes(attempts).select(
        "object_key", "original_request", "status_code", "reason", "ok", "elapsed_ms"
    )


def failed_delivery_replay(
    spark: SparkSession, data: str, output: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Send a new statement for each loan whose last delivery failed and return the outcomes."""
    service = _build_simulated_service(spark, data, output, now, audit=False)
    return service.replay_failures(service.ledger["deliveries"])


def audit_log_write(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Return the audit table after appending the delivery log twice; the append is idempotent."""
    delivery_log = ParquetLedger(spark, data)["deliveries"]
    audit = audit_table(spark, output or new_work_path(spark, "audit"))
    append_audit(delivery_log, audit)
    return append_audit(delivery_log, audit)


def audit_forwarding(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    now: datetime = NOW,
    concurrency: int | None = None,
) -> DataFrame:
    """Forward each audit record to the audit service once and return the stored acknowledgements.

    ``concurrency`` defaults to the cluster's default parallelism, so every core sends.
    """
    records = deliveries.build_audit_records(ParquetLedger(spark, data)["deliveries"])
    outbox = Outbox.at(spark, output or new_work_path(spark, "audit-outbox"))
    sender = Sender(
        StubAuditService(), concurrency or spark.sparkContext.defaultParallelism
    )
    return forward_new_audit(records, outbox, sender, lambda: now)


def delivery_outcomes(spark: SparkSession, data: str) -> DataFrame:
    """Normalize raw transport responses and errors into delivery outcomes."""
    return deliveries.get_delivery_outcomes(ParquetLedger(spark, data)["deliveries"])


def rejected_deliveries(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write failed deliveries to a table with their status code, reason, response and document."""
    rejected = deliveries.get_rejected_deliveries(
        ParquetLedger(spark, data)["deliveries"]
    )
    return Table(spark, output or new_work_path(spark, "rejected")).replace(rejected)


def delivery_summary(spark: SparkSession, data: str) -> DataFrame:
    """Summarize each run's duration and its processed, succeeded and failed statement counts."""
    ledger = ParquetLedger(spark, data)
    return deliveries.summarize_deliveries(ledger["deliveries"], ledger["service_runs"])


def audit_summary(spark: SparkSession, data: str) -> DataFrame:
    """Count the audit records that the audit service did and did not record, per run."""
    return deliveries.audit_summary(ParquetLedger(spark, data)["deliveries"])


def approx_delivery_latency(spark: SparkSession, data: str) -> DataFrame:
    """Estimate median and tail latency per endpoint and day."""
    return sketches.estimate_delivery_latency(ParquetLedger(spark, data)["deliveries"])


def sent_document_validation(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Parse sent documents into typed columns and quarantine the invalid ones."""
    delivery_log = ParquetLedger(spark, data)["deliveries"]
    return validate_sent_documents(
        delivery_log, output or new_work_path(spark, "documents")
    )


def sent_statement_history(spark: SparkSession, data: str) -> DataFrame:
    """Return the version history of each loan's statement at the partner, including resends."""
    return partner.sent_statement_history(ParquetLedger(spark, data)["deliveries"])


def partner_drift(spark: SparkSession, data: str) -> DataFrame:
    """Find loans whose balances at the partner are missing or differ from the ledger."""
    ledger = ParquetLedger(spark, data)
    return partner.partner_drift(ledger["deliveries"], ledger["loans"])


def delivery_lag(spark: SparkSession, data: str) -> DataFrame:
    """Compute the lag between each movement and the next accepted delivery for its loan."""
    ledger = ParquetLedger(spark, data)
    return partner.delivery_lag(ledger["movements"], ledger["deliveries"])


def service_window_flags(spark: SparkSession, data: str) -> DataFrame:
    """Flag the logged polls that fall within the daytime and overnight service windows."""
    run_log = ParquetLedger(spark, data)["service_runs"]
    return runs.flag_service_windows(
        run_log, in_service=DEFAULT_SERVICE_HOURS, in_overnight=OVERNIGHT_HOURS
    )


def failure_streaks(spark: SparkSession, data: str) -> DataFrame:
    """Count each service's consecutive failed runs and flag those that raise an alert."""
    return runs.compute_failure_streaks(ParquetLedger(spark, data)["service_runs"])


def service_outages(spark: SparkSession, data: str) -> DataFrame:
    """Find periods in which a service had no successful poll for more than 15 minutes."""
    return runs.service_outages(ParquetLedger(spark, data)["service_runs"])


def _build_simulated_service(
    spark: SparkSession,
    data: str,
    output: str | None,
    now: datetime,
    audit: bool = True,
) -> StatementService:
    """Build a statement service with a fixed clock and a stub partner."""
    state = ServiceState.at(spark, output or new_work_path(spark, "service"))
    return StatementService(
        ParquetLedger(spark, data), state, Sender(StandInPartner()), lambda: now, audit
    )
