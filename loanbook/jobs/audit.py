"""Write audit records idempotently and forward them to an audit service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loanbook.delivery.outbox import Outbox
from loanbook.delivery.sender import Sender
from loanbook.functions.dates import Clock
from loanbook.functions.documents import to_json_document
from loanbook.functions.outcomes import was_accepted
from loanbook.operators.deliveries import build_audit_records
from loanbook.sources.schemas import SCHEMAS
from loanbook.sources.tables import Table, create_empty_df


def audit_table(spark: SparkSession, path: str) -> Table:
    schema = build_audit_records(create_empty_df(spark, SCHEMAS["deliveries"])).schema
    return Table(spark, path, schema, partition_by="audit_date")


def append_audit(deliveries: DataFrame, table: Table) -> DataFrame:
    """Append an audit record for each delivery that lacks one, and return the full table.

    The anti join only reads existing records within the incoming id range, so min/max statistics
    let the scan skip historical files.
    """
    delivery_id = col("delivery_id")
    min_id, max_id = deliveries.select(F.min(delivery_id), F.max(delivery_id)).first()
    existing_records = table.read().filter(
        delivery_id.between(lit(min_id), lit(max_id))
    )
    new_records = build_audit_records(deliveries).join(
        existing_records, "delivery_id", "anti"
    )
    table.append(new_records.hint("rebalance", "audit_date"))
    return table.read()


def forward_audit(
    records: DataFrame,
    batch_name: str,
    outbox: Outbox,
    sender: Sender | None,
    clock: Clock,
) -> DataFrame:
    """Send a batch of audit records as JSON, and return the persisted acknowledgements.

    If ``sender`` is None, auditing is disabled and nothing is sent. A rejection or error affects
    only that record, which is marked as not ``recorded``.
    """
    if sender is not None:
        outbox.put(batch_name, _audit_requests(records))
        outbox.send(batch_name, sender, clock)
    return _to_acknowledgements(outbox.attempts_of(batch_name))


def forward_new_audit(
    records: DataFrame, outbox: Outbox, sender: Sender | None, clock: Clock
) -> DataFrame:
    """Send the records not yet in the outbox, and return all of the outbox's acknowledgements.

    A partially sent batch from an earlier run is completed first.
    """
    if sender is not None:
        batch_names = outbox.requests.batch_names()
        if batch_names:
            outbox.send(batch_names[-1], sender, clock)
        new_records = records.join(outbox.requests.read(), "delivery_id", "anti")
        forward_audit(
            new_records,
            f"records_{outbox.requests.log.next_number()}",
            outbox,
            sender,
            clock,
        )
    return _to_acknowledgements(outbox.attempts.read())


def with_audit_results(attempts: DataFrame, audit_attempts: DataFrame) -> DataFrame:
    """Enrich delivery attempts with the error and status code from forwarding their audit records."""
    audit_results = audit_attempts.select(
        "delivery_id",
        col("error_message").alias("audit_error"),
        col("status_code").alias("audit_status_code"),
    )
    base_attempts = attempts.drop("audit_error", "audit_status_code")
    return base_attempts.join(audit_results, "delivery_id", "left").select(
        *attempts.columns
    )


def _audit_requests(records: DataFrame) -> DataFrame:
    return records.select(
        "delivery_id",
        "run_id",
        "object_key",
        col("delivery_id").cast("string").alias("idempotency_key"),
        to_json_document(records.columns).alias("original_request"),
    )


def _to_acknowledgements(attempts: DataFrame) -> DataFrame:
    return attempts.select(
        "delivery_id",
        "run_id",
        "object_key",
        was_accepted().alias("recorded"),
        col("original_request").alias("audit_document"),
    )
