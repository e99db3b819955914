"""Outcomes, rejections, audit records and totals derived from the delivery log.

The log may contain exact duplicates. Operators deduplicate after selecting their columns, so large
request and response payloads are shuffled only when the output includes them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from loanbook.functions.dates import seconds_between
from loanbook.functions.outcomes import FIRST_ERROR_CODE, outcome_columns, was_accepted
from loanbook.scaling.slices import running_max, slice_hot_keys

# The audit service's IDs for a loan statement and for the service that sends it.
STATEMENT_OBJECT_TYPE = 1
STATEMENT_SERVICE_ID = 1
ATTEMPTS_PER_DELIVERY = 1

OUTCOME_COLUMNS = ("status_code", "reason", "message", "ok", "elapsed_ms")
DELIVERY_ORDER = ("finished_at", "delivery_id")


def classify_outcomes(deliveries: DataFrame) -> DataFrame:
    """Normalize each attempt's raw response or error into the standard outcome columns."""
    return deliveries.withColumns(outcome_columns())


def get_delivery_outcomes(deliveries: DataFrame) -> DataFrame:
    """Return one normalized outcome per delivery."""
    outcomes_df = classify_outcomes(deliveries)
    return outcomes_df.select("delivery_id", "object_key", *OUTCOME_COLUMNS).distinct()


def get_rejected_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return failed deliveries with the columns needed to debug or retry them."""
    failed_df = classify_outcomes(deliveries.filter(~was_accepted()))
    return failed_df.select(
        "delivery_id",
        "run_id",
        "object_key",
        "end_point",
        "status_code",
        "reason",
        "message",
        "original_request",
    ).distinct()


def build_audit_records(deliveries: DataFrame) -> DataFrame:
    """Build one audit record per delivery. Failed deliveries have a null ``accepted_at``."""
    audit_df = classify_outcomes(deliveries).select(
        "delivery_id",
        "run_id",
        "object_key",
        "original_request",
        "end_point",
        *OUTCOME_COLUMNS,
        when(col("ok"), col("finished_at")).alias("accepted_at"),
        col("finished_at").cast("date").alias("audit_date"),
        lit(STATEMENT_OBJECT_TYPE).alias("object_type"),
        lit(STATEMENT_SERVICE_ID).alias("service_id"),
        lit(ATTEMPTS_PER_DELIVERY).alias("attempts"),
    )
    return audit_df.distinct()


def compute_delivery_totals(attempts: DataFrame) -> DataFrame:
    """Return one row of success and failure counts. ``attempts`` must already be deduplicated."""
    return attempts.select(was_accepted().alias("ok")).select(*_outcome_counts())


def summarize_deliveries(deliveries: DataFrame, service_runs: DataFrame) -> DataFrame:
    """Return each run's success and failure counts and seconds until its last delivery finished."""
    attempts_df = deliveries.select(
        "delivery_id", "run_id", "finished_at", was_accepted().alias("ok")
    )
    last_finished_at = F.max("finished_at").alias("finished_at")
    totals_df = (
        attempts_df.distinct()
        .groupBy("run_id")
        .agg(*_outcome_counts(), last_finished_at)
    )
    duration_seconds = seconds_between(col("run_ts"), col("finished_at")).cast("double")
    return totals_df.join(
        service_runs.select("run_id", "run_ts"), "run_id", "left"
    ).select(
        "run_id", "processed", "succeeded", "failed", duration_seconds.alias("seconds")
    )


def audit_summary(deliveries: DataFrame) -> DataFrame:
    """Count the audit writes that succeeded, failed or were never attempted in each run."""
    write_succeeded = col("audit_error").isNull() & (
        col("audit_status_code") < FIRST_ERROR_CODE
    )
    audit_writes_df = deliveries.select(
        "delivery_id", "run_id", write_succeeded.alias("verdict")
    ).distinct()
    is_recorded = col("verdict")
    return audit_writes_df.groupBy("run_id").agg(
        count_if(is_recorded).alias("recorded"),
        count_if(~is_recorded).alias("unrecorded"),
        count_if(is_recorded.isNull()).alias("not_audited"),
    )


def find_undelivered_loans(deliveries: DataFrame) -> DataFrame:
    """Return loans whose latest delivery failed, with the failure count since the last success."""
    attempts_df = deliveries.select(
        "object_key", *DELIVERY_ORDER, was_accepted().alias("ok")
    )
    sliced_attempts = slice_hot_keys(
        attempts_df.distinct(), ["object_key"], DELIVERY_ORDER, costly=True
    )
    return (
        sliced_attempts.running(descending=True, made_good=running_max(col("ok")))
        .rows.filter(~col("made_good"))
        .groupBy("object_key")
        .agg(
            F.max(struct(*DELIVERY_ORDER))["delivery_id"].alias("last_delivery_id"),
            count("*").alias("failures"),
        )
    )


def _outcome_counts() -> list[Column]:
    return [
        count("*").alias("processed"),
        count_if("ok").alias("succeeded"),
        count_if(~col("ok")).alias("failed"),
    ]
