"""Reconstruct the partner's state from sent documents and reconcile it with the ledger."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    map_contains_key,
    sequence,
    struct,
    when,
)

from loanbook.delivery import layout
from loanbook.functions.codes import is_open
from loanbook.functions.dates import millis_between
from loanbook.functions.documents import parse_json_fields
from loanbook.functions.money import MONEY_TYPE
from loanbook.functions.outcomes import was_accepted
from loanbook.operators.deliveries import DELIVERY_ORDER
from loanbook.operators.profile import with_balances
from loanbook.scaling.slices import (
    running_max,
    running_min,
    running_sum,
    slice_hot_keys,
)

VALID = "valid"
METRIC_COLUMNS = (
    "account_status",
    "principal_balance",
    "past_due_principal",
    "days_past_due",
)
REQUIRED_FIELDS = (
    layout.LOAN_ID,
    layout.ACCOUNT_STATUS,
    layout.PAST_DUE_PRINCIPAL,
    layout.DAYS_PAST_DUE,
)

AMOUNT_PATTERN = r"\A-?\d{1,10}(\.\d{1,2})?\z"
INTEGER_PATTERN = r"\A-?\d{1,9}\z"


def parse_sent_documents(deliveries: DataFrame) -> DataFrame:
    """Add a validation status (``verdict``) and, for valid documents, metrics and ``key_matches``."""
    fields = col("fields")
    parsed_columns = {
        "account_status": fields[layout.ACCOUNT_STATUS],
        "principal_balance": fields[layout.PRINCIPAL_BALANCE].try_cast(MONEY_TYPE),
        "past_due_principal": fields[layout.PAST_DUE_PRINCIPAL].try_cast(MONEY_TYPE),
        "days_past_due": fields[layout.DAYS_PAST_DUE].try_cast("int"),
        "key_matches": fields[layout.LOAN_ID] == col("object_key").cast("string"),
    }
    is_valid = col("verdict") == VALID
    # The explode stops the optimizer from inlining the JSON parsing into every downstream filter.
    return (
        deliveries.withColumn(
            "fields", explode(array(parse_json_fields(col("original_request"))))
        )
        .withColumn("verdict", _validation_status(col("original_request"), fields))
        .withColumns(
            {name: when(is_valid, column) for name, column in parsed_columns.items()}
        )
        .drop("fields")
    )


def validate_documents(deliveries: DataFrame) -> DataFrame:
    """Return one validation result per delivery, keeping the raw payload of invalid documents."""
    invalid_payload = when(col("verdict") != VALID, col("original_request"))
    validated_df = parse_sent_documents(deliveries).withColumn(
        "original_request", invalid_payload
    )
    return validated_df.select(
        "delivery_id",
        "object_key",
        "verdict",
        *METRIC_COLUMNS,
        "key_matches",
        "original_request"
    ).distinct()


def sent_statement_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each loan's accepted metrics, with send counts per version."""
    accepted_df = _get_accepted_metrics(
        deliveries.filter(col("finished_at").isNotNull())
    ).distinct()
    metrics = struct(*METRIC_COLUMNS)
    previous_delivery = running_max(
        struct(*DELIVERY_ORDER, metrics.alias("figures"))
    ).before_current_row()
    starts_version = ~metrics.eqNullSafe(col("previous.figures"))
    versioned_deliveries_df = (
        slice_hot_keys(accepted_df, ["object_key"], DELIVERY_ORDER, costly=True)
        .running(previous=previous_delivery)
        .running(version_no=running_sum(starts_version.cast("int")))
        .rows
    )
    # A delivery that starts a version also closes the previous one, so explode it into both groups.
    closes_previous_version = starts_version & col("previous").isNotNull()
    version_offset = explode(sequence(lit(0), closes_previous_version.cast("int")))
    is_own_version = col("back") == 0
    versions_df = (
        versioned_deliveries_df.withColumn("back", version_offset)
        .groupBy("object_key", (col("version_no") - col("back")).alias("version_no"))
        .agg(
            F.min(when(is_own_version, metrics)).alias("figures"),
            F.min("finished_at").alias("valid_from"),
            F.min(when(~is_own_version, col("finished_at"))).alias("valid_to"),
            count_if(is_own_version).alias("sends"),
        )
    )
    return versions_df.select(
        "object_key", "version_no", "figures.*", "valid_from", "valid_to", "sends"
    )


def partner_drift(deliveries: DataFrame, loans: DataFrame) -> DataFrame:
    """Return loans that are stale or missing at the partner, or sent but absent from the ledger."""
    latest_delivery = F.max(
        struct(*DELIVERY_ORDER, "principal_balance", "past_due_principal")
    )
    sent_df = (
        _get_accepted_metrics(deliveries)
        .groupBy(col("object_key").alias("loan_id"))
        .agg(
            latest_delivery["principal_balance"].alias("sent_principal"),
            latest_delivery["past_due_principal"].alias("sent_past_due"),
            latest_delivery["delivery_id"].alias("delivery_id"),
        )
    )
    ledger_df = with_balances(loans).select(
        "loan_id",
        col("principal_balance").alias("ledger_principal"),
        col("past_due_principal").alias("ledger_past_due"),
        coalesce(is_open(), lit(False)).alias("open"),
    )
    principal_matches = col("ledger_principal").eqNullSafe(col("sent_principal"))
    past_due_matches = col("ledger_past_due").eqNullSafe(col("sent_past_due"))
    drift_type = (
        when(col("open").isNull(), "unknown_loan")
        .when(col("delivery_id").isNull(), when(col("open"), "never_sent"))
        .when(~(principal_matches & past_due_matches), "stale")
    )
    comparison_df = ledger_df.join(sent_df, "loan_id", "full").select(
        "loan_id",
        drift_type.alias("finding"),
        "ledger_principal",
        "ledger_past_due",
        "sent_principal",
        "sent_past_due",
        "delivery_id",
    )
    return comparison_df.filter(col("finding").isNotNull())


def partner_view(deliveries: DataFrame) -> DataFrame:
    """Return each loan's latest delivery and latest accepted document. Supports streaming input.

    Both are ``max`` aggregates, so duplicates and out-of-order arrival do not affect the result.
    """
    latest_delivery = F.max(struct(*DELIVERY_ORDER, was_accepted().alias("ok")))
    latest_accepted = F.max(
        when(was_accepted(), struct(*DELIVERY_ORDER, "original_request"))
    )
    return deliveries.groupBy("object_key").agg(
        latest_delivery["delivery_id"].alias("last_delivery_id"),
        latest_delivery["ok"].alias("in_sync"),
        latest_accepted["delivery_id"].alias("accepted_delivery_id"),
        latest_accepted["finished_at"].alias("accepted_at"),
        latest_accepted["original_request"].alias("accepted_document"),
    )


def delivery_lag(movements: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Match each movement since the delivery log began to its loan's next accepted delivery.

    This forward as-of join unions movements and deliveries into one timeline per loan and scans it
    in descending order, which avoids the row explosion of a many-to-many join.
    """
    log_start = deliveries.select(F.min("finished_at")).scalar()
    posted_df = movements.filter(
        col("loan_id").isNotNull() & (col("posted_at") >= log_start)
    )
    accepted_df = deliveries.filter(
        was_accepted() & col("finished_at").isNotNull()
    ).select(
        col("object_key").alias("loan_id"),
        col("finished_at").alias("at"),
        "delivery_id",
    )
    timeline_df = posted_df.select(
        "loan_id", col("posted_at").alias("at"), "movement_id"
    ).unionByName(accepted_df.distinct(), allowMissingColumns=True)
    # A movement has a null delivery ID, so it sorts before a delivery with the same timestamp.
    delivery = when(col("delivery_id").isNotNull(), struct("at", "delivery_id"))
    matched_timeline = slice_hot_keys(
        timeline_df, ["loan_id"], ["at", "delivery_id", "movement_id"]
    ).running(descending=True, match=running_min(delivery))
    return matched_timeline.rows.filter(col("movement_id").isNotNull()).select(
        "movement_id",
        "loan_id",
        "match.delivery_id",
        millis_between(col("at"), col("match.at")).alias("lag_ms"),
    )


def _get_accepted_metrics(deliveries: DataFrame) -> DataFrame:
    """Return the metrics of accepted deliveries that have a valid document."""
    parsed_df = parse_sent_documents(deliveries.filter(was_accepted()))
    return parsed_df.filter(col("verdict") == VALID).select(
        "object_key", *DELIVERY_ORDER, *METRIC_COLUMNS
    )


def _validation_status(document: Column, fields: Column) -> Column:
    """Return the first validation error, or ``valid``. Only the principal balance is nullable."""
    has_null_required_field = reduce(
        or_, (fields[name].isNull() for name in REQUIRED_FIELDS)
    )
    has_valid_numbers = (
        fields[layout.PRINCIPAL_BALANCE].rlike(AMOUNT_PATTERN)
        & fields[layout.PAST_DUE_PRINCIPAL].rlike(AMOUNT_PATTERN)
        & fields[layout.DAYS_PAST_DUE].rlike(INTEGER_PATTERN)
    )
    return (
        when(document.isNull() | (document == ""), "empty")
        .when(fields.isNull(), "malformed")
        .when(
            has_null_required_field
            | ~map_contains_key(fields, layout.PRINCIPAL_BALANCE),
            "missing_field",
        )
        .when(~has_valid_numbers, "bad_value")
        .otherwise(VALID)
    )
