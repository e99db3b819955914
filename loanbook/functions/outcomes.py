"""Normalize raw delivery attempts, with or without a response, into a common outcome schema."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

READ_TIMEOUT = "read_timeout"
FIRST_ERROR_CODE = 400

# Status code and reason recorded for an attempt that received no response.
TIMEOUT_CODE = 504
TIMEOUT_REASON = "Timeout Error"
FAILURE_CODE = 500
FAILURE_REASON = "Task Exception"


def has_response() -> Column:
    return col("error_kind").isNull()


def timed_out() -> Column:
    """Return whether the attempt hit a read timeout. A connect timeout is a generic failure."""
    return col("error_kind").eqNullSafe(READ_TIMEOUT)


def was_accepted() -> Column:
    """Return whether the receiver responded with a status code below 400. Never null."""
    return has_response() & coalesce(col("status_code") < FIRST_ERROR_CODE, lit(False))


def outcome_columns() -> dict[str, Column]:
    """Return the normalized outcome columns. An error overrides any response in the same row."""

    def select_by_outcome(
        response_column: str, on_timeout: int | str, on_failure: int | str
    ) -> Column:
        return (
            when(has_response(), col(response_column))
            .when(timed_out(), on_timeout)
            .otherwise(on_failure)
        )

    return {
        "status_code": select_by_outcome("status_code", TIMEOUT_CODE, FAILURE_CODE),
        "reason": select_by_outcome("reason", TIMEOUT_REASON, FAILURE_REASON),
        "message": when(has_response(), col("response_text")).otherwise(
            col("error_message")
        ),
        "ok": was_accepted(),
        "elapsed_ms": when(has_response(), col("elapsed_ms")),
    }
