"""Compute the results of one day of change log polling for all polls at once.

An active poll advances the cursor to the highest id visible at that time. The cursor after any poll
is therefore a running maximum, and a movement is consumed by the first active poll that can see it,
unless the cursor has already passed it. Polls do not need to be evaluated sequentially.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    lit,
    make_dt_interval,
    struct,
    when,
)

from loanbook.functions.dates import day, minute_of_day, seconds_between
from loanbook.functions.money import or_zero
from loanbook.rules import (
    MINUTES_PER_DAY,
    POLL_INTERVAL_SECONDS,
    DEFAULT_SERVICE_HOURS,
    ServiceHours,
)
from loanbook.scaling.joins import materialize_and_broadcast
from loanbook.sources.control import RunContext


def build_poll_schedule(
    movements: DataFrame,
    context: RunContext,
    service_hours: ServiceHours = DEFAULT_SERVICE_HOURS,
    interval_seconds: int = POLL_INTERVAL_SECONDS,
) -> DataFrame:
    """Return one row per poll on the business date, with the cursor before and after the poll.

    There is at most one poll per second, which bounds the size of the windows and the result.
    """
    midnight = day(context.business_date).cast("timestamp_ntz")
    poll_ts = midnight + make_dt_interval(secs=col("id"))
    polls = movements.sparkSession.range(
        0, MINUTES_PER_DAY * 60, interval_seconds, 1
    ).select(
        col("id").alias("poll_second"),
        poll_ts.alias("poll_ts"),
        (
            lit(context.gate_open) & service_hours.holds_minute(minute_of_day(poll_ts))
        ).alias("active"),
    )
    assigned_movements = _assign_movements_to_polls(
        movements, context.business_date, interval_seconds
    )
    max_ids = assigned_movements.groupBy("poll_second").agg(
        F.max("movement_id").alias("highest")
    )

    poll_window = Window.orderBy("poll_second")
    initial_cursor = lit(context.cursor).cast("long")
    max_visible_id = F.max("highest").over(poll_window)
    max_consumed_id = F.max(when(col("active"), col("visible"))).over(poll_window)
    return materialize_and_broadcast(
        polls.filter(midnight.isNotNull())
        .join(max_ids, "poll_second", "left")
        .withColumn("visible", max_visible_id)
        .withColumn("cursor_after", greatest(max_consumed_id, initial_cursor))
        .withColumn(
            "cursor_before",
            coalesce(lag("cursor_after").over(poll_window), initial_cursor),
        )
        .select("poll_second", "poll_ts", "active", "cursor_before", "cursor_after")
    )


def count_polled_movements(
    movements: DataFrame,
    schedule: DataFrame,
    business_date: date | None,
    interval_seconds: int = POLL_INTERVAL_SECONDS,
) -> DataFrame:
    """Count the movements consumed by each poll in ``schedule`` per loan id, including null ids."""
    lookahead_window = Window.orderBy(desc("poll_second"))
    next_active_poll = F.min(
        when(col("active"), struct("poll_ts", "cursor_before"))
    ).over(lookahead_window)
    poll_lookup = schedule.select(
        "poll_second", next_active_poll.alias("taker")
    ).select("poll_second", "taker.*")
    return (
        _assign_movements_to_polls(movements, business_date, interval_seconds)
        .join(broadcast(poll_lookup), "poll_second")
        .filter(col("movement_id") > col("cursor_before"))
        .groupBy("poll_ts", "loan_id")
        .agg(
            count("*").alias("movements"),
            F.max("movement_id").alias("last_movement_id"),
        )
    )


def build_poll_log(schedule: DataFrame, polled_counts: DataFrame) -> DataFrame:
    """Return the schedule with the movement and loan counts for each poll."""
    totals = polled_counts.groupBy("poll_ts").agg(
        F.sum("movements").alias("movements"), count("loan_id").alias("loans")
    )
    return (
        schedule.drop("poll_second")
        .join(totals, "poll_ts", "left")
        .withColumns({name: or_zero(name) for name in ("movements", "loans")})
    )


def _assign_movements_to_polls(
    movements: DataFrame, business_date: date | None, interval_seconds: int
) -> DataFrame:
    """Assign each movement on the business date to the first poll at or after its posting time."""
    today = day(business_date)
    posted_at = col("posted_at")
    seconds_since_midnight = greatest(
        seconds_between(today.cast("timestamp_ntz"), posted_at), lit(0)
    )
    poll_second = (
        ceil(seconds_since_midnight / interval_seconds).cast("long") * interval_seconds
    )
    return movements.filter((col("op_date") == today) & posted_at.isNotNull()).select(
        "movement_id", "loan_id", poll_second.alias("poll_second")
    )
