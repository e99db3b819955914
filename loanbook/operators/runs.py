"""Health metrics for the polling services, computed from their run log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from loanbook.functions.dates import minute_of_day, seconds_between
from loanbook.functions.money import or_zero
from loanbook.rules import DEFAULT_ALERT_RULES, AlertRules, ServiceHours
from loanbook.scaling.slices import running_max, running_sum, slice_hot_keys

OUTAGE_SECONDS = 15 * 60
STREAK_COLUMNS = ("fail_count", "first_failed_run_id", "failing_since")


def flag_service_windows(runs: DataFrame, **windows: ServiceHours) -> DataFrame:
    """Return each run's minute of day and a flag per named window, false if ``run_ts`` is null."""
    minute = col("minute_of_day")
    flags = {
        name: coalesce(hours.holds_minute(minute), lit(False))
        for name, hours in windows.items()
    }
    return runs.select(
        "run_id", minute_of_day("run_ts").alias("minute_of_day")
    ).withColumns(flags)


def has_failed() -> Column:
    """Return whether the run failed. The result is false when ``ok`` is null."""
    return col("ok").eqNullSafe(False)


def should_alert(alert_rules: AlertRules) -> Column:
    return has_failed() & alert_rules.alerts_at(col("fail_count"))


def count_consecutive_failures(
    runs: DataFrame, prior_streaks: DataFrame | None = None
) -> DataFrame:
    """Return each run with its service's consecutive failure count and the start of that streak.

    A success resets the count, and a run with an unknown outcome leaves it unchanged.
    ``prior_streaks`` holds each service's ``STREAK_COLUMNS`` from before the first of these runs.
    """
    weighted_runs = runs.select("service_id", "run_id", "run_ts", "ok").withColumns(
        {"weight": has_failed().cast("long"), "is_new": lit(True)}
    )
    if prior_streaks is not None:
        weighted_runs = weighted_runs.unionByName(
            _streaks_to_weighted_runs(prior_streaks)
        )

    outcome = when(col("ok").isNotNull(), struct("run_id", "ok"))
    resets_count = col("ok") | (has_failed() & ~col("previous.ok").eqNullSafe(False))
    failures_before = (col("failures") - col("weight")).alias("failures")
    running_counts = (
        slice_hot_keys(weighted_runs, ["service_id"], ["run_id"])
        .running(
            failures=running_sum(col("weight")),
            previous=running_max(outcome).before_current_row(),
        )
        .running(
            start=running_max(
                when(resets_count, struct("run_id", "run_ts", failures_before))
            )
        )
    )
    fail_count = or_zero(col("failures") - col("start.failures"))
    return running_counts.rows.filter("is_new").select(
        "run_id",
        "service_id",
        "run_ts",
        "ok",
        fail_count.alias("fail_count"),
        when(fail_count > 0, col("start.run_id")).alias("first_failed_run_id"),
        when(fail_count > 0, col("start.run_ts")).alias("failing_since"),
    )


def compute_failure_streaks(
    runs: DataFrame, alert_rules: AlertRules = DEFAULT_ALERT_RULES
) -> DataFrame:
    """Return each run's failure count and alert flag, plus the streak duration for reminders."""
    failing_seconds = seconds_between(col("failing_since"), col("run_ts")).cast(
        "double"
    )
    is_reminder = has_failed() & alert_rules.reminds_at(col("fail_count"))
    return count_consecutive_failures(runs).select(
        "run_id",
        "service_id",
        "fail_count",
        should_alert(alert_rules).alias("alert"),
        when(is_reminder, failing_seconds).alias("failing_seconds"),
    )


def build_poll_report(
    runs: DataFrame, alert_rules: AlertRules = DEFAULT_ALERT_RULES
) -> DataFrame:
    """Return the statement service's run log with failure streaks and alerts.

    The cursor is forward-filled from earlier runs when a run never reached the ledger.
    """
    runs_by_service = slice_hot_keys(runs, ["service_id"], ["run_id"])
    return (
        runs_by_service.running(cursor=running_max(col("cursor_after")))
        .rows.join(compute_failure_streaks(runs, alert_rules), ["service_id", "run_id"])
        .select(
            col("run_ts").alias("poll_ts"),
            "ok",
            "processed",
            "succeeded",
            "failed",
            "unrecorded",
            col("cursor").alias("cursor_after"),
            "fail_count",
            "alert",
            "failing_seconds",
        )
    )


def service_outages(
    runs: DataFrame, threshold_seconds: int = OUTAGE_SECONDS
) -> DataFrame:
    """Return gaps longer than ``threshold_seconds`` between a service's successful runs."""
    successful_run = when(col("ok"), struct("run_ts", "run_id"))
    timestamped_runs = runs.filter(col("run_ts").isNotNull())
    timeline = slice_hot_keys(
        timestamped_runs, ["service_id"], ["run_ts", "run_id"]
    ).running(last_ok=running_max(successful_run).before_current_row())
    down_from = col("last_ok.run_ts")
    is_timely_success = col("ok") & (
        seconds_between(down_from, col("run_ts")) <= threshold_seconds
    )
    gaps = (
        timeline.rows.filter(
            down_from.isNotNull() & ~is_timely_success.eqNullSafe(True)
        )
        .groupBy(col("last_ok.run_id").alias("last_ok_run_id"), "service_id")
        .agg(
            F.min(down_from).alias("down_from"),
            F.min(when(col("ok"), col("run_ts"))).alias("down_until"),
            count_if(has_failed()).alias("failed_runs"),
            count_if(col("ok").isNull()).alias("unknown_runs"),
        )
    )
    return gaps.filter(col("down_until").isNotNull())


def _streaks_to_weighted_runs(streaks: DataFrame) -> DataFrame:
    """Represent each ongoing streak as its first failed run, weighted by the streak's failure count."""
    return streaks.filter(col("fail_count") > 0).select(
        "service_id",
        col("first_failed_run_id").alias("run_id"),
        col("failing_since").alias("run_ts"),
        lit(False).alias("ok"),
        col("fail_count").alias("weight"),
        lit(False).alias("is_new"),
    )
