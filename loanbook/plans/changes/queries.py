"""Named queries on the change log and its cursor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanbook.functions.dates import day
from loanbook.jobs.increments import (
    Increment,
    poll_business_day,
    skip_to_high_water_mark,
)
from loanbook.operators import changelog, sketches
from loanbook.sources.control import ControlStore, read_context
from loanbook.sources.folders import new_work_path
from loanbook.sources.ledger import ParquetLedger


def run_context(spark: SparkSession, data: str) -> DataFrame:
    """Return the business date, day-close status, cursor and the day's high-water mark."""
    ledger = ParquetLedger(spark, data)
    context = read_context(ledger["control_values"])
    day_movements = changelog.filter_by_business_date(
        ledger["movements"], context.business_date
    )
    return changelog.high_water_mark(day_movements).select(
        day(context.business_date).alias("business_date"),
        lit(context.day_close).cast("string").alias("day_close"),
        lit(context.gate_open).alias("gate_open"),
        lit(context.cursor).cast("long").alias("lo"),
        "hi",
    )


def changed_loans(spark: SparkSession, data: str) -> DataFrame:
    """Return the loans with movements after the cursor on the business date."""
    ledger = ParquetLedger(spark, data)
    increment = Increment.up_to_now(ledger, read_context(ledger["control_values"]))
    return increment.moved_loans(ledger).drop("moved_today")


def cursor_advance(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Advance the statement cursor to the high-water mark and return the stored control values."""
    output_dir = output or new_work_path(spark, "cursor")
    control_store = ControlStore.at(spark, f"{output_dir}/control")
    return skip_to_high_water_mark(ParquetLedger(spark, data), control_store)


def late_movements(spark: SparkSession, data: str) -> DataFrame:
    """Return movements after the cursor that an increment skips as outside the business date."""
    ledger = ParquetLedger(spark, data)
    context = read_context(ledger["control_values"])
    return changelog.find_late_movements(
        ledger["movements"], context.business_date, context.cursor
    )


def polling_service(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Return each three-minute poll of the business date with its cursor and consumed changes."""
    return poll_business_day(
        ParquetLedger(spark, data), output or new_work_path(spark, "polls")
    )


def movement_running_balance(spark: SparkSession, data: str) -> DataFrame:
    """Compute each loan's running ledger balance after every movement."""
    return changelog.compute_running_balance(ParquetLedger(spark, data)["movements"])


def daily_high_water_marks(spark: SparkSession, data: str) -> DataFrame:
    """Summarize each business day's id range, volume, changed loans and late postings."""
    return changelog.daily_high_water_marks(ParquetLedger(spark, data)["movements"])


def movements_behind_cursor(spark: SparkSession, data: str) -> DataFrame:
    """Find movements that became visible after a higher id, which a cursor can miss permanently."""
    return changelog.movements_behind_cursor(ParquetLedger(spark, data)["movements"])


def approx_active_loans(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the distinct loans with movements per day and over the trailing 30 days."""
    return sketches.estimate_active_loans(ParquetLedger(spark, data)["movements"])


def approx_busiest_loans(spark: SparkSession, data: str) -> DataFrame:
    """Find each month's heavy-hitter loans in the change log, which are refreshed most often."""
    return sketches.find_heavy_hitter_loans(ParquetLedger(spark, data)["movements"])
