"""Change data capture on the ledger: changes since a cursor, and movements a cursor can miss."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from loanbook.functions.dates import day, millis_between
from loanbook.functions.money import from_cents, or_zero, to_cents
from loanbook.scaling.slices import running_min, running_sum, slice_hot_keys


def filter_by_business_date(
    movements: DataFrame, business_date: date | None
) -> DataFrame:
    return movements.filter(col("op_date") == day(business_date))


def high_water_mark(movements: DataFrame) -> DataFrame:
    """Return one row with ``hi``, the maximum movement ID, or null if there are no movements."""
    return movements.select(F.max("movement_id").alias("hi"))


def moved_loans(movements: DataFrame, business_date: date | None) -> DataFrame:
    """Return each loan's movement count, last movement ID and activity flag for the business date."""
    return (
        movements.filter(col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(
            count("*").alias("movements"),
            F.max("movement_id").alias("last_movement_id"),
            (count_if(col("op_date") == day(business_date)) > 0).alias("moved_today"),
        )
    )


def find_late_movements(
    movements: DataFrame, business_date: date | None, lo: int
) -> DataFrame:
    """Return movements after cursor ``lo`` that an incremental run's business date filter skips.

    ``loan_covered`` indicates whether another movement triggers a refresh of the loan anyway.
    """
    current_date = day(business_date)
    op_date = col("op_date")
    new_movements_df = movements.filter(
        current_date.isNotNull() & (col("movement_id") > lo)
    )
    refreshed_loans_df = (
        new_movements_df.filter(op_date == current_date).select("loan_id").distinct()
    )
    skipped_df = new_movements_df.filter(~op_date.eqNullSafe(current_date)).select(
        "movement_id", "loan_id", "op_date"
    )
    lateness = when(op_date < current_date, "back_dated").when(
        op_date > current_date, "future_dated"
    )
    return (
        slice_hot_keys(skipped_df, ["loan_id"], ["movement_id"])
        .join(refreshed_loans_df.withColumn("covered", lit(True)), "left")
        .select(
            *skipped_df.columns,
            lateness.otherwise("undated").alias("lateness"),
            col("covered").isNotNull().alias("loan_covered"),
        )
    )


def movements_behind_cursor(movements: DataFrame) -> DataFrame:
    """Return out-of-order movements: those posted after a movement with a higher ID.

    A poll in the ``exposure_ms`` between the two advances the cursor past the lower ID, so that
    movement is skipped permanently.
    """
    posted_at = col("posted_at")
    overtaken_at = col("overtaken_at")
    posted_df = movements.filter(posted_at.isNotNull()).select(
        "movement_id", "loan_id", "posted_at"
    )
    sliced_movements = slice_hot_keys(posted_df, [], ["movement_id"])
    return (
        sliced_movements.running(descending=True, overtaken_at=running_min(posted_at))
        .rows.filter(overtaken_at < posted_at)
        .withColumn("exposure_ms", millis_between(overtaken_at, posted_at))
    )


def compute_running_balance(movements: DataFrame) -> DataFrame:
    """Return each movement's row number and running balance within its loan, ordered by ID."""
    entries_df = movements.filter(col("loan_id").isNotNull())
    running_totals = slice_hot_keys(entries_df, ["loan_id"], ["movement_id"]).running(
        entry_no=running_sum(lit(1)), cents=running_sum(to_cents(or_zero("amount")))
    )
    balance = from_cents(col("cents")).alias("balance")
    return running_totals.rows.select("movement_id", "loan_id", "entry_no", balance)


def daily_high_water_marks(movements: DataFrame) -> DataFrame:
    """Return movement and loan counts, ID range and late-posted count per business date."""
    return (
        movements.filter(col("op_date").isNotNull())
        .groupBy("op_date")
        .agg(
            count("*").alias("movements"),
            count_distinct("loan_id").alias("loans"),
            F.min("movement_id").alias("first_movement_id"),
            F.max("movement_id").alias("high_water_mark"),
            count_if(col("posted_at").cast("date") > col("op_date")).alias(
                "posted_later"
            ),
        )
    )
