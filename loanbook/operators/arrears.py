"""Loan repayment history, reconstructed from schedules and payments only.

Payments are allocated to scheduled principal oldest first (FIFO). Both allocation and arrears
compare cumulative scheduled and paid amounts with a union and a window instead of a range join.
Payments are pre-aggregated to at most one row per loan and day, which bounds window partition size.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    date_add,
    datediff,
    dayofmonth,
    desc,
    explode,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from loanbook.functions.codes import is_not_cancelled
from loanbook.functions.dates import day, calendar_months_between
from loanbook.functions.money import (
    PAID_PRINCIPAL_PARTS,
    from_cents,
    null_safe_sum,
    or_zero,
    to_cents,
)
from loanbook.operators.aging import aging_band_id
from loanbook.operators.schedules import compact_schedule
from loanbook.scaling.slices import running_sum, slice_hot_keys

# Sort order for same-day events: a snapshot includes that day's payments but not its installments.
_PAYMENT, _SNAPSHOT, _INSTALLMENT = range(3)
_MAX_DAY_OF_MONTH = 31


def payment_allocation(
    installments: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Return the principal paid on each installment and the date it was fully settled."""
    schedule_df = installments.filter(col("scheduled_principal") > 0).select(
        "loan_id",
        "installment_no",
        "payable_date",
        to_cents(col("scheduled_principal")).alias("scheduled"),
    )
    sliced_schedule = slice_hot_keys(
        schedule_df, ["loan_id"], ["installment_no"]
    ).running(level=running_sum(col("scheduled")))
    daily_payments_df = (
        _get_principal_payments(payments, as_of)
        .groupBy("loan_id", "paid_date")
        .agg(F.sum("paid").alias("paid"))
        .withColumn(
            "level", F.sum("paid").over(_cumulative_window(["loan_id"], "paid_date"))
        )
    )
    cumulative_df = sliced_schedule.frame.unionByName(
        sliced_schedule.spread(daily_payments_df), allowMissingColumns=True
    )

    level_desc_window = _cumulative_window(
        sliced_schedule.slice_keys, desc("level"), asc_nulls_last("paid_date")
    )
    unbounded_window = level_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated_df = cumulative_df.withColumns(
        {
            "reached_on": F.min("paid_date").over(level_desc_window),
            "shortfall": col("level") - or_zero(F.sum("paid").over(unbounded_window)),
        }
    ).filter(col("installment_no").isNotNull())

    scheduled = col("scheduled")
    shortfall = greatest("shortfall", lit(0))
    settled_date = when(shortfall == 0, col("reached_on"))
    return allocated_df.select(
        "loan_id",
        "installment_no",
        "payable_date",
        from_cents(scheduled - least(shortfall, scheduled)).alias("covered"),
        settled_date.alias("settled_date"),
        datediff(settled_date, "payable_date").alias("days_late"),
    )


def month_end_arrears(
    loans: DataFrame,
    installments: DataFrame,
    payments: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return month-end snapshots of balance, arrears and aging band while a loan is outstanding.

    Snapshots run from the month of ``start_date`` through ``end_date``. If ``end_date`` is not a
    month end, the final snapshot is taken on that date.
    """
    return _build_arrears_snapshots(
        loans, installments, payments, start_date, end_date, _MAX_DAY_OF_MONTH
    )


def compute_monthly_arrears_until(
    loans: DataFrame,
    installments: DataFrame,
    payments: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Like ``month_end_arrears``, but close each period on ``end_date``'s day of the month.

    This makes the final snapshot cover a full month, like the earlier ones.
    """
    closing_day = (
        _MAX_DAY_OF_MONTH if (end_date + timedelta(days=1)).day == 1 else end_date.day
    )
    return _build_arrears_snapshots(
        loans, installments, payments, start_date, end_date, closing_day
    )


def _build_arrears_snapshots(
    loans: DataFrame,
    installments: DataFrame,
    payments: DataFrame,
    start_date: date,
    end_date: date,
    closing_day: int,
) -> DataFrame:
    events_df = (
        _build_payment_events(payments, end_date, closing_day)
        .unionByName(_build_installment_events(installments))
        .unionByName(
            _build_snapshot_events(loans, start_date, end_date, closing_day),
            allowMissingColumns=True,
        )
    )
    event_type, cents = col("kind"), col("cents")
    scheduled_sum = F.sum(when(event_type == _INSTALLMENT, cents).otherwise(0))
    date_window = _cumulative_window(["loan_id"], "day", "kind")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals_df = events_df.withColumns(
        {
            "paid": F.sum(when(event_type == _PAYMENT, cents).otherwise(0)).over(
                date_window
            ),
            "payable": scheduled_sum.over(date_window),
            "lent": scheduled_sum.over(unbounded_window),
        }
    )
    paid = col("paid")
    total_principal = col("lent")
    is_outstanding_snapshot = (
        (event_type == _SNAPSHOT) & (total_principal > 0) & (total_principal > paid)
    )

    # In descending order of cumulative amount, only the unpaid installments precede a snapshot.
    cumulative_cents = when(event_type == _SNAPSHOT, paid).otherwise(col("payable"))
    amount_desc_window = _cumulative_window(
        ["loan_id"], cumulative_cents.desc(), "kind"
    )
    oldest_unpaid_date = F.min(when(event_type == _INSTALLMENT, col("day"))).over(
        amount_desc_window
    )
    return (
        totals_df.filter(is_outstanding_snapshot | (event_type == _INSTALLMENT))
        .withColumn("days_late", greatest(datediff("day", oldest_unpaid_date), lit(0)))
        .filter(event_type == _SNAPSHOT)
        .select(
            "loan_id",
            col("day").alias("month_end"),
            from_cents(total_principal - paid).alias("balance"),
            from_cents(greatest(col("payable") - paid, lit(0))).alias("arrears"),
            "days_late",
            aging_band_id(col("days_late")).alias("band_id"),
        )
    )


def _cumulative_window(
    partition_by: list[str] | tuple[str, ...], *order_by: Column | str
) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _get_principal_payments(payments: DataFrame, end_date: date) -> DataFrame:
    payment_lines_df = payments.filter(
        col("loan_id").isNotNull() & (col("paid_date") <= day(end_date))
    )
    paid_cents = to_cents(null_safe_sum(PAID_PRINCIPAL_PARTS))
    return payment_lines_df.select("loan_id", "paid_date", paid_cents.alias("paid"))


def _closing_date(
    from_date: Column, closing_day: int, month_offset: Column | int = 0
) -> Column:
    """Return the first closing date on or after ``from_date``, shifted by ``month_offset`` months.

    In shorter months, the closing day is clamped to the last day of the month.
    """
    rollover_months = (dayofmonth(from_date) > closing_day).cast("int")
    closing_month = add_months(
        trunc(from_date, "month"), rollover_months + month_offset
    )
    return least(date_add(closing_month, closing_day - 1), last_day(closing_month))


def _build_payment_events(
    payments: DataFrame, end_date: date, closing_day: int
) -> DataFrame:
    """Sum the principal paid, in cents, per loan and monthly snapshot date."""
    snapshot_date = least(_closing_date(col("paid_date"), closing_day), day(end_date))
    return (
        _get_principal_payments(payments, end_date)
        .groupBy("loan_id", snapshot_date.alias("day"))
        .agg(F.sum("paid").alias("cents"), lit(_PAYMENT).alias("kind"))
    )


def _build_installment_events(installments: DataFrame) -> DataFrame:
    principal = col("scheduled_principal")
    payable_date = col("payable_date")
    eligible_df = installments.filter((principal > 0) & payable_date.isNotNull())
    schedule_df = compact_schedule(eligible_df, payable_date, cents=to_cents(principal))
    return schedule_df.withColumn("kind", lit(_INSTALLMENT))


def _build_snapshot_events(
    loans: DataFrame, start_date: date, end_date: date, closing_day: int
) -> DataFrame:
    effective_start = greatest("start_date", day(start_date))
    started_loans_df = loans.dropna(subset="start_date").filter(
        is_not_cancelled() & (effective_start <= day(end_date))
    )
    max_month_offset = calendar_months_between(
        _closing_date(effective_start, closing_day), day(end_date)
    )
    month_no = explode(sequence(lit(0), max_month_offset))
    snapshot_date = least(
        _closing_date(effective_start, closing_day, col("month_no")), day(end_date)
    )
    return started_loans_df.withColumn("month_no", month_no).select(
        "loan_id", snapshot_date.alias("day"), lit(_SNAPSHOT).alias("kind")
    )
