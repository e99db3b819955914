"""Monthly roll rates between aging bands, and Markov chain projections based on them."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_repeat,
    col,
    collect_list,
    date_add,
    element_at,
    exists,
    last_day,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from loanbook.functions.dates import day
from loanbook.functions.money import or_zero, safe_divide, total
from loanbook.rules import AGING_BANDS

REPAID_BAND_ID = AGING_BANDS[-1].band_id + 1
PROJECTED_MONTHS = 18


def with_next_band(snapshots: DataFrame, last_month_end: date) -> DataFrame:
    """Add ``to_band``: the band at the next month end, or ``REPAID_BAND_ID`` if nothing is owed then.

    The value is null at ``last_month_end``, since the following month has not been observed.
    """
    loan_window = Window.partitionBy("loan_id").orderBy("month_end")
    next_month_end = last_day(date_add("month_end", 1))
    has_next_snapshot = lead("month_end").over(loan_window) == next_month_end
    to_band = when(has_next_snapshot, lead("band_id").over(loan_window)).otherwise(
        REPAID_BAND_ID
    )
    return snapshots.withColumn(
        "to_band", when(col("month_end") < day(last_month_end), to_band)
    )


def roll_rates(snapshots: DataFrame, last_month_end: date) -> DataFrame:
    """Return the loan count, balance and share of loans for each month end and band transition."""
    transitions = (
        with_next_band(snapshots, last_month_end)
        .filter(col("to_band").isNotNull())
        .groupBy("month_end", col("band_id").alias("from_band"), "to_band")
        .agg(F.count("*").alias("loans"), total("balance").alias("balance"))
    )
    from_band_total = F.sum("loans").over(Window.partitionBy("month_end", "from_band"))
    return transitions.withColumn("share", safe_divide("loans", from_band_total))


def roll_rate_projection(
    snapshots: DataFrame,
    loans: DataFrame,
    last_month_end: date,
    months: int = PROJECTED_MONTHS,
) -> DataFrame:
    """Project loan counts per product, month and band using each product's pooled roll rates.

    After aggregation, each product has one small transition matrix, which is applied within its row.
    """
    transition_counts = (
        with_next_band(snapshots, last_month_end)
        .join(loans.select("loan_id", "product_id"), "loan_id")
        .groupBy("product_id", "band_id", "to_band")
        .count()
    )
    band = col("band_id")
    count = col("count")
    is_observed = col("to_band").isNotNull()
    from_band_total = F.sum(when(is_observed, count)).over(
        Window.partitionBy("product_id", "band_id")
    )
    initial_distribution = [
        or_zero(F.sum(when(~is_observed & (band == state), count))).cast("double")
        for state in range(REPAID_BAND_ID + 1)
    ]
    markov_chains = (
        transition_counts.withColumn("chance", safe_divide(count, from_band_total))
        .groupBy("product_id")
        .agg(
            collect_list(when(is_observed, struct(band, "to_band", "chance"))).alias(
                "moves"
            ),
            array(*initial_distribution).alias("start"),
        )
        .filter(array_max("start") > 0)
    )
    distributions = aggregate(
        array_repeat(lit(None), months),
        array("start").cast("array<array<double>>"),
        lambda acc, _: array_append(acc, _project_next_month(element_at(acc, -1))),
    )
    monthly_projection = markov_chains.select(
        "product_id", posexplode(distributions).alias("month_no", "spread")
    )
    return monthly_projection.select(
        "product_id",
        "month_no",
        posexplode("spread").alias("band_id", "expected_loans"),
    )


def _project_next_month(distribution: Column) -> Column:
    """Apply the ``moves`` transitions once. A band with no outgoing transitions keeps its loans."""
    transitions = sort_array("moves")

    def project_band_count(current_count: Column, band: Column) -> Column:
        has_outgoing = exists(
            transitions, lambda transition: transition["band_id"] == band
        )
        return aggregate(
            F.filter(transitions, lambda transition: transition["to_band"] == band),
            when(has_outgoing, 0.0).otherwise(current_count),
            lambda acc, transition: acc
            + distribution[transition["band_id"]] * transition["chance"],
        )

    return transform(distribution, project_band_count)
