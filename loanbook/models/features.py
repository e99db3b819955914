"""Loan features for the credit models. All are point-in-time: they use no data from later dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    lag,
    log,
    log1p,
    posexplode,
    signum,
    upper,
    when,
)

from loanbook.functions.money import or_zero, safe_divide
from loanbook.operators.profile import term_days

TERM_FEATURES = (
    "product",
    "branch",
    "frequency",
    "size",
    "term",
    "rate",
    "unknown_terms",
)
CUSTOMER_FEATURES = ("earlier_loans", "defaulted_before", "earlier_default_share")
BEHAVIOUR_FEATURES = (
    "lateness",
    "band_path",
    "arrears_share",
    "arrears_trend",
    "paid_this_month",
    "late_month_share",
    "earlier_cure_share",
    "worst_lateness",
    "age",
)


def with_term_features(loans: DataFrame) -> DataFrame:
    """Add ``TERM_FEATURES``: each loan's terms at origination."""
    numeric_features = {
        "size": log(col("amount").cast("double") / 10_000),
        "term": log(term_days() / 365),
        "rate": col("fixed_rate").cast("double") / 10,
    }
    missing_terms = concat_ws(
        ",", *(when(value.isNull(), name) for name, value in numeric_features.items())
    )
    return loans.withColumns(
        {
            "product": col("product_id").cast("string"),
            "branch": col("branch_id").cast("string"),
            "frequency": upper("frequency_id"),
            "unknown_terms": missing_terms,
            **numeric_features,
        }
    )


def with_customer_features(loans: DataFrame) -> DataFrame:
    """Add ``CUSTOMER_FEATURES``: the customer's loans and defaults before this loan's start date.

    Events are pre-aggregated by day, so even the largest customer has at most one row per day.
    """
    start_date = col("start_date")
    first_default_date = col("first_default_date")
    event_dates = array(
        start_date, when(first_default_date >= start_date, first_default_date)
    )
    daily_counts = (
        loans.select(
            "customer_id", posexplode(event_dates).alias("is_default", "start_date")
        )
        .dropna()
        .groupBy("customer_id", "start_date")
        .agg(
            F.sum(1 - col("is_default")).alias("starts"),
            F.sum("is_default").alias("defaults"),
        )
    )
    prior_window = (
        Window.partitionBy("customer_id")
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_loans, prior_defaults = (
        or_zero(F.sum(name).over(prior_window)) for name in ("starts", "defaults")
    )
    history = daily_counts.select(
        "customer_id",
        "start_date",
        log1p(prior_loans).alias("earlier_loans"),
        (prior_defaults > 0).alias("defaulted_before"),
        safe_divide(prior_defaults, prior_loans).alias("earlier_default_share"),
    )
    return loans.join(history, ["customer_id", "start_date"], "left")


def with_behaviour_features(snapshots: DataFrame) -> DataFrame:
    """Add ``BEHAVIOUR_FEATURES``: the loan's repayment history up to each arrears snapshot."""
    loan_window = Window.partitionBy("loan_id").orderBy("month_end")

    def previous(name: str) -> Column:
        return lag(name).over(loan_window)

    band = col("band_id")
    cured = when(col("previous_band") > 0, (band == 0).cast("int"))
    return snapshots.withColumn("previous_band", previous("band_id")).withColumns(
        {
            "lateness": log1p("days_late"),
            "band_path": concat_ws(">", "previous_band", band),
            "arrears_share": safe_divide("arrears", "balance"),
            "arrears_trend": signum(col("arrears") - previous("arrears")).cast(
                "string"
            ),
            "paid_this_month": col("balance") < previous("balance"),
            "late_month_share": avg((band > 0).cast("int")).over(loan_window),
            # Centred on zero, so a loan with no earlier arrears (null) is treated as neutral.
            "earlier_cure_share": avg(cured).over(loan_window) - 0.5,
            "worst_lateness": log1p(F.max("days_late").over(loan_window)),
            "age": log(count("*").over(loan_window)),
        }
    )
