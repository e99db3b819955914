"""Bound the number of schedule rows per loan before they are grouped into a single partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

MAX_UNAGGREGATED_INSTALLMENTS = 2_000


def compact_schedule(
    installments: DataFrame, day: Column, **amounts: Column
) -> DataFrame:
    """Return rows of ``loan_id``, ``day`` and integer amounts, preserving the installment totals.

    Installment numbers are unique per loan, so rows numbered within the normal range are already
    bounded and pass through without a shuffle. Rows outside that range are pre-aggregated by day,
    which limits them to one row per loan and date.
    """
    is_in_range = col("installment_no").between(0, MAX_UNAGGREGATED_INSTALLMENTS)
    columns = [
        "loan_id",
        day.alias("day"),
        *(value.alias(name) for name, value in amounts.items()),
    ]
    out_of_range_totals = (
        installments.filter(~is_in_range)
        .select(*columns)
        .groupBy("loan_id", "day")
        .agg(*(F.sum(name).alias(name) for name in amounts))
    )
    return installments.filter(is_in_range).select(*columns).union(out_of_range_totals)
