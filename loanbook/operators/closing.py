"""Monthly close: ledger balance roll-forward and net write-off losses per product."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    trunc,
    when,
)

from loanbook.functions.dates import day, calendar_months_between
from loanbook.functions.money import TOTAL_TYPE, total
from loanbook.sources.folders import materialize

# Movement kinds included in each flow. Unmapped kinds are classified as adjustments.
MOVEMENT_KINDS_BY_FLOW = {
    "disbursed": ("disbursement",),
    "charged": ("interest_accrual", "penalty"),
    "collected": ("principal_payment", "interest_payment"),
    "written_off": ("write_off",),
}
FLOW_COLUMNS = (*MOVEMENT_KINDS_BY_FLOW, "adjusted")
RECOVERED = "recovered"


def build_roll_forward(
    movements: DataFrame, recoveries: DataFrame, loans: DataFrame
) -> DataFrame:
    """Return one row per product and month, from its first month to the latest month overall.

    The opening balance plus the flows equals the closing balance. Recoveries reduce ``net_loss``
    but do not affect the balance. Rows with a null date are dropped, and unmatched loans get a null
    product. Amounts are pre-aggregated per loan and month to limit skew in the join, and each
    product's window partition has only one row per month.
    """
    amount_columns = (*FLOW_COLUMNS, RECOVERED)
    flow_cases = (
        when(col("kind").isin(*kinds), flow)
        for flow, kinds in MOVEMENT_KINDS_BY_FLOW.items()
    )
    ledger_flows_df = movements.select(
        "loan_id", "op_date", coalesce(*flow_cases, lit("adjusted")), "amount"
    )
    recovery_flows_df = recoveries.select(
        "loan_id", "received_date", lit(RECOVERED), "amount"
    )
    monthly_df = materialize(
        ledger_flows_df.union(recovery_flows_df)
        .toDF("loan_id", "day", "flow", "amount")
        .filter(col("day").isNotNull())
        .groupBy("loan_id", trunc("day", "month").alias("month_start"))
        .agg(
            *(
                F.sum(when(col("flow") == name, col("amount"))).alias(name)
                for name in amount_columns
            )
        )
        .join(loans.select("loan_id", "product_id"), "loan_id", "left")
        .groupBy("product_id", "month_start")
        .agg(*(total(name).alias(name) for name in amount_columns))
    )
    latest_month = day(monthly_df.select(F.max("month_start")).first()[0])
    date_spine_df = (
        monthly_df.groupBy("product_id")
        .agg(F.min("month_start").alias("first"))
        .withColumn(
            "month_no",
            explode(sequence(lit(0), calendar_months_between("first", latest_month))),
        )
        .select("product_id", add_months("first", "month_no").alias("month_start"))
    )

    net_change = reduce(add, map(col, FLOW_COLUMNS))
    closing_balance = F.sum(net_change).over(
        Window.partitionBy("product_id").orderBy("month_start")
    )
    return (
        monthly_df.unionByName(date_spine_df, allowMissingColumns=True)
        .groupBy("product_id", "month_start")
        .agg(*(total(name).alias(name) for name in amount_columns))
        .select(
            "product_id",
            "month_start",
            (closing_balance - net_change).cast(TOTAL_TYPE).alias("opening_balance"),
            *FLOW_COLUMNS,
            closing_balance.cast(TOTAL_TYPE).alias("closing_balance"),
            RECOVERED,
            (-col("written_off") - col(RECOVERED)).cast(TOTAL_TYPE).alias("net_loss"),
        )
    )
