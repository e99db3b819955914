"""Route incoming movements by comparing their booking date with their posting date."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from loanbook.functions.money import total
from loanbook.sources.tables import Table
from loanbook.streaming.job import StreamJob, cached

# Maps each destination table to the routes written to it.
DESTINATIONS = {
    "on_time": ("on_time",),
    "late": ("back_dated", "future_dated"),
    "quarantine": ("invalid",),
}


class MovementRouting(StreamJob):
    """Writes each movement exactly once to the destination table for its route."""

    inputs = ("movements",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = self.empty_batch().schema
        self.tables = {
            name: Table(spark, f"{folder}/{name}", schema) for name in DESTINATIONS
        }

    def transform(self, movements: DataFrame) -> DataFrame:
        op_date = col("op_date")
        posted_date = col("posted_at").cast("date")
        route = (
            when(
                col("loan_id").isNull() | op_date.isNull() | posted_date.isNull(),
                "invalid",
            )
            .when(op_date < posted_date, "back_dated")
            .when(op_date > posted_date, "future_dated")
            .otherwise("on_time")
        )
        return movements.withColumn("route", route)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            for name, routes in DESTINATIONS.items():
                routed_df = batch_df.filter(col("route").isin(*routes))
                self.tables[name].append(routed_df, f"batch_{batch_id}")

    def result(self) -> DataFrame:
        """Return the count and total amount of stored movements per posting date and route."""
        movements = reduce(
            DataFrame.union, (table.read() for table in self.tables.values())
        )
        return movements.groupBy(
            col("posted_at").cast("date").alias("posted_date"), "route"
        ).agg(count("*").alias("movements"), total("amount").alias("amount"))
