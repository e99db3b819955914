"""Time-windowed aggregations that stay exact however late a row or its duplicate arrives.

A watermark would drop late rows, and without one the state store would hold the full history.
Instead, each micro-batch is reduced to facts and appended to a date-partitioned table. Only the
affected periods are then recomputed, reading just the partitions for their dates.
"""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    make_dt_interval,
    when,
)

from loanbook.functions.dates import floor_timestamp
from loanbook.functions.money import or_zero
from loanbook.functions.outcomes import outcome_columns, timed_out, was_accepted
from loanbook.rules import POLL_INTERVAL_SECONDS
from loanbook.scaling.slices import slice_hot_keys
from loanbook.sources.tables import DatePartitionedTable, KeyedTable
from loanbook.streaming.job import StreamJob, cached

PERIOD_DATE = "period_date"
SECONDS_PER_HOUR = 3600
CONFIRM_WITHIN_SECONDS = 900


class PeriodJob(StreamJob):
    """Maintains a summary table keyed by the ``period`` column."""

    period: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        facts = self._dated_facts(self.empty_batch())
        self.facts = DatePartitionedTable(
            spark, f"{folder}/facts", facts.schema, PERIOD_DATE
        )
        self.summaries = KeyedTable(
            spark,
            f"{folder}/summaries",
            self.summarise(facts).schema,
            key=(self.period,),
        )

    @abstractmethod
    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the minimal facts needed to recompute its periods later."""

    @abstractmethod
    def summarise(self, facts: DataFrame) -> DataFrame:
        """Aggregate facts into summary rows; ``facts`` holds all the facts for each of its periods."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch_{batch_id}"
        with cached(self._dated_facts(batch_df)) as new_facts:
            self.facts.append(new_facts, batch_name)
            dates = new_facts.select(collect_set(PERIOD_DATE)).first()[0]
            affected_periods = new_facts.select(self.period).distinct()
            summaries = self.summarise(self.facts.read(dates)).join(
                affected_periods, self.period, "semi"
            )
            self.summaries.upsert(summaries, batch_name)

    def result(self) -> DataFrame:
        return self.summaries.read()

    def _dated_facts(self, batch_df: DataFrame) -> DataFrame:
        return self.reduce(batch_df).withColumn(
            PERIOD_DATE, col(self.period).cast("date")
        )


class ChangeWindows(PeriodJob):
    """Counts movements and distinct changed loans per polling interval."""

    inputs = ("movements",)
    period = "window_start"

    def transform(self, movements: DataFrame) -> DataFrame:
        posted_at = col("posted_at")
        window_start = floor_timestamp(posted_at, POLL_INTERVAL_SECONDS).alias(
            self.period
        )
        return movements.filter(posted_at.isNotNull()).select(
            window_start, "loan_id", "movement_id"
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(self.period, "loan_id").agg(
            count("*").alias("movements"),
            F.max("movement_id").alias("last_movement_id"),
        )

    def summarise(self, facts: DataFrame) -> DataFrame:
        return facts.groupBy(self.period).agg(
            F.sum("movements").alias("movements"),
            count_distinct("loan_id").alias("loans"),
            F.max("last_movement_id").alias("high_water_mark"),
        )


class EndpointHealth(PeriodJob):
    """Computes hourly volume, failures, timeouts and mean response time per endpoint."""

    inputs = ("deliveries",)
    period = "hour_start"

    def transform(self, deliveries: DataFrame) -> DataFrame:
        finished_at = col("finished_at")
        return deliveries.filter(finished_at.isNotNull()).select(
            floor_timestamp(finished_at, SECONDS_PER_HOUR).alias(self.period),
            "end_point",
            "delivery_id",
            was_accepted().alias("ok"),
            timed_out().alias("timed_out"),
            outcome_columns()["elapsed_ms"].alias("elapsed_ms"),
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.distinct()

    def summarise(self, facts: DataFrame) -> DataFrame:
        return (
            facts.distinct()
            .groupBy("end_point", self.period)
            .agg(
                count("*").alias("processed"),
                count_if(~col("ok")).alias("failed"),
                count_if("timed_out").alias("timeouts"),
                avg("elapsed_ms").alias("mean_elapsed_ms"),
            )
        )


class DeliveryConfirmation(PeriodJob):
    """Counts, per day, the movements confirmed by an accepted delivery of their loan within 15 minutes.

    Time is bucketed into slots of that length. A movement is confirmed if and only if the loan's
    last delivery in the same slot is at or after it, or its first delivery in the next slot meets
    the deadline. Each movement therefore joins to one row instead of to every delivery of its loan.
    """

    inputs = ("movements", "deliveries")
    period = "slot"

    def transform(self, movements: DataFrame, deliveries: DataFrame) -> DataFrame:
        posted_at = col("posted_at")
        finished_at = col("finished_at")
        movement_events = movements.filter(
            col("loan_id").isNotNull() & posted_at.isNotNull()
        ).select(
            floor_timestamp(posted_at, CONFIRM_WITHIN_SECONDS).alias(self.period),
            "loan_id",
            "posted_at",
        )
        delivery_slot = floor_timestamp(finished_at, CONFIRM_WITHIN_SECONDS)
        delivery_events = deliveries.filter(
            was_accepted() & finished_at.isNotNull()
        ).select(
            explode(
                array(delivery_slot, delivery_slot - _confirmation_interval())
            ).alias(self.period),
            col("object_key").alias("loan_id"),
            "finished_at",
        )
        return movement_events.unionByName(delivery_events, allowMissingColumns=True)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*batch_df.columns).count()

    def summarise(self, facts: DataFrame) -> DataFrame:
        join_keys = [self.period, "loan_id"]
        posted_at = col("posted_at")
        finished_at = col("finished_at")
        in_same_slot = finished_at < col(self.period) + _confirmation_interval()
        delivery_bounds = (
            facts.filter(finished_at.isNotNull())
            .groupBy(*join_keys)
            .agg(
                F.max(when(in_same_slot, finished_at)).alias("last_in_slot"),
                F.min(when(~in_same_slot, finished_at)).alias("first_in_next"),
            )
        )
        deadline = posted_at + _confirmation_interval()
        is_confirmed = (col("last_in_slot") >= posted_at) | (
            col("first_in_next") <= deadline
        )
        confirmed_count = or_zero(F.sum(when(is_confirmed, col("count"))))
        return (
            slice_hot_keys(
                facts.filter(posted_at.isNotNull()), join_keys, ["posted_at"]
            )
            .join(delivery_bounds, "left")
            .groupBy(self.period)
            .agg(
                confirmed_count.alias("confirmed"),
                (F.sum("count") - confirmed_count).alias("unconfirmed"),
            )
        )

    def result(self) -> DataFrame:
        by_date = self.summaries.read().groupBy(
            col(self.period).cast("date").alias("posted_date")
        )
        return by_date.agg(
            *(F.sum(name).alias(name) for name in ("confirmed", "unconfirmed"))
        )


def _confirmation_interval() -> Column:
    return make_dt_interval(secs=lit(CONFIRM_WITHIN_SECONDS))
