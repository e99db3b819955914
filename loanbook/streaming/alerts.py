"""Streaming alerts for consecutive failures in the service run log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from loanbook.operators.runs import count_consecutive_failures, should_alert
from loanbook.rules import DEFAULT_ALERT_RULES, AlertRules
from loanbook.sources.schemas import LONG, MOMENT, columns
from loanbook.sources.tables import KeyedTable, Table
from loanbook.streaming.job import StreamJob, cached

STREAKS_SCHEMA = columns(
    run_id=LONG,
    service_id=LONG,
    fail_count=LONG,
    first_failed_run_id=LONG,
    failing_since=MOMENT,
)


class OutOfOrderError(ValueError):
    """A run arrived after a later run of the same service had been processed."""


class FailureAlerts(StreamJob):
    """Appends each alert exactly once. Fails unless each service's run ids increase across batches.

    Counters are kept in a table rather than streaming group state, which would send all of a
    service's runs in a micro-batch through one task. They are committed after the alerts, so a
    retried batch either starts from the same counters or finds both writes already committed.
    """

    inputs = ("service_runs",)
    needs_order = True

    def __init__(
        self, spark: SparkSession, folder: str, rules: AlertRules = DEFAULT_ALERT_RULES
    ) -> None:
        super().__init__(spark, folder)
        self.rules = rules
        self.alerts = Table(spark, f"{folder}/alerts", STREAKS_SCHEMA)
        self.counters = KeyedTable(
            spark, f"{folder}/counters", STREAKS_SCHEMA, key=("service_id",)
        )

    def transform(self, runs_df: DataFrame) -> DataFrame:
        return runs_df.filter(col("ok").isNotNull())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch_{batch_id}"
        if batch_name in self.counters.batch_names():
            return
        previous_counters_df = self.counters.read()
        _validate_run_order(batch_df, previous_counters_df)
        with cached(
            count_consecutive_failures(batch_df, previous_counters_df)
        ) as streaks_df:
            self.alerts.append(
                streaks_df.filter(should_alert(self.rules)).select(
                    *STREAKS_SCHEMA.names
                ),
                batch_name,
            )
            latest_run = F.max(struct(*STREAKS_SCHEMA.names)).alias("last")
            self.counters.upsert(
                streaks_df.groupBy("service_id").agg(latest_run).select("last.*"),
                batch_name,
            )

    def result(self) -> DataFrame:
        return self.alerts.read()


def _validate_run_order(batch_df: DataFrame, counters_df: DataFrame) -> None:
    first_runs_df = batch_df.groupBy("service_id").agg(
        F.min("run_id").alias("first_new")
    )
    if (
        late_run := first_runs_df.join(counters_df, "service_id")
        .filter("first_new <= run_id")
        .first()
    ):
        raise OutOfOrderError(
            f"run {late_run.first_new} of service {late_run.service_id} arrived after run {late_run.run_id}"
        )
