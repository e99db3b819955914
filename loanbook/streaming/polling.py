"""Run the statement service on a Spark trigger, so that no external scheduler is needed."""

import logging
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql.streaming import StreamingQuery

from loanbook.jobs.service import StatementService
from loanbook.rules import POLL_INTERVAL_SECONDS, DEFAULT_ALERT_RULES, AlertRules
from loanbook.sources.folders import new_work_path
from loanbook.streaming.job import create_heartbeat_stream

logger = logging.getLogger(__name__)


@dataclass
class Poller:
    """Runs refresh cycles and keeps polling when one fails.

    A failed cycle is recorded in the run log, and the next cycle retries its work. Error logging
    for consecutive failures is throttled by ``alerts``, and reminders include the outage duration.
    """

    service: StatementService
    any_day: bool = False
    alerts: AlertRules = DEFAULT_ALERT_RULES
    fail_count: int = field(default=0, init=False)
    failing_since: datetime | None = field(default=None, init=False)

    def poll(self) -> None:
        now = self.service.clock()
        try:
            logger.info("%s", self.service.refresh(self.any_day))
            self.fail_count, self.failing_since = 0, None
        except Exception:
            self.fail_count += 1
            self.failing_since = self.failing_since or now
            if self.alerts.alerts_at(self.fail_count):
                is_reminder = self.alerts.reminds_at(self.fail_count)
                duration_suffix = (
                    f", the first {now - self.failing_since} ago" if is_reminder else ""
                )
                logger.exception(
                    "refresh cycles failed in a row: %d%s",
                    self.fail_count,
                    duration_suffix,
                )


def start_polling(
    service: StatementService,
    every: int = POLL_INTERVAL_SECONDS,
    any_day: bool = False,
    alerts: AlertRules = DEFAULT_ALERT_RULES,
) -> StreamingQuery:
    """Start a query that runs a ``Poller`` at an interval of ``every`` seconds until stopped."""
    spark = service.ledger.spark
    poller = Poller(service, any_day, alerts)
    return (
        create_heartbeat_stream(spark)
        .writeStream.foreachBatch(lambda batch_df, batch_id: poller.poll())
        .option("checkpointLocation", new_work_path(spark, "polling"))
        .trigger(processingTime=f"{every} seconds")
        .start()
    )
