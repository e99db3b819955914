"""Resumable delivery using the outbox pattern: persist requests first, then log their attempts.

Delivery is at-least-once. A request is resent only if it was in flight when a job or executor
was lost, and the retry uses the same payload and idempotency key.
"""

from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from loanbook.delivery.sender import ATTEMPT_SCHEMA, REQUEST_SCHEMA, Sender
from loanbook.functions.dates import Clock
from loanbook.sources.tables import Table

REQUESTS_PER_FILE = 10_000


@dataclass(frozen=True)
class Outbox:
    """Named batches of requests for one receiver, with a log of their delivery attempts."""

    requests: Table
    attempts: Table

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, per_file: int = REQUESTS_PER_FILE
    ) -> Self:
        write_options = {"maxRecordsPerFile": str(per_file)}
        return cls(
            Table(spark, f"{path}/requests", REQUEST_SCHEMA, options=write_options),
            Table(spark, f"{path}/attempts", ATTEMPT_SCHEMA),
        )

    def put(self, batch_name: str, requests: DataFrame) -> None:
        """Write a batch of requests, unless a batch with that name already exists."""
        self.requests.append(
            requests.select(*REQUEST_SCHEMA.names).hint("rebalance"), batch_name
        )

    def send(self, batch_name: str, sender: Sender, clock: Clock) -> DataFrame:
        """Send the pending requests of a batch and return all of its persisted attempts.

        The batch is sent in chunks of ``sender.concurrency`` files, and each chunk is committed
        before the next starts. This bounds the resends after a failure, regardless of batch size.
        """
        files = sorted(
            map(unquote, self.requests.read_batches([batch_name]).inputFiles())
        )
        files_sent = max(self._waves(batch_name).values(), default=0)

        def deliver_chunk(start: int) -> tuple[str, DataFrame]:
            paths = files[start : start + sender.concurrency]
            requests = self.requests.spark.read.schema(REQUEST_SCHEMA).parquet(*paths)
            return f"{batch_name}.files_{start + len(paths)}", sender.deliver(
                requests, clock
            )

        self.attempts.append_each(
            map(deliver_chunk, range(files_sent, len(files), sender.concurrency))
        )
        return self.attempts_of(batch_name)

    def attempts_of(self, batch_name: str) -> DataFrame:
        return self.attempts.read_batches(self._waves(batch_name))

    def _waves(self, batch_name: str) -> dict[str, int]:
        """Map each committed chunk of a batch to the cumulative number of files sent."""
        prefix = f"{batch_name}.files_"
        chunk_names = (
            name for name in self.attempts.batch_names() if name.startswith(prefix)
        )
        return {name: int(name.removeprefix(prefix)) for name in chunk_names}
