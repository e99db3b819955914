"""Send a DataFrame of requests from Spark tasks, with one attempt per request."""

import time
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanbook.delivery.transport import Request, Transport
from loanbook.functions.dates import Clock
from loanbook.functions.outcomes import READ_TIMEOUT
from loanbook.scaling.shipping import register_pickle_by_value
from loanbook.sources.schemas import LONG, SCHEMAS, TEXT, columns

register_pickle_by_value(__name__)

REQUEST_SCHEMA = columns(
    delivery_id=LONG,
    run_id=LONG,
    object_key=LONG,
    idempotency_key=TEXT,
    original_request=TEXT,
)
ATTEMPT_SCHEMA = StructType([*SCHEMAS["deliveries"], REQUEST_SCHEMA["idempotency_key"]])


@dataclass(frozen=True)
class Sender:
    """Sends requests through a transport, with limits to avoid overloading the receiver.

    Attributes:
        concurrency: maximum number of in-flight requests, regardless of cluster size.
        timeout: seconds to wait for a response.
    """

    transport: Transport
    concurrency: int = 10
    timeout: float = 30.0

    def __post_init__(self) -> None:
        if self.concurrency < 1 or self.timeout <= 0:
            raise ValueError("concurrency and timeout must be above 0")

    def deliver(self, requests: DataFrame, clock: Clock) -> DataFrame:
        """Return delivery log rows. Every action sends the requests, so write the result exactly once."""
        arrow_schema = to_arrow_schema(ATTEMPT_SCHEMA)

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                attempts = [self._attempt(row, clock) for row in batch.to_pylist()]
                yield pa.RecordBatch.from_pylist(attempts, arrow_schema)

        partitioned_df = requests.select(*REQUEST_SCHEMA.names).repartition(
            self.concurrency, "delivery_id"
        )
        return partitioned_df.mapInArrow(send_partition, ATTEMPT_SCHEMA)

    def _attempt(self, row: dict, clock: Clock) -> dict:
        """Send a request and return its row with the response or error, so later requests still run."""
        request = Request(
            row["object_key"], row["idempotency_key"], row["original_request"]
        )
        start_time = time.monotonic()
        try:
            result = self.transport.send(request, self.timeout)._asdict()
            result["elapsed_ms"] = int((time.monotonic() - start_time) * 1000)
        except Exception as error:
            result = {"error_kind": _classify_error(error), "error_message": str(error)}
        finished_at = clock().replace(tzinfo=None)
        return (
            row
            | result
            | {"end_point": self.transport.end_point, "finished_at": finished_at}
        )


def _classify_error(error: Exception) -> str:
    if isinstance(error, TimeoutError):
        return READ_TIMEOUT
    return "connection_error" if isinstance(error, OSError) else "transport_error"
