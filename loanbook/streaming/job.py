"""Base class and helpers for streaming jobs: input streams, checkpointing and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanbook.sources.folders import run_scope
from loanbook.sources.schemas import SCHEMAS
from loanbook.sources.tables import create_empty_df

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Session config key and its default value.
MAX_BYTES_PER_BATCH = ("spark.loanbook.maxBytesPerBatch", str(64 * 2**30))


def read_inbox_stream(
    spark: SparkSession, inbox: str, table: str, single_batch: bool = False
) -> DataFrame:
    """Read the Parquet files under ``<inbox>/<table>`` recursively as a stream.

    Unless ``single_batch`` is set, a large backlog is split into several micro-batches. The split
    is by file, so row order across batches is not guaranteed.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if not single_batch:
        reader = reader.option(
            "maxBytesPerTrigger", spark.conf.get(*MAX_BYTES_PER_BATCH)
        )
    return reader.parquet(f"{inbox}/{table}")


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, since an idle source starts no micro-batch."""
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block; Spark recomputes any lost partitions."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class StreamJob(ABC):
    """Base class for jobs that update output tables from streams of the tables in ``inputs``.

    The output tables and the checkpoint are both stored under ``folder``. Spark reprocesses the
    last micro-batch after a restart, so ``store`` must be idempotent.
    A job that sets ``needs_order`` reads all available files in a single micro-batch.
    """

    inputs: ClassVar[tuple[str, ...]]
    output_mode: ClassVar[str] = "append"
    needs_order: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Transform the inputs into a single stream whose micro-batches are passed to ``store``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(self, *streams: DataFrame, every: int | None = None) -> StreamingQuery:
        """Start the query from its checkpoint, given one stream per input from any source.

        ``every`` is the trigger interval in seconds. If it is None, the query processes all
        available data and stops.
        """
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._store_and_tidy)
        )
        if every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{every} seconds")

        # Per-loan state outgrows the heap, so use RocksDB unless a state store is already configured.
        if self.spark.conf.get(STATE_STORE_SETTING, None):
            return writer.start()
        self.spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            self.spark.conf.unset(STATE_STORE_SETTING)

    def follow(self, inbox: str, every: int | None = None) -> StreamingQuery:
        """Start the job with file streams read from the ``inbox`` directory."""
        streams = (
            read_inbox_stream(self.spark, inbox, table, self.needs_order)
            for table in self.inputs
        )
        return self.start(*streams, every=every)

    def empty_batch(self) -> DataFrame:
        """Return an empty micro-batch, used to derive the schemas of the output tables."""
        return self.transform(
            *(create_empty_df(self.spark, SCHEMAS[table]) for table in self.inputs)
        )

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with run_scope(self.spark):
            self.store(batch_df, batch_id)
