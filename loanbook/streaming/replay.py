"""Replay stored tables through a streaming job as a series of micro-batches."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, rand

from loanbook.sources.folders import (
    list_folder,
    make_folder,
    move_path,
    temporary_work_folder,
)
from loanbook.sources.ledger import Ledger
from loanbook.streaming.job import StreamJob

NUM_BATCHES = 3

BatchAssigner = Callable[[DataFrame, int], Column]


def at_random(rows: DataFrame, batches: int) -> Column:
    """Assign rows to batches at random, the worst case for late data and cross-batch duplicates."""
    return floor(rand(seed=0) * batches)


def batch_by_range(column: str) -> BatchAssigner:
    """Return an assigner that splits rows into roughly equal, ascending ranges of a numeric column."""

    def assign_batch(rows: DataFrame, batches: int) -> Column:
        probabilities = [batch_id / batches for batch_id in range(1, batches)]
        bounds = rows.approxQuantile(column, probabilities, relativeError=0.01)
        return sum(((col(column) > bound).cast("int") for bound in bounds), lit(0))

    return assign_batch


def replay(
    job: StreamJob,
    ledger: Ledger,
    batches: int = NUM_BATCHES,
    arrival: BatchAssigner = at_random,
) -> DataFrame:
    """Run the job over all rows of its input tables in batches and return its result.

    The job stops after each batch and restarts from its checkpoint. Its folder must be unused,
    since rows that it has already processed would otherwise be ingested again as new data.
    """
    spark = job.spark
    if list_folder(spark, job.folder):
        raise FileExistsError(
            f"a replay needs a new folder, and {job.folder} is in use"
        )
    with temporary_work_folder(spark, "replay") as work_dir:
        staging_dir = f"{work_dir}/held"
        inbox = f"{work_dir}/inbox"
        for table in job.inputs:
            df = ledger[table]
            batched_df = df.withColumn("batch", arrival(df, batches))
            batched_df.write.partitionBy("batch").parquet(f"{staging_dir}/{table}")
            make_folder(spark, f"{inbox}/{table}")

        for batch_id in range(batches):
            for table in job.inputs:
                if f"batch={batch_id}" in list_folder(spark, f"{staging_dir}/{table}"):
                    move_path(
                        spark,
                        f"{staging_dir}/{table}/batch={batch_id}",
                        f"{inbox}/{table}/{batch_id}",
                    )
            job.follow(inbox).awaitTermination()
    return job.result()
