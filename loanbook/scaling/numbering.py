"""Consecutive global row numbers, computed without shuffling to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from loanbook.scaling.joins import materialize_and_broadcast
from loanbook.sources.folders import checkpoint


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Sort the rows and add a 1-based row number as the first column.

    The result's partitions follow the sort order, so files written from it do too.
    Only one row per partition is collected to the driver.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_part": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy("_part").agg(
        count("*").alias("size"), F.max("_place").alias("last")
    )
    cumulative_count = F.sum("size").over(Window.orderBy("_part"))
    offsets = materialize_and_broadcast(
        partition_stats.select(
            "_part", (cumulative_count - col("last")).alias("_shift")
        )
    )
    row_number = col("_place") + col("_shift")
    return sorted_df.join(offsets, "_part").select(
        row_number.alias(output_col), *df.columns
    )
