"""Label preparation and the 20% holdout split for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, exp, when

from loanbook.llm.steps import broadcast_if_small, stored

FOLDS = 5


def held_out() -> Column:
    """Return whether a document is in the holdout set, based only on its id. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def select_training_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Select ``(doc_id, label)`` from a binary label column, excluding held-out documents."""
    return labels.filter(~held_out()).select("doc_id", col(label_column).alias("label"))


def clean_labels(labels: DataFrame, work_dir: str) -> DataFrame:
    """Deduplicate to one label per document for joining, dropping null and conflicting labels."""
    consistent_df = (
        labels.select(col("doc_id").cast("long"), col("label").cast("int"))
        .filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(when(F.min("label") == F.max("label"), F.min("label")).alias("label"))
        .dropna()
    )
    return broadcast_if_small(stored(consistent_df, work_dir))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
