"""Customer segmentation by repayment behavior."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    transform,
)

from loanbook.functions.codes import is_not_cancelled
from loanbook.functions.dates import day
from loanbook.operators.aging import is_overdue
from loanbook.operators.arrears import payment_allocation
from loanbook.operators.scope import LoanTables
from loanbook.sources.tables import Table

NUM_SEGMENTS = 5
MAX_DELAY_DAYS = 90
REPAYMENT_FEATURES = ("late_share", "delay_score", "unsettled_share")


def compute_repayment_features(tables: LoanTables, as_of: date) -> DataFrame:
    """Compute three features in [0, 1] per customer with an installment past its payable date."""
    settled_date = col("settled_date")
    delay_days = datediff(coalesce(settled_date, day(as_of)), "payable_date")
    clipped_delay = least(greatest(delay_days, lit(0)), lit(MAX_DELAY_DAYS))
    loan_customers_df = tables.loans.filter(is_not_cancelled()).select(
        "loan_id", "customer_id"
    )
    return (
        payment_allocation(tables.installments, tables.payments, as_of)
        .filter(is_overdue(as_of))
        .groupBy("loan_id")
        .agg(
            count("*").alias("payable"),
            count_if(clipped_delay > 0).alias("late"),
            F.sum(clipped_delay).alias("delay"),
            count_if(settled_date.isNull()).alias("unsettled"),
        )
        .join(loan_customers_df, "loan_id")
        .groupBy("customer_id")
        .agg(
            (F.sum("late") / F.sum("payable")).alias("late_share"),
            (F.sum("delay") / F.sum("payable") / MAX_DELAY_DAYS).alias("delay_score"),
            (F.sum("unsettled") / F.sum("payable")).alias("unsettled_share"),
        )
        .join(tables.customers, "customer_id", "semi")
    )


def segment_customers(
    tables: LoanTables, as_of: date, output_dir: str, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each customer's features and k-means ``segment``, where 0 is the most punctual.

    Writes the features (``habits``) and centroids (``centres``) as tables under ``output_dir``.
    """
    spark = tables.loans.sparkSession
    features_df = Table(spark, f"{output_dir}/habits").replace(
        compute_repayment_features(tables, as_of)
    )
    centroids = lit(_fit_centroids(features_df, num_segments)).cast(
        "array<array<double>>"
    )
    centroids_df = spark.range(1).select(
        posexplode(centroids).alias("segment", "centre")
    )
    coordinates = (
        col("centre")[i].alias(name) for i, name in enumerate(REPAYMENT_FEATURES)
    )
    Table(spark, f"{output_dir}/centres").replace(
        centroids_df.select("segment", *coordinates)
    )
    return features_df.withColumn("segment", _nearest_centroid(centroids))


def _fit_centroids(features_df: DataFrame, num_segments: int) -> list[list[float]]:
    """Fit k-means on distinct feature vectors weighted by count, since duplicates are common."""
    points_df = features_df.groupBy(array(*REPAYMENT_FEATURES).alias("point")).count()
    centroids = [row["point"] for row in points_df.take(num_segments + 1)]
    if len(centroids) > num_segments:
        kmeans = KMeans(k=num_segments, weightCol="count", maxIter=100, seed=0)
        model = kmeans.fit(
            points_df.withColumn("features", array_to_vector(col("point")))
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return sorted(centroids, key=sum)


def _nearest_centroid(centroids: Column) -> Column:
    def distance_to(centroid: Column, segment: Column) -> Column:
        squared_distance = sum(
            (col(name) - centroid[i]) ** 2 for i, name in enumerate(REPAYMENT_FEATURES)
        )
        return struct(squared_distance, segment.alias("segment"))

    return array_min(transform(centroids, distance_to))["segment"]
