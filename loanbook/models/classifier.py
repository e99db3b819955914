"""Train a binary classifier, save it and evaluate it on held-out rows."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, size

from loanbook.functions.money import or_zero, safe_divide
from loanbook.sources.commits import FULL, CommitLog
from loanbook.sources.folders import materialize, temporary_work_folder
from loanbook.sources.tables import Table, create_single_row_df

SPLIT_COLUMN = "split_name"
TRAIN, TEST, NEW = "train", "test", "new"

NUM_HASHED_FEATURES = 2**13
WEIGHT_VARIANCE = 0.25
SCORE_DIGITS = 4


def train_and_score(
    examples: DataFrame, label_col: str, feature_cols: Sequence[str], folder: str
) -> DataFrame:
    """Fit on the ``train`` rows and return all rows with a ``score`` in place of their features.

    Saves the ``model``, the ``scores`` and the test set's ``quality`` metrics under ``folder``.
    String and boolean features are categorical; numeric features should be roughly unit scale.
    """
    spark = examples.sparkSession
    model_log = CommitLog(spark, f"{folder}/model")
    with temporary_work_folder(spark, "examples") as work_folder:
        examples = materialize(examples, work_folder)
        with model_log.writing(FULL, "model") as commit:
            fit(
                examples.filter(col(SPLIT_COLUMN) == TRAIN), label_col, feature_cols
            ).save(model_log.path(commit))
        # Reload the model: unlike the fitted one, it has no training summary to ship to every task.
        scored = score(load_model(spark, folder), examples)
        scores = Table(spark, f"{folder}/scores").replace(scored.drop(*feature_cols))
    test_scores = scores.filter(col(SPLIT_COLUMN) == TEST)
    Table(spark, f"{folder}/quality").replace(evaluate_scores(test_scores, label_col))
    return scores


def fit(
    examples: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> PipelineModel:
    """Fit a logistic regression on hashed features, which tolerate null and unseen values.

    The L2 penalty is a fixed prior on the weights: it shrinks rare categories towards the average
    and weakens as the training set grows.
    """
    train_df = examples.select(
        *feature_cols, col(label_col).cast("double").alias("label")
    )
    n_rows, n_classes = train_df.select(count("*"), size(collect_set("label"))).first()
    if n_classes < 2:
        # With fewer than two classes, add a placeholder row for each to keep the odds finite.
        for label in (0.0, 1.0):
            train_df = train_df.union(
                create_single_row_df(
                    train_df.sparkSession, train_df.schema, label=label
                )
            )
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        regParam=1 / (WEIGHT_VARIANCE * max(n_rows, 1)), standardization=False, tol=1e-5
    )
    return Pipeline(stages=[hasher, regression]).fit(train_df)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add the predicted probability of the positive class as ``score``."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(examples).select(
        *examples.columns, probability.alias("score")
    )


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model that ``train_and_score`` saved under ``folder``."""
    return PipelineModel.load(CommitLog(spark, f"{folder}/model").latest_path())


def evaluate_scores(scores: DataFrame, label_col: str) -> DataFrame:
    """Return one row of metrics: row count, positive rate, mean score and ROC AUC.

    The AUC uses scores rounded to four digits, so its unpartitioned window has at most 10,001 rows.
    """
    by_score = scores.groupBy(F.round("score", SCORE_DIGITS).alias("level")).agg(
        count_if(label_col).alias("yes"),
        count_if(~col(label_col)).alias("no"),
        F.sum("score").alias("expected"),
    )
    negatives_below = F.sum("no").over(Window.orderBy("level")) - col("no") / 2
    n_pos, n_neg = F.sum("yes"), F.sum("no")
    return by_score.withColumn("outranked", negatives_below).select(
        or_zero(n_pos + n_neg).alias("rows"),
        safe_divide(n_pos, n_pos + n_neg).alias("outcome_rate"),
        safe_divide(F.sum("expected"), n_pos + n_neg).alias("mean_score"),
        safe_divide(
            safe_divide(F.sum(col("yes") * col("outranked")), n_pos), n_neg
        ).alias("roc_area"),
    )
