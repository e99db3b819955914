"""Predict the probability that a loan in arrears cures within a month, so collectors can skip it."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from loanbook.functions.dates import day
from loanbook.models.classifier import NEW, SPLIT_COLUMN, TEST, TRAIN, train_and_score
from loanbook.models.features import (
    BEHAVIOUR_FEATURES,
    TERM_FEATURES,
    with_behaviour_features,
    with_term_features,
)
from loanbook.operators.aging import NOT_LATE
from loanbook.operators.roll_rates import REPAID_BAND_ID, with_next_band

FEATURES = BEHAVIOUR_FEATURES + TERM_FEATURES


def build_cure_examples(
    snapshots: DataFrame, loans: DataFrame, last_month_end: date, test_from: date
) -> DataFrame:
    """Return each snapshot in arrears with its features, split and next-month ``cured`` label.

    Month ends before ``test_from`` form the training set, and ``last_month_end`` has no label yet.
    """
    month_end = col("month_end")
    split = when(month_end >= day(last_month_end), NEW).when(
        month_end < day(test_from), TRAIN
    )
    return (
        with_behaviour_features(with_next_band(snapshots, last_month_end))
        .filter(col("band_id") != NOT_LATE)
        .join(with_term_features(loans), "loan_id")
        .select(
            "loan_id",
            "month_end",
            split.otherwise(TEST).alias(SPLIT_COLUMN),
            col("to_band").isin(NOT_LATE, REPAID_BAND_ID).alias("cured"),
            *FEATURES,
        )
    )


def score_arrears_cure(
    snapshots: DataFrame,
    loans: DataFrame,
    last_month_end: date,
    test_from: date,
    folder: str,
) -> DataFrame:
    """Train on the older month ends and score all, saving the model and metrics to ``folder``."""
    examples = build_cure_examples(snapshots, loans, last_month_end, test_from)
    return train_and_score(examples, "cured", FEATURES, folder)
