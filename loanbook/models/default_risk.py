"""Predict the probability that a loan defaults soon after origination."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, when

from loanbook.functions.dates import day
from loanbook.models.classifier import NEW, SPLIT_COLUMN, TEST, TRAIN, train_and_score
from loanbook.models.features import (
    CUSTOMER_FEATURES,
    TERM_FEATURES,
    with_customer_features,
    with_term_features,
)

HORIZON_DAYS = 180
FEATURES = TERM_FEATURES + CUSTOMER_FEATURES


def build_default_examples(loans: DataFrame, as_of: date, test_from: date) -> DataFrame:
    """Return each started loan's features, split and whether it ``defaulted`` within the horizon.

    Loans started before ``test_from`` form the training set. Those whose horizon has not elapsed by
    ``as_of`` are in the ``new`` split and have no label.
    """
    start_date = col("start_date")
    is_observed = start_date <= day(as_of - timedelta(days=HORIZON_DAYS))
    split = (
        when(~is_observed, NEW).when(start_date < day(test_from), TRAIN).otherwise(TEST)
    )
    is_early_default = col("first_default_date").between(
        start_date, date_add(start_date, HORIZON_DAYS)
    )
    defaulted = when(is_observed, is_early_default.eqNullSafe(True))
    features_df = with_term_features(
        with_customer_features(loans.filter(start_date.isNotNull()))
    )
    return features_df.select(
        "loan_id", split.alias(SPLIT_COLUMN), defaulted.alias("defaulted"), *FEATURES
    )


def score_default_risk(
    loans: DataFrame, as_of: date, test_from: date, folder: str
) -> DataFrame:
    """Train on the older loans and score all, saving the model and metrics to ``folder``."""
    return train_and_score(
        build_default_examples(loans, as_of, test_from), "defaulted", FEATURES, folder
    )
