"""Tests for the ML models: labels, data leakage and holdout performance."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from loanbook.models import arrears_cure, default_risk, expected_loss
from loanbook.models.classifier import train_and_score, score, load_model
from loanbook.models.features import BEHAVIOUR_FEATURES
from loanbook.models.segments import REPAYMENT_FEATURES
from loanbook.operators.arrears import month_end_arrears
from loanbook.plans.catalog import expand_sql
from loanbook.plans.defaults import FIRST_MONTH_END, LAST_MONTH_END
from loanbook.plans.risk import queries
from loanbook.sources.ledger import ParquetLedger
from loanbook.sources.tables import Table
from tests.helpers import (
    assert_matches_sql,
    frame,
    collect_by_key,
    collect_tuples,
    values,
    write_tables,
)
from tests.worked_ledger import (
    TODAY,
    make_installment,
    loan,
    make_movement,
    make_payment,
)

DEFAULT_LABELS_SQL = """
    SELECT loan_id,
        CASE WHEN start_date < '2023-07-01' THEN 'train'
            WHEN start_date <= '2023-12-18' THEN 'test' ELSE 'new' END AS split_name,
        CASE WHEN split_name <> 'new'
            THEN (first_default_date - start_date BETWEEN 0 AND 180) IS TRUE END AS defaulted
    FROM loans WHERE start_date IS NOT NULL
"""
CURE_LABELS_SQL = """
    SELECT loan_id, month_end,
        CASE WHEN month_end <= '2023-12-31' THEN 'train'
            WHEN month_end <= '2024-04-30' THEN 'test' ELSE 'new' END AS split_name,
        to_band IN (0, 5) AS cured
    FROM ${month_end_arrears} LEFT JOIN ${band_moves} USING (loan_id, month_end)
    WHERE band_id > 0
"""
REPAYMENT_FEATURES_SQL = """
    SELECT customer_id, avg((delay > 0)::INT) AS late_share, avg(delay) / 90 AS delay_score,
        avg((settled_date IS NULL)::INT) AS unsettled_share
    FROM (
        SELECT *, least(greatest(coalesce(settled_date, ${as_of}) - payable_date, 0), 90) AS delay
        FROM ${payment_allocation} JOIN installments USING (loan_id, installment_no)
        WHERE payable_date < ${as_of}
    )
    JOIN loans USING (loan_id) JOIN customers USING (customer_id)
    WHERE upper(loans.status) IS DISTINCT FROM 'C'
    GROUP BY customer_id
"""


def compute_holdout_metrics(scores_df, label_col):
    """Return the pairwise ROC AUC and the bias (mean score minus outcome rate) on the test split."""
    test_pdf = scores_df.where("split_name = 'test'").toPandas()
    y_true = test_pdf[label_col].to_numpy(bool)
    y_score = test_pdf["score"].to_numpy()
    auc = (np.sign(y_score[y_true, None] - y_score[~y_true]).mean() + 1) / 2
    return auc, y_score.mean() - y_true.mean()


@pytest.mark.parametrize(
    ("query", "label", "labels", "least_area", "largest_bias"),
    [
        (queries.default_risk_scores, "defaulted", DEFAULT_LABELS_SQL, 0.65, 0.04),
        (queries.arrears_cure_scores, "cured", CURE_LABELS_SQL, 0.80, 0.06),
    ],
    ids=["default", "cure"],
)
def test_scores_meet_holdout_auc_and_bias_thresholds(
    spark, large_sample_data, output, query, label, labels, least_area, largest_bias
):
    scores_df = query(spark, large_sample_data, output)
    assert_matches_sql(scores_df.drop("score"), large_sample_data, expand_sql(labels))
    auc, bias = compute_holdout_metrics(scores_df, label)
    assert auc >= least_area
    assert abs(bias) <= largest_bias
    reported_metrics = Table(spark, f"{output}/quality").read().first()
    assert reported_metrics.roc_area == pytest.approx(auc, abs=0.001)
    assert reported_metrics.mean_score - reported_metrics.outcome_rate == pytest.approx(
        bias
    )


@pytest.mark.parametrize(
    ("query", "labels"),
    [
        (queries.default_risk_scores, DEFAULT_LABELS_SQL),
        (queries.arrears_cure_scores, CURE_LABELS_SQL),
    ],
    ids=["default", "cure"],
)
def test_all_edge_case_rows_are_scored(spark, awkward_data, query, labels):
    scores_df = query(spark, awkward_data)
    assert_matches_sql(scores_df.drop("score"), awkward_data, expand_sql(labels))
    assert all(0 <= probability <= 1 for probability in values(scores_df, "score"))


def test_model_fits_only_training_split_and_can_be_reloaded(spark, output):
    # Once a session has used an Observation, it can no longer be serialized to tasks.
    spark.range(1).observe(Observation(), count("*")).collect()
    examples_df = spark.range(300).selectExpr(
        "id",
        "if(id < 100, 'train', 'test') AS split_name",
        "string(id % 2) AS colour",
        "(id % 2 = 0) = (id < 100) AS outcome",
    )
    scores_df = train_and_score(examples_df, "outcome", ["colour"], output)
    assert compute_holdout_metrics(scores_df, "outcome")[0] == 0
    assert collect_tuples(
        score(load_model(spark, output), examples_df).drop("colour")
    ) == collect_tuples(scores_df)


def test_default_features_use_only_history_before_loan_start(spark):
    first_start = date(2023, 1, 1)
    second_start = date(2023, 3, 1)
    loans = [
        loan(1, start_date=first_start, first_default_date=second_start),
        loan(2, start_date=first_start, first_default_date=date(1900, 1, 1)),
        loan(3, start_date=second_start),
        loan(4, start_date=second_start + timedelta(days=1)),
    ]
    examples_df = default_risk.build_default_examples(
        frame(spark, "loans", loans), TODAY, date(2023, 7, 1)
    )
    history_columns = ("defaulted_before", "earlier_default_share")
    assert collect_tuples(examples_df, "loan_id", "defaulted", *history_columns) == [
        (1, True, False, None),
        (2, False, False, None),
        (3, False, False, 0.0),
        (4, False, True, 1 / 3),
    ]


def test_cure_features_do_not_leak_future_payments_statuses_or_balances(
    spark, sample_data
):
    ledger = ParquetLedger(spark, sample_data)
    cutoff = "DATE '2023-09-30'"

    def collect_features(loans_df, payments_df):
        snapshots_df = month_end_arrears(
            ledger["loans"],
            ledger["installments"],
            payments_df,
            FIRST_MONTH_END,
            LAST_MONTH_END,
        )
        examples_df = arrears_cure.build_cure_examples(
            snapshots_df, loans_df, LAST_MONTH_END, date(2024, 1, 1)
        )
        return collect_tuples(examples_df.where(f"month_end <= {cutoff}").drop("cured"))

    origination_columns = "loan_id product_id branch_id frequency_id start_date maturity_date amount fixed_rate"
    point_in_time_features = collect_features(
        ledger["loans"].select(*origination_columns.split()),
        ledger["payments"].where(f"paid_date <= {cutoff}"),
    )
    assert (
        collect_features(ledger["loans"], ledger["payments"])
        == point_in_time_features
        != []
    )


def test_segments_are_compact_and_ordered_by_punctuality(spark, sample_data, output):
    segments_df = queries.repayment_segments(spark, sample_data, output)
    assert_matches_sql(
        segments_df.drop("segment"), sample_data, expand_sql(REPAYMENT_FEATURES_SQL)
    )

    segments_pdf = segments_df.toPandas()
    points = segments_pdf[list(REPAYMENT_FEATURES)].to_numpy()
    assignments = segments_pdf["segment"].to_numpy()
    centroids = np.array(
        [points[assignments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.95
    assert ((points - centroids[assignments]) ** 2).sum() <= 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))
    stored_centroids = np.array(
        collect_tuples(Table(spark, f"{output}/centres").read())
    )
    assert stored_centroids[:, 1:] == pytest.approx(centroids, abs=0.01)


def test_segmentation_handles_edge_case_rows_and_single_customer(
    spark, awkward_data, worked
):
    segments_df = queries.repayment_segments(spark, awkward_data)
    assert_matches_sql(
        segments_df.drop("segment"), awkward_data, expand_sql(REPAYMENT_FEATURES_SQL)
    )
    assert values(queries.repayment_segments(spark, worked.folder), "segment") == [0]


def test_loss_labels_track_default_and_recovery(worked):
    """Loan 1 repays 200 of 1000, defaults in June 2022 and repays 200 more; loan 2 is written off."""
    start_date = date(2022, 1, 10)
    due_date = date(2022, 3, 10)
    write_tables(
        worked.folder,
        loans=[loan(1, start_date=start_date), loan(2, start_date=start_date)],
        installments=[
            make_installment(1, 1, due_date, scheduled_principal="1000"),
            make_installment(2, 1, date(2030, 1, 1), scheduled_principal="500"),
        ],
        payments=[
            make_payment(1, paid_date, principal_regular="200")
            for paid_date in (due_date, date(2023, 6, 30))
        ],
        movements=[make_movement(1, 2, date(2023, 2, 1), kind="write_off")],
    )
    last_month_end = date(2024, 5, 31)
    examples_df = expected_loss.build_loss_examples(
        worked, FIRST_MONTH_END, last_month_end
    )
    label_rows = collect_tuples(
        examples_df, "loan_id", "month_end", "defaults", "still_owed", "unrecovered"
    )
    labels = {row[:2]: row[2:] for row in label_rows}
    assert labels[1, date(2022, 1, 31)] == (True, 0.8, None)
    assert labels[1, date(2022, 6, 30)] == (None, None, 0.75)
    assert labels[2, date(2022, 1, 31)] == (False, None, None)
    assert labels[2, date(2022, 2, 28)] == (True, 1.0, None)
    assert labels[2, date(2023, 2, 28)] == (None, None, 1.0)
    assert (
        labels[1, date(2022, 7, 31)] == labels[2, last_month_end] == (None, None, None)
    )


def test_mid_month_features_of_on_time_loans_are_independent_of_due_day(worked):
    schedule = [
        (day, month, date(2024, month, day))
        for day in (10, 25)
        for month in range(2, 12)
    ]
    write_tables(
        worked.folder,
        loans=[loan(day, start_date=date(2024, 1, 20)) for day in (10, 25)],
        installments=[
            make_installment(*entry, scheduled_principal="100") for entry in schedule
        ],
        payments=[
            make_payment(n, due, principal_regular="100")
            for n, _, due in schedule
            if due <= TODAY
        ],
    )
    examples_df = expected_loss.build_loss_examples(worked, FIRST_MONTH_END, TODAY)
    assert set(values(examples_df, "month_end")) == {
        date(2024, month, 15) for month in range(2, 7)
    }
    first_row, second_row = (
        examples_df.where(f"month_end = '{TODAY}'")
        .select(*BEHAVIOUR_FEATURES)
        .collect()
    )
    assert first_row == second_row and first_row.paid_this_month


@pytest.mark.parametrize("ledger", ["large_sample_data", "awkward_data"])
def test_every_open_loan_has_an_expected_loss(spark, request, output, ledger):
    data_dir = request.getfixturevalue(ledger)
    forecast_df = queries.expected_loss_forecast(spark, data_dir, output)
    open_loans_sql = expand_sql("SELECT loan_id FROM ${open_loans}")
    assert_matches_sql(forecast_df.select("loan_id"), data_dir, open_loans_sql)
    for row in collect_by_key(forecast_df, "loan_id").values():
        assert 0 <= row.default_chance <= 1
        assert 0 <= row.expected_loss <= row.exposure_at_default <= row.balance
        recomputed_loss = (
            Decimal(row.default_chance * row.loss_given_default)
            * row.exposure_at_default
        )
        assert abs(row.expected_loss - recomputed_loss) <= Decimal("0.01")

    if ledger == "large_sample_data":
        auc, bias = compute_holdout_metrics(
            Table(spark, f"{output}/scores").read(), "defaults"
        )
        assert auc >= 0.7
        assert abs(bias) <= 0.04
