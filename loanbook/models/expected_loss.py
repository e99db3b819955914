"""Forecast each open loan's expected credit loss over the next twelve months.

The loss is the product of three estimates: the probability of default (PD), the exposure at default
(EAD, based on the share of the current balance still owed at default), and the loss given default
(LGD, the share of that exposure not repaid in the following year).
A loan is in default when it is in the last aging band or has been written off.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    greatest,
    lag,
    lit,
    min_by,
    when,
    xxhash64,
)

from loanbook.functions.dates import day, calendar_months_between
from loanbook.functions.money import TOTAL_TYPE, or_zero, safe_divide
from loanbook.models.classifier import NEW, SPLIT_COLUMN, TEST, TRAIN, train_and_score
from loanbook.models.features import (
    BEHAVIOUR_FEATURES,
    TERM_FEATURES,
    with_behaviour_features,
    with_term_features,
)
from loanbook.operators.arrears import compute_monthly_arrears_until
from loanbook.operators.portfolio import get_open_portfolio
from loanbook.rules import AGING_BANDS
from loanbook.scaling.joins import null_safe_join
from loanbook.sources.ledger import Ledger
from loanbook.sources.tables import Table

HORIZON_MONTHS = 12
WRITE_OFF = "write_off"
FEATURES = BEHAVIOUR_FEATURES + TERM_FEATURES
HOLDOUT_FRACTION = 0.2

# Number of observations at which a product's average gets the same weight as the portfolio's.
CREDIBILITY_CASES = 30
# Fallback priors for a portfolio with no observations: assume no repayment and no recovery.
CONSERVATIVE_FACTORS = {
    "usual_chance": 0.5,
    "exposure_share": 1.0,
    "loss_given_default": 1.0,
}


def forecast_expected_loss(
    ledger: Ledger, start_date: date, as_of: date, folder: str
) -> DataFrame:
    """Train on monthly snapshots since ``start_date`` and return each open loan's expected loss.

    Snapshots are taken whole months before ``as_of``, so the scored snapshot is comparable to the
    training data. A loan with no repayment history gets its product's baseline probability of
    default. The model, its metrics on held-out loans and the per-product ``factors`` are saved
    under ``folder``.
    """
    history = train_and_score(
        build_loss_examples(ledger, start_date, as_of), "defaults", FEATURES, folder
    )
    open_loans = get_open_portfolio(ledger["loans"])
    factors = Table(ledger.spark, f"{folder}/factors").replace(
        estimate_loss_factors(history, open_loans)
    )
    current_scores = history.filter(F.col("month_end") == day(as_of)).drop("product_id")

    in_default = F.col("in_default")
    balance = greatest(coalesce("principal_balance", "balance"), lit(0))
    projected_exposure = (balance * F.col("exposure_share")).cast(TOTAL_TYPE)
    default_prob = when(in_default, 1.0).otherwise(coalesce("score", "usual_chance"))
    exposure = when(in_default, balance).otherwise(projected_exposure)
    return (
        null_safe_join(open_loans, factors, ["product_id"], "inner")
        .join(current_scores, "loan_id", "left")
        .select(
            "loan_id",
            "product_id",
            balance.alias("balance"),
            default_prob.alias("default_chance"),
            exposure.alias("exposure_at_default"),
            "loss_given_default",
            (default_prob * exposure * F.col("loss_given_default"))
            .cast(TOTAL_TYPE)
            .alias("expected_loss"),
        )
    )


def build_loss_examples(ledger: Ledger, start_date: date, as_of: date) -> DataFrame:
    """Return every snapshot up to ``as_of`` with its features and, if a year has passed, outcomes.

    The train/test split is by loan, because snapshots of the same loan are correlated.
    """
    loans = ledger["loans"]
    write_offs = (
        ledger["movements"]
        .filter(F.col("kind") == WRITE_OFF)
        .groupBy("loan_id")
        .agg(F.min("op_date").alias("written_off_on"))
    )
    is_written_off = (F.col("written_off_on") <= F.col("month_end")).eqNullSafe(True)
    snapshots = (
        compute_monthly_arrears_until(
            loans, ledger["installments"], ledger["payments"], start_date, as_of
        )
        .join(write_offs, "loan_id", "left")
        .withColumn(
            "in_default", (F.col("band_id") == AGING_BANDS[-1].band_id) | is_written_off
        )
    )
    loan_window = Window.partitionBy("loan_id").orderBy(
        calendar_months_between(day(start_date), "month_end")
    )
    in_default = F.col("in_default")
    balance = F.col("balance")
    balance_at_default = min_by(balance, when(in_default, F.col("month_end"))).over(
        loan_window.rangeBetween(1, HORIZON_MONTHS)
    )
    balance_at_horizon = or_zero(
        F.max(balance).over(loan_window.rangeBetween(HORIZON_MONTHS, HORIZON_MONTHS))
    )
    enters_default = in_default & ~lag(in_default, default=False).over(loan_window)

    is_observed = calendar_months_between("month_end", day(as_of)) >= HORIZON_MONTHS
    is_at_risk = is_observed & ~in_default
    is_holdout = xxhash64("loan_id") / 2.0**64 + 0.5 < HOLDOUT_FRACTION
    outcome_cols = {
        SPLIT_COLUMN: when(~is_at_risk, NEW).when(is_holdout, TEST).otherwise(TRAIN),
        "defaults": when(is_at_risk, balance_at_default.isNotNull()),
        "still_owed": when(is_at_risk, _balance_ratio(balance_at_default, balance)),
        "unrecovered": when(
            is_observed & enters_default, _balance_ratio(balance_at_horizon, balance)
        ),
    }
    return (
        with_behaviour_features(snapshots.withColumns(outcome_cols))
        .join(with_term_features(loans), "loan_id")
        .select(
            "loan_id",
            "product_id",
            "month_end",
            "balance",
            "in_default",
            *outcome_cols,
            *FEATURES,
        )
    )


def estimate_loss_factors(history: DataFrame, loans: DataFrame) -> DataFrame:
    """Estimate the loss factors for each product in ``history`` or ``loans``.

    A product with few observations has its averages shrunk towards the portfolio's.
    """
    factor_cols = {
        "usual_chance": F.col("defaults").cast("double"),
        "exposure_share": F.col("still_owed"),
        "loss_given_default": F.col("unrecovered"),
    }
    totals = (
        history.unionByName(loans.select("product_id"), allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            *(
                or_zero(F.sum(col)).alias(f"{name}_sum")
                for name, col in factor_cols.items()
            ),
            *(count(col).alias(f"{name}_cases") for name, col in factor_cols.items()),
        )
    )
    portfolio_means = history.select(
        *(avg(col).alias(name) for name, col in factor_cols.items())
    ).first()

    def shrink_to_prior(name: str) -> Column:
        prior = (
            CONSERVATIVE_FACTORS[name]
            if portfolio_means[name] is None
            else portfolio_means[name]
        )
        weighted_sum = F.col(f"{name}_sum") + prior * CREDIBILITY_CASES
        return (weighted_sum / (F.col(f"{name}_cases") + CREDIBILITY_CASES)).alias(name)

    return totals.select("product_id", *map(shrink_to_prior, factor_cols))


def _balance_ratio(future_balance: Column, current_balance: Column) -> Column:
    """Return the future-to-current balance ratio, capped at 1 in case of payment reversals."""
    return when(future_balance > current_balance, 1.0).otherwise(
        safe_divide(future_balance, current_balance)
    )
