"""Named queries that train models on the ledger. Each saves its model under ``output``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanbook.models import arrears_cure, default_risk, expected_loss, segments
from loanbook.operators.arrears import month_end_arrears
from loanbook.operators.scope import LoanTables
from loanbook.plans.defaults import AS_OF, FIRST_MONTH_END, LAST_MONTH_END
from loanbook.sources.folders import new_work_path
from loanbook.sources.ledger import ParquetLedger


def default_risk_scores(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    as_of: date = AS_OF,
    test_from: date = date(2023, 7, 1),
) -> DataFrame:
    """Predict each loan's probability of default within its first 180 days."""
    loans = ParquetLedger(spark, data)["loans"]
    model_dir = output or new_work_path(spark, "default-risk")
    return default_risk.score_default_risk(loans, as_of, test_from, model_dir)


def arrears_cure_scores(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    first: date = FIRST_MONTH_END,
    last: date = LAST_MONTH_END,
    test_from: date = date(2024, 1, 1),
) -> DataFrame:
    """Predict the probability that each loan in arrears at a month end cures by the next."""
    ledger = ParquetLedger(spark, data)
    loans = ledger["loans"]
    snapshots = month_end_arrears(
        loans, ledger["installments"], ledger["payments"], first, last
    )
    model_dir = output or new_work_path(spark, "arrears-cure")
    return arrears_cure.score_arrears_cure(snapshots, loans, last, test_from, model_dir)


def repayment_segments(
    spark: SparkSession, data: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Cluster customers into five segments by repayment timeliness."""
    tables = LoanTables.of(ParquetLedger(spark, data))
    return segments.segment_customers(
        tables, as_of, output or new_work_path(spark, "segments")
    )


def expected_loss_forecast(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    first: date = FIRST_MONTH_END,
    as_of: date = AS_OF,
) -> DataFrame:
    """Forecast each open loan's expected credit loss over the next twelve months."""
    model_dir = output or new_work_path(spark, "expected-loss")
    return expected_loss.forecast_expected_loss(
        ParquetLedger(spark, data), first, as_of, model_dir
    )
