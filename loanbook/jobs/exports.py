"""Report jobs: the ordered schedule export, month-end snapshots and quarantine tables."""

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loanbook.operators.aging import aggregate_by_aging_band
from loanbook.operators.arrears import month_end_arrears
from loanbook.operators.dues import compute_monthly_dues
from loanbook.operators.partner import VALID, validate_documents
from loanbook.operators.quality import build_integrity_report, find_integrity_violations
from loanbook.operators.scope import LoanTables
from loanbook.rules import DEFAULT_STATEMENT_RULES, StatementRules
from loanbook.scaling.numbering import add_global_row_number
from loanbook.sources.ledger import Ledger
from loanbook.sources.schemas import DATE, INT, LONG, SUM, columns
from loanbook.sources.tables import DatePartitionedTable, Table

MONTH_END_SCHEMA = columns(
    loan_id=LONG, month_end=DATE, balance=SUM, arrears=SUM, days_late=INT, band_id=INT
)


def export_schedule(
    installments: DataFrame,
    as_of: date,
    folder: str,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> DataFrame:
    """Write every loan's aging bands and monthly dues as numbered CSV lines, and read them back.

    When the files are read in name order, lines are sorted by loan, section and band or month.
    """
    aging = aggregate_by_aging_band(installments, as_of, rules).select(
        "loan_id",
        lit("aging").alias("section"),
        col("band_id").alias("bucket_no"),
        "principal",
    )
    dues = compute_monthly_dues(installments, as_of, rules).select(
        "loan_id",
        lit("dues").alias("section"),
        col("month_no").alias("bucket_no"),
        "principal",
        "interest",
    )
    lines = aging.unionByName(dues, allowMissingColumns=True)
    table = Table(
        installments.sparkSession, folder, file_format="csv", options={"header": "true"}
    )
    return table.replace(
        add_global_row_number(lines, ["loan_id", "section", "bucket_no"], "line_no")
    )


def month_end_table(spark: SparkSession, folder: str) -> DatePartitionedTable:
    """Return the arrears snapshot table, partitioned by month."""
    return DatePartitionedTable(spark, folder, MONTH_END_SCHEMA, "month_end")


def write_month_end_snapshots(
    ledger: Ledger, start_date: date, end_date: date, folder: str
) -> DataFrame:
    """Overwrite the arrears snapshots for a range of months and return them.

    Partitions outside the range are neither read nor written.
    """
    snapshots = month_end_arrears(
        ledger["loans"],
        ledger["installments"],
        ledger["payments"],
        start_date,
        end_date,
    )
    table = month_end_table(ledger.spark, folder)
    date_range = start_date.replace(day=1), end_date.replace(
        day=monthrange(end_date.year, end_date.month)[1]
    )
    table.replace_between(snapshots, *date_range)
    return table.read().filter(col("month_end").between(*date_range))


def validate_ledger(ledger: Ledger, folder: str) -> DataFrame:
    """Overwrite the quarantine table in ``folder`` with integrity violations and return counts."""
    tables = LoanTables.of(ledger)
    movements = ledger["movements"]
    quarantined = Table(ledger.spark, folder).replace(
        find_integrity_violations(tables, movements)
    )
    return build_integrity_report(tables, movements, quarantined)


def validate_sent_documents(deliveries: DataFrame, folder: str) -> DataFrame:
    """Validate sent documents, writing results to ``verdicts`` and failures to ``quarantine``."""
    spark = deliveries.sparkSession
    validation_results = Table(spark, f"{folder}/verdicts").replace(
        validate_documents(deliveries)
    )
    invalid_documents = validation_results.filter(col("verdict") != VALID)
    Table(spark, f"{folder}/quarantine").replace(
        invalid_documents.select(
            "delivery_id", "object_key", "verdict", "original_request"
        )
    )
    return validation_results.drop("original_request")
