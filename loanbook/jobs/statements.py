"""Statement jobs for the portfolio, a customer or specific loans, as of the ledger's business date.

These jobs never update a cursor, and they produce no statements during the day close.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, split, when

from loanbook.delivery.layout import (
    STANDARD_LAYOUT,
    PartnerLayout,
    to_json_messages,
    to_partner_layout,
)
from loanbook.functions.dates import day
from loanbook.operators.scope import (
    LoanTables,
    scope_by_customer,
    scope_by_loan,
    scope_open,
)
from loanbook.operators.statement import build_loan_statements, statement_schema
from loanbook.rules import DEFAULT_STATEMENT_RULES, StatementRules
from loanbook.sources.control import apply_day_close_gate, read_context
from loanbook.sources.ledger import Ledger
from loanbook.sources.schemas import DATE
from loanbook.sources.tables import KeyedTable, Table

KEY_SEPARATOR = "\t"


def build_portfolio_statements(
    ledger: Ledger, rules: StatementRules = DEFAULT_STATEMENT_RULES
) -> DataFrame:
    """Build a statement for every open loan."""
    return _build_current_statements(ledger, scope_open(LoanTables.of(ledger)), rules)


def build_customer_statements(
    ledger: Ledger,
    customer_id: int | None,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> DataFrame:
    """Build statements for one customer's open loans."""
    return _build_current_statements(
        ledger, scope_by_customer(LoanTables.of(ledger), customer_id), rules
    )


def lookup_statements(
    ledger: Ledger,
    loan_ids: int | DataFrame,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> DataFrame:
    """Build statements for one open loan, or all open loans in a DataFrame's ``loan_id`` column."""
    if isinstance(loan_ids, int):
        return _build_current_statements(
            ledger, scope_by_loan(LoanTables.of(ledger), loan_ids), rules
        )
    return _build_current_statements(
        ledger, scope_open(LoanTables.scoped(ledger, loan_ids)), rules
    )


def snapshot_portfolio(
    ledger: Ledger, folder: str, rules: StatementRules = DEFAULT_STATEMENT_RULES
) -> DataFrame:
    """Write the portfolio's statements to the table ``<folder>/<business date>`` and return them.

    Overwrites any existing snapshot for that date. The write is skipped while the day-close gate
    is closed, so its empty result never replaces a snapshot.
    """
    context = read_context(ledger["control_values"])
    statements = build_loan_statements(
        scope_open(LoanTables.of(ledger)), context.business_date, rules
    )
    if not context.gate_open:
        return apply_day_close_gate(statements, context)
    return Table(ledger.spark, f"{folder}/{context.business_date}").replace(statements)


def export_messages(
    statements: DataFrame,
    folder: str,
    now: datetime,
    layout: PartnerLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Overwrite an outbox folder with one UTF-8 line per statement: loan id, tab, JSON document.

    Returns ``(message_key, payload)`` read back from the output. JSON escapes tabs and newlines, so
    neither delimiter can occur inside a document.
    """
    messages = to_json_messages(to_partner_layout(statements, now, layout))
    lines = messages.select(
        concat_ws(KEY_SEPARATOR, "message_key", "payload").alias("value")
    )
    stored_lines = Table(statements.sparkSession, folder, file_format="text").replace(
        lines
    )
    parts = split("value", KEY_SEPARATOR, 2)
    return stored_lines.select(parts[0].alias("message_key"), parts[1].alias("payload"))


def statement_store(
    spark: SparkSession, folder: str, rules: StatementRules = DEFAULT_STATEMENT_RULES
) -> KeyedTable:
    """Return the table of current statements and their ``as_of`` dates, keyed by ``loan_id``."""
    return KeyedTable(
        spark, folder, statement_schema(rules).add("as_of", DATE), key=("loan_id",)
    )


def upsert_statements(
    store: KeyedTable, statements: DataFrame, as_of: date | None
) -> DataFrame:
    """Upsert statements into the store. Matched rows are fully replaced and no rows are deleted.

    Returns the full table, with ``merge_action`` marking each loan as inserted, updated or kept.
    """
    existing_keys = store.read().select("loan_id", lit(True).alias("known"))
    upserted = store.upsert(statements.withColumn("as_of", day(as_of)))
    merge_action = (
        when(col("known"), "updated").otherwise("inserted").alias("merge_action")
    )
    actions = upserted.join(existing_keys, "loan_id", "left").select(
        "loan_id", merge_action
    )
    return (
        store.read().join(actions, "loan_id", "left").fillna({"merge_action": "kept"})
    )


def _build_current_statements(
    ledger: Ledger, tables: LoanTables, rules: StatementRules
) -> DataFrame:
    context = read_context(ledger["control_values"])
    return apply_day_close_gate(
        build_loan_statements(tables, context.business_date, rules), context
    )
