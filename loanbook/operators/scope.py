"""Select the loans a run reports on and filter the ledger to them before expensive operations."""

from dataclasses import dataclass, fields, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from loanbook.functions.codes import is_open
from loanbook.scaling.joins import IdSet
from loanbook.sources.ledger import Ledger
from loanbook.sources.schemas import LEDGER_SCHEMAS


@dataclass(frozen=True)
class LoanTables:
    """Input tables for statements. ``loans`` determines which statements are generated.

    If ``payment_activity`` is set, as it is for a ``StreamingPaymentsLedger``, payments are not read.
    """

    loans: DataFrame
    installments: DataFrame
    payments: DataFrame
    customers: DataFrame
    credit_lines: DataFrame
    products: DataFrame
    frequencies: DataFrame
    payment_activity: DataFrame | None = None

    @classmethod
    def of(cls, ledger: Ledger) -> Self:
        tables = [
            ledger[field.name] for field in fields(cls) if field.name in LEDGER_SCHEMAS
        ]
        return cls(*tables, ledger.payment_activity())

    @classmethod
    def scoped(cls, ledger: Ledger, scope: DataFrame | IdSet) -> "LoanTables":
        """Load tables filtered as in ``restrict_to_scope``, with predicate pushdown for databases."""
        loan_ids = scope if isinstance(scope, IdSet) else IdSet.of(scope, "loan_id")
        return _filter_tables_by_loan_ids(cls.of(ledger.for_loans(loan_ids)), loan_ids)


def scope_open(tables: LoanTables) -> LoanTables:
    """Restrict the scope to all open loans."""
    return replace(tables, loans=tables.loans.filter(is_open()))


def scope_by_customer(tables: LoanTables, customer_id: int | None) -> LoanTables:
    """Restrict the scope to one customer's open loans."""
    customer_loans = tables.loans.filter(
        is_open() & (col("customer_id") == lit(customer_id))
    )
    return restrict_to_scope(tables, customer_loans)


def scope_by_loan(tables: LoanTables, loan_ids: int | DataFrame) -> LoanTables:
    """Restrict the scope to open loans matching a single id or a DataFrame's ``loan_id`` column."""
    if isinstance(loan_ids, int):
        loan_ids = tables.loans.filter(col("loan_id") == loan_ids)
    return restrict_to_scope(scope_open(tables), loan_ids)


def restrict_to_scope(tables: LoanTables, scope: DataFrame) -> LoanTables:
    """Filter the tables to the loans whose id is in ``scope``, regardless of status.

    For a small scope, every large table is filtered at the scan, so none is shuffled. For a large
    scope, it is cheaper and avoids skew from hot loan ids to aggregate all rows in the scope's id
    ranges and let the final joins drop the extra rows.
    """
    return _filter_tables_by_loan_ids(tables, IdSet.of(scope, "loan_id"))


def _filter_tables_by_loan_ids(tables: LoanTables, loan_ids: IdSet) -> LoanTables:
    loans = loan_ids.pick(tables.loans)
    filter_table = loan_ids.pick if loan_ids.is_small else loan_ids.prune
    tables = replace(
        tables,
        loans=loans,
        installments=filter_table(tables.installments),
        payments=filter_table(tables.payments),
        payment_activity=tables.payment_activity
        and filter_table(tables.payment_activity),
    )
    if not loan_ids.is_small:
        return tables

    def semi_join_loans(table: DataFrame, join_key: str) -> DataFrame:
        # Safe to broadcast: the id set is small and there is at most one loan per id.
        return table.join(broadcast(loans.select(join_key)), join_key, "semi")

    return replace(
        tables,
        customers=semi_join_loans(tables.customers, "customer_id"),
        credit_lines=semi_join_loans(tables.credit_lines, "credit_line_id"),
    )
