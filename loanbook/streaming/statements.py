"""Incrementally update the statements table from the movements stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from loanbook.functions.dates import day
from loanbook.operators.scope import LoanTables
from loanbook.operators.statement import build_loan_statements, statement_schema
from loanbook.rules import DEFAULT_STATEMENT_RULES, StatementRules
from loanbook.scaling.joins import IdSet
from loanbook.sources.control import read_context
from loanbook.sources.ledger import Ledger
from loanbook.sources.tables import KeyedTable, Table
from loanbook.streaming.job import StreamJob, create_heartbeat_stream


class StatementStream(StreamJob):
    """Upserts a new statement for each loan with a movement on the business date.

    Each micro-batch rereads the ledger, the business date and the day-close gate. A batch cannot
    be rejected, so loans that arrive during the day close are buffered in the ``waiting`` table
    until the gate opens. The stream tracks its own offsets, so it also picks up movements that are
    posted out of ID order.
    """

    inputs = ("movements",)

    def __init__(
        self,
        ledger: Ledger,
        folder: str,
        rules: StatementRules = DEFAULT_STATEMENT_RULES,
    ) -> None:
        super().__init__(ledger.spark, folder)
        self.ledger = ledger
        self.rules = rules
        self.waiting = Table(self.spark, f"{folder}/waiting", self.empty_batch().schema)
        self.statements = KeyedTable(
            self.spark,
            f"{folder}/statements",
            statement_schema(rules),
            key=("loan_id",),
        )

    def transform(self, movements: DataFrame) -> DataFrame:
        return (
            movements.select("loan_id", "op_date")
            .dropna()
            .withColumn("due", lit(False))
        )

    def start(self, movements: DataFrame, every: int | None = None) -> StreamingQuery:
        """Start the query with a heartbeat, so buffered loans are processed even without new movements."""
        with_heartbeat = movements.unionByName(
            create_heartbeat_stream(self.spark), allowMissingColumns=True
        )
        return super().start(with_heartbeat, every=every)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Build statements for the loans that are due, or buffer the loans while the gate is closed.

        Once marked due, a loan stays due even after the day close advances the business date.
        """
        context = read_context(self.ledger["control_values"])
        business_date = day(context.business_date)
        op_date = col("op_date")
        buffered_loans = self.waiting.read()
        loans = batch_df.unionByName(buffered_loans)
        loans = loans.withColumn("due", col("due") | op_date.eqNullSafe(business_date))
        if not context.gate_open:
            may_become_due = business_date.isNull() | (op_date > business_date)
            self.waiting.replace(loans.filter(col("due") | may_become_due).distinct())
            return
        due_loan_ids = IdSet.of(loans.filter("due"), "loan_id")
        if not due_loan_ids.is_empty:
            tables = LoanTables.scoped(self.ledger, due_loan_ids)
            self.statements.upsert(
                build_loan_statements(tables, context.business_date, self.rules)
            )
        if not buffered_loans.isEmpty():
            self.waiting.replace(self.empty_batch())

    def result(self) -> DataFrame:
        return self.statements.read()
