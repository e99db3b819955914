"""Incremental jobs that track their position in the change log with a cursor.

Each job pins its movement id range before reading any balances, and advances the cursor only
after its results are written. If a run fails in between, the next run completes it.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loanbook.operators import changelog, polling
from loanbook.operators.scope import LoanTables, restrict_to_scope
from loanbook.operators.statement import build_loan_statements
from loanbook.rules import (
    DEFAULT_SERVICE_HOURS,
    DEFAULT_STATEMENT_RULES,
    ServiceHours,
    StatementRules,
)
from loanbook.sources.control import (
    STATEMENT_CURSOR,
    ControlStore,
    RunContext,
    apply_day_close_gate,
    read_context,
)
from loanbook.sources.ledger import Ledger
from loanbook.sources.tables import Table


@dataclass(frozen=True)
class Increment:
    """A batch of movements with ids in the range ``(context.cursor, hi]``.

    Only movements on the business date are included, unless ``any_day`` is set to process a backlog.
    """

    context: RunContext
    hi: int | None
    any_day: bool = False

    @classmethod
    def up_to_now(
        cls, ledger: Ledger, context: RunContext, any_day: bool = False
    ) -> Self:
        """Return the increment up to the high-water mark; ``hi`` is None if no movements qualify."""
        unbounded = cls(context, None, any_day)
        high_water_mark = changelog.high_water_mark(unbounded._past_cursor(ledger))
        return replace(unbounded, hi=high_water_mark.first()["hi"])

    @classmethod
    def unfinished(cls, context: RunContext, output: Table) -> Self | None:
        """Return the increment that was written without its cursor being committed, if any."""
        for batch_name in output.batch_names():
            match batch_name.split("_"):
                case ["today" | "backlog" as kind, lo, "to", hi] if (
                    int(lo) == context.cursor
                ):
                    return cls(context, int(hi), any_day=kind == "backlog")
        return None

    @property
    def name(self) -> str:
        """The batch name under which the increment's results are written."""
        return f"{'backlog' if self.any_day else 'today'}_{self.context.cursor}_to_{self.hi}"

    @property
    def has_work(self) -> bool:
        return self.context.gate_open and self.hi is not None

    def moved_loans(self, ledger: Ledger) -> DataFrame:
        """Return one row per changed loan, or no rows while the day-close gate is closed."""
        movements = self._past_cursor(ledger).filter(col("movement_id") <= lit(self.hi))
        return apply_day_close_gate(
            changelog.moved_loans(movements, self.context.business_date), self.context
        )

    def statements(
        self, ledger: Ledger, rules: StatementRules = DEFAULT_STATEMENT_RULES
    ) -> DataFrame:
        """Build a statement for each changed loan, including closed loans."""
        date_filter = None if self.any_day else self.context.business_date
        scoped_ledger = ledger.for_movements(self.context.cursor, self.hi, date_filter)
        tables = restrict_to_scope(
            LoanTables.of(scoped_ledger), self.moved_loans(ledger)
        )
        return build_loan_statements(tables, self.context.business_date, rules)

    def _past_cursor(self, ledger: Ledger) -> DataFrame:
        movements = ledger["movements"].filter(col("movement_id") > self.context.cursor)
        return (
            movements
            if self.any_day
            else changelog.filter_by_business_date(
                movements, self.context.business_date
            )
        )


def run_increment(
    ledger: Ledger,
    control: ControlStore,
    output: Table,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> DataFrame:
    """Append statements for loans with new movements on the business date, then advance the cursor."""
    context = control.context(ledger["control_values"])
    increment = Increment.unfinished(context, output) or Increment.up_to_now(
        ledger, context
    )
    statements = increment.statements(ledger, rules)
    if increment.has_work:
        statements = output.append(statements, increment.name)
        control.advance_cursor(ledger["control_values"], increment.hi)
    return statements


def catch_up(
    ledger: Ledger,
    control: ControlStore,
    output: Table,
    cursor: str = STATEMENT_CURSOR,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> DataFrame:
    """Append statements for loans with new movements on any date, then advance the cursor.

    After a multi-day outage, an increment limited to the business date would miss some loans.
    These are flagged as ``missed_by_daily_rule``.
    """
    context = control.context(ledger["control_values"], cursor)
    unfinished = Increment.unfinished(context, output)
    backlog = unfinished or Increment.up_to_now(ledger, context, any_day=True)
    changed_loans = backlog.moved_loans(ledger).select(
        "loan_id",
        col("movements").alias("backlog_movements"),
        "last_movement_id",
        (~col("moved_today")).alias("missed_by_daily_rule"),
    )
    statements = backlog.statements(ledger, rules).join(changed_loans, "loan_id")
    if backlog.has_work:
        statements = output.append(statements, backlog.name)
        control.advance_cursor(ledger["control_values"], backlog.hi, cursor)
    return statements


def skip_to_high_water_mark(ledger: Ledger, control: ControlStore) -> DataFrame:
    """Advance the statement cursor past the business date's movements without building statements.

    Returns the stored control values, with ``advanced`` flagging the updated row.
    """
    control_values = ledger["control_values"]
    increment = Increment.up_to_now(ledger, control.context(control_values))
    stored_values = control.advance_cursor(
        control_values, increment.hi if increment.has_work else None
    )
    is_advanced = lit(increment.has_work) & (col("setting") == STATEMENT_CURSOR)
    return stored_values.withColumn("advanced", is_advanced)


def poll_business_day(
    ledger: Ledger, folder: str, hours: ServiceHours = DEFAULT_SERVICE_HOURS
) -> DataFrame:
    """Simulate every poll of the business date, starting from cursor 0, and return the run log.

    Writes the ``changed_loans`` (per poll), ``runs`` and final ``cursor`` tables under ``folder``.
    """
    spark = ledger.spark
    movements = ledger["movements"]
    context = replace(read_context(ledger["control_values"]), cursor=0)
    schedule = polling.build_poll_schedule(movements, context, hours)
    changed_loans = polling.count_polled_movements(
        movements, schedule, context.business_date
    )
    changed_loans = Table(spark, f"{folder}/changed_loans").replace(changed_loans)
    runs = Table(spark, f"{folder}/runs").replace(
        polling.build_poll_log(schedule, changed_loans)
    )
    grouped_runs = runs.groupBy(lit(STATEMENT_CURSOR).alias("setting"))
    Table(spark, f"{folder}/cursor").replace(
        grouped_runs.agg(F.max("cursor_after").alias("id_value"))
    )
    return runs
