"""Statement service that keeps the partner's copy of every loan statement up to date.

Steps are idempotent: each writes its output under the batch name and is skipped if that output
already exists. Every run first completes any pending batches from earlier runs, so a crash loses
no data and an older statement never reaches the partner after a newer one.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, xxhash64

from loanbook.delivery.layout import (
    STANDARD_LAYOUT,
    PartnerLayout,
    extract_key_metrics,
    to_json_messages,
    to_partner_layout,
)
from loanbook.delivery.outbox import Outbox
from loanbook.delivery.sender import ATTEMPT_SCHEMA, Sender
from loanbook.functions.dates import Clock
from loanbook.jobs.audit import audit_table, forward_audit, with_audit_results
from loanbook.jobs.increments import Increment
from loanbook.jobs.run_log import Run, logged_run, run_log_table
from loanbook.operators import deliveries
from loanbook.operators.scope import LoanTables, scope_open
from loanbook.operators.statement import build_loan_statements
from loanbook.rules import (
    DEFAULT_SERVICE_HOURS,
    DEFAULT_STATEMENT_RULES,
    ServiceHours,
    StatementRules,
)
from loanbook.sources.control import ControlStore, RunContext
from loanbook.sources.folders import materialize
from loanbook.sources.ledger import Ledger
from loanbook.sources.tables import Table, create_empty_df

OUTSIDE_HOURS = "outside service hours"
DAY_CLOSE_IN_PROGRESS = "day close under way"
NO_NEW_MOVEMENTS = "no new movements"


@dataclass(frozen=True)
class ServiceState:
    """State that the service persists between runs."""

    control: ControlStore
    outbox: Outbox
    rejected: Table
    replayed: Table
    undelivered: Table
    audit: Table
    audit_outbox: Outbox
    runs: Table

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Self:
        rejected_schema = deliveries.get_rejected_deliveries(
            create_empty_df(spark, ATTEMPT_SCHEMA)
        ).schema
        return cls(
            control=ControlStore.at(spark, f"{folder}/control"),
            outbox=Outbox.at(spark, f"{folder}/outbox"),
            rejected=Table(spark, f"{folder}/rejected", rejected_schema),
            replayed=Table(spark, f"{folder}/replayed"),
            undelivered=Table(spark, f"{folder}/undelivered"),
            audit=audit_table(spark, f"{folder}/audit"),
            audit_outbox=Outbox.at(spark, f"{folder}/audit_outbox"),
            runs=run_log_table(spark, f"{folder}/runs"),
        )

    def deliveries(self) -> DataFrame:
        """Return the delivery log with audit results, as used by the monitoring reports."""
        return with_audit_results(
            self.outbox.attempts.read(), self.audit_outbox.attempts.read()
        )


@dataclass(frozen=True)
class StatementService:
    """Builds statements from a ledger and delivers them through a sender.

    Attributes:
        clock: returns the lender's local time; also called on executors.
        audit: whether to write audit records.
        audit_sender: optional sender that forwards audit records to the audit service.
    """

    ledger: Ledger
    state: ServiceState
    sender: Sender
    clock: Clock = datetime.now
    audit: bool = True
    audit_sender: Sender | None = None
    hours: ServiceHours = DEFAULT_SERVICE_HOURS
    rules: StatementRules = DEFAULT_STATEMENT_RULES
    layout: PartnerLayout = STANDARD_LAYOUT

    def __post_init__(self) -> None:
        self.layout.check(self.rules)

    def context(self) -> RunContext:
        """Read the current business date, day-close gate status and service cursor."""
        return self.state.control.context(self.ledger["control_values"])

    def refresh(self, any_day: bool = False) -> Run:
        """Run one refresh cycle: deliver a statement for each changed loan, then advance the cursor.

        Set ``any_day`` to include movements from other dates, which is needed after a long outage.
        """
        with logged_run(self.state.runs, "refresh", self.clock) as run:
            if context := self._begin(run, self.hours):
                self._deliver_increment(run, context, any_day)
        return run

    def deliver_portfolio(
        self, label: str, loan_ids: DataFrame | None = None
    ) -> DataFrame:
        """Deliver statements for open loans, optionally only ``loan_ids``; return the stored attempts.

        Idempotent: calling again with the same ``label`` does not repeat the delivery.
        """
        batch_name = f"portfolio_{label}"
        with logged_run(self.state.runs, "portfolio", self.clock) as run:
            if context := self._begin(run):
                if loan_ids is None:
                    tables = LoanTables.of(self.ledger)
                else:
                    tables = LoanTables.scoped(self.ledger, loan_ids)
                statements = build_loan_statements(
                    scope_open(tables), context.business_date, self.rules
                )
                self._deliver(run, statements, batch_name, version=batch_name)
        return self.state.outbox.attempts_of(batch_name)

    def replay_failures(self, historical_log: DataFrame | None = None) -> DataFrame:
        """Deliver a current statement for each loan whose last delivery failed.

        Failures are read from the service's own attempts and from ``historical_log``. Returns one
        row per failed loan with its retry outcome, and stores the loans that remain undelivered.
        """
        outbox = self.state.outbox
        batch_name = f"replay_{outbox.requests.log.next_number()}"
        with logged_run(self.state.runs, "replay", self.clock) as run:
            context = self._begin(run)
            delivery_log = outbox.attempts.read()
            if historical_log is not None:
                delivery_log = delivery_log.unionByName(
                    historical_log, allowMissingColumns=True
                )
            failed_loans = materialize(deliveries.find_undelivered_loans(delivery_log))
            if context:
                loan_ids = failed_loans.select(col("object_key").alias("loan_id"))
                tables = LoanTables.scoped(self.ledger, loan_ids)
                statements = build_loan_statements(
                    tables, context.business_date, self.rules
                )
                self._deliver(run, statements, batch_name, version=batch_name)
            outcomes = _with_retry_outcomes(
                failed_loans, outbox.attempts_of(batch_name)
            )
            replayed = self.state.replayed.replace(outcomes)
            self.state.undelivered.replace(replayed.filter(~col("ok").eqNullSafe(True)))
        return replayed

    def _begin(self, run: Run, hours: ServiceHours | None = None) -> RunContext | None:
        """Complete pending batches from earlier runs, and return the context if new work can start.

        Recovery can take hours, so the clock, day-close gate and business date are re-read afterwards.
        """
        context = self._may_work(run, hours)
        if context and self._empty_outbox(run):
            return self._may_work(run, hours)
        return context

    def _may_work(self, run: Run, hours: ServiceHours | None) -> RunContext | None:
        if hours and not hours.holds(self.clock()):
            run.note = OUTSIDE_HOURS
            return None
        context = self.context()
        run.cursor_after = context.cursor
        if not context.gate_open:
            run.note = DAY_CLOSE_IN_PROGRESS
            return None
        return context

    def _deliver_increment(self, run: Run, context: RunContext, any_day: bool) -> None:
        increment = Increment.unfinished(context, self.state.outbox.requests)
        if increment is None:
            increment = Increment.up_to_now(self.ledger, context, any_day)
            if not increment.has_work:
                run.note = NO_NEW_MOVEMENTS
                return
            statements = increment.statements(self.ledger, self.rules)
            self._deliver(run, statements, increment.name, version=str(increment.hi))
        self.state.control.advance_cursor(self.ledger["control_values"], increment.hi)
        run.cursor_after = increment.hi

    def _deliver(
        self, run: Run, statements: DataFrame, batch_name: str, version: str
    ) -> None:
        """Write statements to the outbox and send them with idempotency key ``<loan id>:<version>``."""
        idempotency_key = concat_ws(":", "message_key", lit(version))
        requests = to_json_messages(
            to_partner_layout(statements, self.clock(), self.layout)
        ).select(
            xxhash64(idempotency_key).alias("delivery_id"),
            lit(run.run_id).cast("long").alias("run_id"),
            col("message_key").cast("long").alias("object_key"),
            idempotency_key.alias("idempotency_key"),
            col("payload").alias("original_request"),
        )
        self.state.outbox.put(batch_name, requests)
        self._empty_outbox(run)

    def _empty_outbox(self, run: Run) -> list[str]:
        """Send and audit pending batches; return their names. Writing rejections marks a batch done."""
        state = self.state
        completed_batches = set(state.rejected.batch_names())
        pending_batches = [
            name
            for name in state.outbox.requests.batch_names()
            if name not in completed_batches
        ]
        for batch_name in pending_batches:
            attempts = state.outbox.send(batch_name, self.sender, self.clock)
            if self.audit:
                audit_records = state.audit.append(
                    deliveries.build_audit_records(attempts), batch_name
                )
                run.unrecorded += self._forward(audit_records, batch_name)
            state.rejected.append(
                deliveries.get_rejected_deliveries(attempts), batch_name
            )
            run.count(*deliveries.compute_delivery_totals(attempts).first())
        return pending_batches

    def _forward(self, audit_records: DataFrame, batch_name: str) -> int:
        """Forward records to the audit service, if configured, and return the number not accepted."""
        if self.audit_sender is None:
            return 0
        outbox = self.state.audit_outbox
        responses = forward_audit(
            audit_records, batch_name, outbox, self.audit_sender, self.clock
        )
        return responses.filter(~col("recorded")).count()


def _with_retry_outcomes(failed_loans: DataFrame, attempts: DataFrame) -> DataFrame:
    outcomes = deliveries.classify_outcomes(attempts).select(
        "object_key",
        lit(True).alias("resent"),
        *extract_key_metrics("original_request"),
        "status_code",
        "ok",
    )
    return failed_loans.join(outcomes, "object_key", "left").fillna({"resent": False})
