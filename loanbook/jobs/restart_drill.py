"""Crash-recovery drill that injects failures at two critical points of the refresh cycle."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, count, lit

from loanbook.functions.money import or_zero
from loanbook.jobs.service import ServiceState, StatementService
from loanbook.operators.deliveries import classify_outcomes
from loanbook.sources.commits import Commit
from loanbook.sources.tables import Table


class SimulatedCrash(Exception):
    """Failure injected by the restart drill."""


class _CrashingTable(Table):
    """Table that evaluates a DataFrame, triggering its side effects, then raises without writing."""

    def _save(self, df: DataFrame, commit: Commit) -> None:
        df.write.format("noop").mode("append").save()
        raise SimulatedCrash(f"stopped before storing {commit.name} in {self.folder}")


def stopping_after_sending(state: ServiceState) -> ServiceState:
    """Return a copy of the state that crashes after sending, before outcomes are written."""
    attempts = _CrashingTable(**vars(state.outbox.attempts))
    return replace(state, outbox=replace(state.outbox, attempts=attempts))


def stopping_before_audit(state: ServiceState) -> ServiceState:
    """Return a copy of the state that crashes after outcomes are written, before the audit."""
    return replace(state, audit=_CrashingTable(**vars(state.audit)))


def run_restart_drill(service: StatementService) -> DataFrame:
    """Run the refresh cycle four times: two crashes, one recovery and a final no-op run.

    Returns the number of stored outcomes and audit records for each loan sent. Both should be 1.
    """
    state = service.state
    for run_state in (
        stopping_after_sending(state),
        stopping_before_audit(state),
        state,
        state,
    ):
        with suppress(SimulatedCrash):
            replace(service, state=run_state).refresh()

    outcomes = (
        classify_outcomes(state.outbox.attempts.read())
        .groupBy("delivery_id")
        .agg(
            count("*").alias("outcome_rows"),
            F.max("status_code").alias("status_code"),
            bool_and("ok").alias("ok"),
        )
    )
    audit_counts = (
        state.audit.read().groupBy("delivery_id").agg(count("*").alias("audit_rows"))
    )
    return (
        state.outbox.requests.read()
        .join(outcomes, "delivery_id", "left")
        .join(audit_counts, "delivery_id", "left")
        .select(
            "object_key",
            "idempotency_key",
            or_zero("outcome_rows").alias("outcome_rows"),
            or_zero("audit_rows").alias("audit_rows"),
            "status_code",
            "ok",
            lit(service.context().cursor).cast("long").alias("cursor_after"),
        )
    )
