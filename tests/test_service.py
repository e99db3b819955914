"""Tests for statement service delivery, auditing and crash recovery."""

import json
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from loanbook.delivery.sender import Sender
from loanbook.delivery.standins import StubAuditService
from loanbook.jobs.restart_drill import (
    SimulatedCrash,
    stopping_after_sending,
    stopping_before_audit,
)
from loanbook.jobs.service import (
    DAY_CLOSE_IN_PROGRESS,
    NO_NEW_MOVEMENTS,
    OUTSIDE_HOURS,
    ServiceState,
    StatementService,
)
from loanbook.operators.deliveries import audit_summary, summarize_deliveries
from loanbook.operators.runs import compute_failure_streaks
from loanbook.plans.catalog import expand_sql
from loanbook.plans.deliveries import queries
from loanbook.plans.statements.queries import statement_messages
from loanbook.rules import StatementRules
from tests.helpers import assert_matches_sql, collect_tuples, values, write_tables
from tests.receivers import RecordingReceiver
from tests.worked_ledger import (
    EVENING,
    TODAY,
    control,
    loan,
    make_movement,
    make_example_tables,
)

FIRST_INCREMENT_KEYS = ["101:16", "102:16", "103:16"]


@pytest.fixture
def partner(tmp_path):
    return RecordingReceiver(tmp_path / "partner")


@pytest.fixture
def service(worked, output, partner):
    state = ServiceState.at(worked.spark, output)
    return StatementService(
        worked, state, Sender(partner, concurrency=2), lambda: EVENING
    )


def test_refresh_sends_statements_records_results_and_advances_cursor(
    service, partner, tmp_path
):
    auditor = RecordingReceiver(tmp_path / "auditor", StubAuditService())
    run = replace(service, audit_sender=Sender(auditor, concurrency=2)).refresh()
    state = service.state

    assert (run.ok, run.processed, run.succeeded, run.failed) == (True, 3, 2, 1)
    assert partner.keys() == FIRST_INCREMENT_KEYS
    assert collect_tuples(state.rejected.read(), "object_key", "status_code") == [
        (101, 503)
    ]
    assert collect_tuples(
        state.audit.read(), "object_key", "accepted_at", "audit_date"
    ) == [
        (101, None, TODAY),
        (102, EVENING, TODAY),
        (103, EVENING, TODAY),
    ]
    assert len(auditor.received()) == 3
    assert service.context().cursor == 16

    assert service.refresh().note == NO_NEW_MOVEMENTS
    assert partner.keys() == FIRST_INCREMENT_KEYS
    summary_df = summarize_deliveries(state.outbox.attempts.read(), state.runs.read())
    assert collect_tuples(summary_df) == [(run.run_id, 3, 2, 1, 0.0)]


def test_backlog_delivery_resumes_after_crash(service, partner):
    with pytest.raises(SimulatedCrash):
        replace(service, state=stopping_before_audit(service.state)).refresh(
            any_day=True
        )
    assert service.refresh().processed == 4
    assert partner.keys() == [*FIRST_INCREMENT_KEYS, "104:16"]
    assert service.context().cursor == 16


def test_disabled_audit_writes_and_forwards_no_records(service, tmp_path):
    auditor = RecordingReceiver(tmp_path / "auditor")
    assert (
        replace(service, audit=False, audit_sender=Sender(auditor)).refresh().processed
        == 3
    )
    assert service.state.audit.read().isEmpty()
    assert auditor.received() == []


def test_sends_nothing_outside_service_hours_or_during_day_close(service, partner):
    for timestamp in (datetime(2024, 6, 15, 5, 59, 59), datetime(2024, 6, 15, 23, 1)):
        assert replace(service, clock=timestamp.replace).refresh().note == OUTSIDE_HOURS
    write_tables(service.ledger.folder, control_values=control("S"))
    assert service.refresh().note == DAY_CLOSE_IN_PROGRESS
    assert service.deliver_portfolio("first").isEmpty()
    assert partner.received() == []
    assert service.context().cursor == 10


def test_crashed_refresh_resumes_from_persisted_state_only(service, partner, output):
    def refresh_until_crash(inject_crash):
        state = inject_crash(ServiceState.at(service.ledger.spark, output))
        with pytest.raises(SimulatedCrash):
            replace(service, state=state).refresh()
        assert service.context().cursor == 10

    refresh_until_crash(stopping_after_sending)
    assert partner.keys() == FIRST_INCREMENT_KEYS
    assert service.state.outbox.attempts.read().isEmpty()

    updated_movements = [*make_example_tables()["movements"], make_movement(17, 101)]
    write_tables(service.ledger.folder, movements=updated_movements, loans=[loan(101)])
    refresh_until_crash(stopping_before_audit)
    assert partner.keys() == sorted(FIRST_INCREMENT_KEYS * 2)
    assert len({request["document"] for request in partner.received()}) == 3
    assert service.state.audit.read().isEmpty()

    service.refresh()
    assert partner.keys() == sorted(FIRST_INCREMENT_KEYS * 2)
    assert values(service.state.audit.read(), "object_key") == [101, 102, 103]
    assert values(service.state.rejected.read(), "object_key") == [101]
    assert service.context().cursor == 16

    service.refresh()
    assert partner.keys() == sorted([*FIRST_INCREMENT_KEYS * 2, "101:17"])
    streaks_df = compute_failure_streaks(service.state.runs.read())
    assert collect_tuples(streaks_df, "run_id", "fail_count") == [
        (1, 1),
        (2, 2),
        (3, 0),
        (4, 0),
    ]


@pytest.mark.parametrize("note", [DAY_CLOSE_IN_PROGRESS, OUTSIDE_HOURS])
def test_no_new_batch_starts_if_day_ends_while_draining_outbox(service, partner, note):
    with pytest.raises(SimulatedCrash):
        replace(service, state=stopping_before_audit(service.state)).deliver_portfolio(
            "first"
        )
    clock_times = [EVENING]

    class SlowService(StatementService):
        def _empty_outbox(self, run):
            if note == DAY_CLOSE_IN_PROGRESS:
                write_tables(self.ledger.folder, control_values=control("S"))
            else:
                clock_times.append(EVENING + timedelta(hours=1))
            return super()._empty_outbox(run)

    run = SlowService(**vars(service) | {"clock": lambda: clock_times[-1]}).refresh()
    assert (run.note, run.processed) == (note, 1)
    assert service.state.outbox.requests.batch_names() == ["portfolio_first"]
    assert service.context().cursor == 10


def test_counts_rejected_audit_records(service):
    movements = [make_movement(20, 108), make_movement(21, 109)]
    write_tables(
        service.ledger.folder, loans=[loan(108), loan(109)], movements=movements
    )
    run = replace(service, audit_sender=Sender(StubAuditService(), 2)).refresh()
    assert "1 not recorded" in str(run)
    assert collect_tuples(service.state.runs.read(), "unrecorded", "cursor_after") == [
        (1, 21)
    ]
    assert collect_tuples(audit_summary(service.state.deliveries())) == [
        (run.run_id, 1, 1, 0)
    ]


def test_rejects_rules_incompatible_with_partner_layout(service):
    with pytest.raises(ValueError, match="standard bands and months"):
        replace(service, rules=StatementRules(months=24))


def test_runs_clean_up_temporary_files(spark, as_if_huge, service):
    work_dir = Path(spark.conf.get("spark.checkpoint.dir"), "loanbook")
    paths_before = set(work_dir.glob("*"))
    assert service.refresh().processed == 3
    assert values(service.replay_failures(), "object_key") == [101]
    assert set(work_dir.glob("*")) == paths_before


def test_missing_ledger_raises_and_logs_failed_run(service, tmp_path):
    missing_ledger = replace(service.ledger, folder=str(tmp_path / "missing"))
    with pytest.raises(AnalysisException):
        replace(service, ledger=missing_ledger).refresh()
    assert collect_tuples(service.state.runs.read(), "run_ts", "ok") == [
        (EVENING, False)
    ]


def test_portfolio_delivery_is_idempotent_per_label(service, partner):
    attempts_df = service.deliver_portfolio("first")
    assert collect_tuples(attempts_df) == collect_tuples(
        service.deliver_portfolio("first")
    )
    assert partner.keys() == ["101:portfolio_first"]
    assert service.context().cursor == 10


def test_run_completes_pending_batch_before_starting_new_one(service, partner):
    with pytest.raises(SimulatedCrash):
        replace(service, state=stopping_after_sending(service.state)).deliver_portfolio(
            "first"
        )
    assert service.refresh().processed == 4
    sorted_requests = sorted(partner.received(), key=lambda request: request["began"])
    loan_101_keys = [
        request["idempotency_key"]
        for request in sorted_requests
        if request["object_key"] == 101
    ]
    assert loan_101_keys == ["101:portfolio_first", "101:portfolio_first", "101:16"]
    assert values(service.state.audit.read(), "object_key") == [101, 101, 102, 103]


def test_portfolio_delivery_filters_by_loan_ids(service, partner):
    write_tables(
        service.ledger.folder, loans=[loan(101), loan(102, status="P"), loan(103)]
    )
    service.deliver_portfolio(
        "aged", service.ledger.spark.range(102, 104).toDF("loan_id")
    )
    assert partner.keys() == ["103:portfolio_aged"]


def test_replay_resends_current_statement_until_accepted(service, tmp_path):
    service.refresh()
    write_tables(service.ledger.folder, loans=[loan(101, principal_current="12.34")])
    unknown_loan_deliveries = [
        {"delivery_id": 1, "run_id": 1, "object_key": 999, "status_code": 500}
    ]
    write_tables(service.ledger.folder, deliveries=unknown_loan_deliveries)
    recovered_partner = RecordingReceiver(tmp_path / "recovered", StubAuditService())
    replay_time = EVENING + timedelta(minutes=5)
    service = replace(
        service,
        sender=Sender(recovered_partner, concurrency=2),
        clock=lambda: replay_time,
    )

    replayed_df = service.replay_failures(service.ledger["deliveries"])
    assert collect_tuples(replayed_df, "object_key", "resent", "ok") == [
        (101, True, True),
        (999, False, None),
    ]
    assert (
        json.loads(recovered_partner.received()[0]["document"])["SaldoCuenta"] == 12.34
    )
    assert values(service.state.undelivered.read(), "object_key") == [999]
    assert service.replay_failures().collect() == []
    assert len(recovered_partner.received()) == 1


def test_refresh_cycle_matches_sql_on_sample_data(spark, sample_data):
    audit_df = queries.refresh_cycle(spark, sample_data)
    expected_sql = """
        SELECT loan_id AS object_key, status_code, reason, ok,
            CASE WHEN ok THEN TIMESTAMP '2024-06-15 22:30' END AS accepted_at,
            DATE '2024-06-15' AS audit_date, 1 AS attempts, principal_balance, days_past_due,
            (SELECT hi FROM ${run_context}) AS cursor_after
        FROM ${incremental_statements} JOIN ${stand_in_outcomes} USING (loan_id)
    """
    assert_matches_sql(
        audit_df.drop("original_request"), sample_data, expand_sql(expected_sql)
    )
