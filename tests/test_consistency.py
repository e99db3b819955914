"""Tests for cross-operator invariants and monitoring thresholds."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from loanbook.functions.codes import is_open
from loanbook.jobs.increments import Increment
from loanbook.operators.aging import aggregate_by_aging_band, get_overdue_installments
from loanbook.operators.runs import compute_failure_streaks, flag_service_windows
from loanbook.plans.quality.queries import statement_exclusions
from loanbook.plans.statements.queries import portfolio_statements
from loanbook.rules import DEFAULT_SERVICE_HOURS, ServiceHours, StatementRules
from loanbook.sources.control import RunContext
from loanbook.sources.ledger import ParquetLedger
from tests.helpers import frame, collect_tuples, values
from tests.worked_ledger import TODAY


@pytest.fixture
def ledger(spark, awkward_data):
    return ParquetLedger(spark, awkward_data)


def test_unrounded_aging_bands_sum_to_overdue_principal(ledger):
    bands_df = aggregate_by_aging_band(
        ledger["installments"], TODAY, StatementRules(aging_scale=2)
    )
    overdue_df = get_overdue_installments(ledger["installments"], TODAY).fillna(
        {"principal": 0}
    )
    totals = [
        collect_tuples(df.groupBy("loan_id").agg(F.sum("principal")))
        for df in (bands_df, overdue_df)
    ]
    assert totals[0] == totals[1] != []


def test_adjacent_increments_cover_same_loans_as_combined_range(ledger):
    context = RunContext(TODAY, "N", cursor=0)

    def get_changed_loan_ids(lo, hi):
        changed_df = Increment(replace(context, cursor=lo), hi).moved_loans(ledger)
        return set(values(changed_df, "loan_id"))

    assert (
        get_changed_loan_ids(0, 400)
        < get_changed_loan_ids(0, 400) | get_changed_loan_ids(400, 900)
        == get_changed_loan_ids(0, 900)
    )


def test_open_loan_has_either_statement_or_exclusion_reason(spark, ledger):
    open_ids = set(values(ledger["loans"].filter(is_open()), "loan_id"))
    reported_ids = set(values(portfolio_statements(spark, ledger.folder), "loan_id"))
    excluded_ids = set(values(statement_exclusions(spark, ledger.folder), "loan_id"))
    assert reported_ids == open_ids - excluded_ids < open_ids


def test_failure_streak_is_throttled_to_reminders_after_nine_alerts(spark):
    start = datetime(2024, 3, 10, 1, 30)
    runs = [
        {
            "run_id": n,
            "service_id": 1,
            "run_ts": start + timedelta(minutes=3 * n),
            "ok": n == 22,
        }
        for n in range(1, 24)
    ]
    streaks_df = compute_failure_streaks(frame(spark, "service_runs", runs))
    assert values(streaks_df.filter("alert"), "run_id") == [*range(1, 10), 20, 23]
    assert collect_tuples(streaks_df.dropna(), "run_id", "failing_seconds") == [
        (20, 19 * 180)
    ]


def test_service_hours_are_start_inclusive_and_end_exclusive(spark):
    times = ("05:59:59", "06:00:00", "23:00:59", "23:01:00")
    timestamps = [datetime.fromisoformat(f"2024-06-15 {time}") for time in times]
    runs_df = frame(spark, "service_runs", [{"run_ts": ts} for ts in timestamps])
    flags_df = flag_service_windows(
        runs_df, standard=DEFAULT_SERVICE_HOURS, always=ServiceHours()
    )
    assert collect_tuples(flags_df.drop("run_id")) == [
        (359, False, True),
        (360, True, True),
        (1380, True, True),
        (1381, False, True),
    ]
    assert [DEFAULT_SERVICE_HOURS.holds(ts) for ts in timestamps] == [
        False,
        True,
        True,
        False,
    ]
