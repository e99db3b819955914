"""Tests for cursor-based incremental processing of the change log."""

from datetime import datetime

import pytest

from loanbook.jobs import increments
from loanbook.operators.changelog import find_late_movements
from loanbook.rules import ServiceHours
from loanbook.sources.control import ControlStore
from loanbook.sources.tables import Table
from tests.helpers import collect_by_key, collect_tuples, values, write_tables
from tests.worked_ledger import TODAY, control, make_movement, make_example_tables


@pytest.fixture
def store(spark, output):
    return ControlStore.at(spark, f"{output}/control")


@pytest.fixture
def stored(spark, output):
    return Table(spark, f"{output}/statements")


def read_cursors(control_store):
    return dict(
        collect_tuples(
            control_store.table.read().filter("setting LIKE 'cursor%'"),
            "setting",
            "id_value",
        )
    )


def at(hour, minute, second=0):
    return datetime(2024, 6, 15, hour, minute, second)


def test_increment_reports_changed_loans_once(worked, store, stored):
    assert values(increments.run_increment(worked, store, stored), "loan_id") == [
        101,
        102,
        103,
    ]
    assert read_cursors(store) == {"cursor_1_1": 16, "cursor_2_1": 9}
    assert increments.run_increment(worked, store, stored).collect() == []

    write_tables(
        worked.folder,
        movements=[*make_example_tables()["movements"], make_movement(17, 104)],
    )
    assert values(increments.run_increment(worked, store, stored), "loan_id") == [104]
    assert values(stored.read(), "loan_id") == [101, 102, 103, 104]


def test_increment_is_idempotent_after_lost_cursor_update(
    worked, store, stored, tmp_path
):
    lost_store = ControlStore.at(worked.spark, str(tmp_path / "lost"))
    increments.run_increment(worked, lost_store, stored)
    write_tables(
        worked.folder,
        movements=[*make_example_tables()["movements"], make_movement(17, 104)],
    )

    increments.run_increment(worked, store, stored)
    assert values(stored.read(), "loan_id") == [101, 102, 103]
    assert read_cursors(store)["cursor_1_1"] == 16


def test_cursor_does_not_advance_during_day_close(worked, store, stored):
    write_tables(worked.folder, control_values=control("S"))
    assert increments.run_increment(worked, store, stored).collect() == []
    assert increments.catch_up(worked, store, stored).collect() == []
    assert store.context(worked["control_values"]).cursor == 10


def test_catch_up_includes_other_dates_and_advances_only_its_own_cursor(
    worked, store, stored
):
    backlog_df = increments.catch_up(worked, store, stored, cursor="cursor_2_1")
    assert collect_tuples(
        backlog_df, "loan_id", "backlog_movements", "missed_by_daily_rule"
    ) == [
        (101, 3, False),
        (102, 1, False),
        (103, 1, False),
        (104, 1, True),
    ]
    assert read_cursors(store) == {"cursor_1_1": 10, "cursor_2_1": 16}


@pytest.mark.parametrize(
    ("settings", "position", "advanced"),
    [
        (control(cursor=10), 16, True),
        (control(cursor=None), 16, True),
        (control()[:2], 16, True),
        (control(cursor=99), 99, False),
        (control("S"), 10, False),
    ],
)
def test_cursor_advances_monotonically(worked, store, settings, position, advanced):
    write_tables(worked.folder, control_values=settings)
    first_run_df = increments.skip_to_high_water_mark(worked, store)
    rerun_df = increments.skip_to_high_water_mark(worked, store)
    assert collect_by_key(first_run_df, "setting")["cursor_1_1"][3:] == (
        position,
        advanced,
    )
    assert collect_tuples(rerun_df.drop("advanced")) == collect_tuples(
        first_run_df.drop("advanced")
    )
    assert not any(values(rerun_df, "advanced"))


def test_back_dated_movement_is_reported_as_late(worked):
    late_df = find_late_movements(worked["movements"], TODAY, lo=10)
    assert collect_tuples(late_df, "movement_id", "lateness", "loan_covered") == [
        (11, "back_dated", False)
    ]


def test_polling_misses_movement_posted_after_a_higher_id(worked, output):
    posting_times = [at(1, 0), at(5, 59), at(22, 10), at(22, 3), None]
    movements = [
        make_movement(n, 100 + n, posted_at=ts)
        for n, ts in enumerate(posting_times, start=1)
    ]
    write_tables(worked.folder, movements=movements)
    runs_df = increments.poll_business_day(
        worked, output, ServiceHours.between("22:00", "06:00")
    )

    assert runs_df.count() == 480
    assert collect_tuples(
        runs_df.filter("movements > 0"), "poll_ts", "cursor_before", "cursor_after"
    ) == [
        (at(1, 0), 0, 1),
        (at(22, 0), 1, 2),
        (at(22, 3), 2, 4),
    ]
    changed_df = Table(worked.spark, f"{output}/changed_loans").read()
    assert values(changed_df, "loan_id") == [101, 102, 104]
    assert collect_tuples(Table(worked.spark, f"{output}/cursor").read()) == [
        ("cursor_1_1", 4)
    ]
