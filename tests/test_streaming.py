"""Tests for streaming jobs: day close, late data, retried micro-batches and idle sources."""

import time
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from loanbook.delivery.sender import Sender
from loanbook.delivery.standins import StandInPartner
from loanbook.jobs.service import ServiceState, StatementService
from loanbook.operators.runs import compute_failure_streaks
from loanbook.operators.scope import LoanTables, scope_by_loan
from loanbook.operators.statement import build_loan_statements
from loanbook.plans.catalog import load_query_sql
from loanbook.plans.deliveries.queries import refresh_cycle
from loanbook.plans.statements.queries import incremental_statements
from loanbook.plans.streams.queries import statement_stream, stream_failure_alerts
from loanbook.streaming.alerts import FailureAlerts
from loanbook.streaming.per_loan import (
    StreamingPaymentsLedger,
    LastPayments,
    PartnerView,
)
from loanbook.streaming.periods import (
    ChangeWindows,
    DeliveryConfirmation,
    EndpointHealth,
)
from loanbook.streaming.polling import Poller, start_polling
from loanbook.streaming.replay import replay
from loanbook.streaming.routing import MovementRouting
from loanbook.streaming.statements import StatementStream
from tests.helpers import (
    assert_matches_sql,
    read_table,
    settings,
    collect_tuples,
    values,
    write_table,
    write_tables,
)
from tests.worked_ledger import (
    EVENING,
    TOMORROW,
    YESTERDAY,
    control,
    loan,
    make_movement,
    make_example_tables,
)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


def write_to_inbox(inbox, table, rows):
    write_table(inbox / table / f"{time.monotonic_ns()}.parquet", table, rows)


def process_inbox(job, inbox):
    job.follow(str(inbox)).awaitTermination()


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "the condition never came true"
        time.sleep(0.2)


@pytest.mark.parametrize(
    ("job_type", "result"),
    [
        (ChangeWindows, "stream_change_windows"),
        (DeliveryConfirmation, "stream_delivery_confirmation"),
        (EndpointHealth, "stream_endpoint_health"),
        (FailureAlerts, "stream_failure_alerts"),
        (LastPayments, "stream_last_payments"),
        (MovementRouting, "stream_movement_routing"),
        (PartnerView, "stream_partner_view"),
    ],
)
def test_batch_retry_after_crash_is_idempotent(
    spark, awkward_data, inbox, output, job_type, result
):
    class CrashingJob(job_type):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            raise OSError("lost before the checkpoint")

    def write_input_slice(start, end):
        for table in job_type.inputs:
            rows = sorted(
                read_table(awkward_data, table), key=lambda row: row.get("run_id", 0)
            )
            write_to_inbox(inbox, table, rows[start:end])

    write_input_slice(0, 130)
    process_inbox(job_type(spark, output), inbox)
    write_input_slice(130, 190)
    with pytest.raises(StreamingQueryException, match="lost before the checkpoint"):
        process_inbox(CrashingJob(spark, output), inbox)
    write_input_slice(190, None)
    process_inbox(job_type(spark, output), inbox)
    assert_matches_sql(
        job_type(spark, output).result(), awkward_data, load_query_sql(result)
    )


def test_late_row_rewrites_only_its_window(spark, inbox, output):
    old_ts = datetime(2022, 1, 3, 9)
    new_ts = datetime(2024, 6, 15, 9)
    job = ChangeWindows(spark, output)
    for movement_id, posted_at in enumerate([old_ts, new_ts, old_ts], start=1):
        write_to_inbox(
            inbox, "movements", [make_movement(movement_id, 101, posted_at=posted_at)]
        )
        process_inbox(job, inbox)
    assert collect_tuples(job.result()) == [(old_ts, 2, 1, 3), (new_ts, 1, 1, 2)]
    assert collect_tuples(
        job.summaries.read_batches(job.summaries.batch_names()[-1:])
    ) == [(old_ts, 2, 1, 3)]


@pytest.mark.parametrize(
    "job_type", [ChangeWindows, DeliveryConfirmation, EndpointHealth]
)
def test_late_row_reads_only_its_date_partition(spark, inbox, output, job_type):
    def ingest_days(*days):
        events = list(
            enumerate((datetime(2024, 6, day, 9) for day in days), start=10 * len(days))
        )
        deliveries = [
            {"delivery_id": n, "status_code": 200, "finished_at": ts}
            for n, ts in events
        ]
        write_to_inbox(
            inbox,
            "movements",
            [make_movement(n, 101, posted_at=ts) for n, ts in events],
        )
        write_to_inbox(
            inbox, "deliveries", [row | {"object_key": 101} for row in deliveries]
        )
        process_inbox(job_type(spark, output), inbox)

    ingest_days(1, 2)
    other_partition_file = next(
        Path(output, "facts", "period_date=2024-06-02").rglob("*.parquet")
    )
    # Corrupt the file so that any attempt to read it fails.
    other_partition_file.write_bytes(b"not Parquet")
    ingest_days(1)
    result_df = job_type(spark, output).result()
    (count_column,) = {"movements", "confirmed", "processed"}.intersection(
        result_df.columns
    )
    assert values(result_df, count_column) == [1, 2]


def test_alerts_are_independent_of_batch_size(spark, awkward_data, tmp_path):
    runs_df = spark.read.parquet(f"{awkward_data}/service_runs.parquet")
    runs_df.repartition(5).write.parquet(f"{tmp_path}/service_runs.parquet")
    with settings(spark, {"spark.loanbook.maxBytesPerBatch": "1"}):
        alerts_df = stream_failure_alerts(spark, str(tmp_path))
    expected_df = compute_failure_streaks(runs_df).filter("alert")
    assert (
        collect_tuples(alerts_df, "run_id", "fail_count")
        == collect_tuples(expected_df, "run_id", "fail_count")
        != []
    )


def test_out_of_order_run_fails_alert_stream(spark, inbox, output):
    write_to_inbox(inbox, "service_runs", [{"run_id": 5, "service_id": 1, "ok": False}])
    process_inbox(FailureAlerts(spark, output), inbox)
    write_to_inbox(inbox, "service_runs", [{"run_id": 4, "service_id": 1, "ok": False}])
    with pytest.raises(
        StreamingQueryException, match="run 4 of service 1 arrived after run 5"
    ):
        process_inbox(FailureAlerts(spark, output), inbox)
    assert values(FailureAlerts(spark, output).result(), "run_id") == [5]


def test_replay_rejects_reused_output_folder(worked, output):
    replay(MovementRouting(worked.spark, output), worked, batches=1)
    with pytest.raises(FileExistsError, match="new folder"):
        replay(MovementRouting(worked.spark, output), worked)


@pytest.mark.parametrize(
    "query", [incremental_statements, refresh_cycle, statement_stream]
)
def test_payments_table_is_not_read_when_inbox_is_set(worked, inbox, query):
    expected = collect_tuples(query(worked.spark, worked.folder))
    write_to_inbox(inbox, "payments", make_example_tables()["payments"])
    # Corrupt the file so that any attempt to read it fails.
    Path(worked.path("payments")).write_bytes(b"not Parquet")
    assert (
        collect_tuples(query(worked.spark, worked.folder, payments_inbox=str(inbox)))
        == expected
        != []
    )


def test_streaming_ledger_ingests_new_payments_before_each_read(worked, inbox, output):
    ledger = StreamingPaymentsLedger(worked, str(inbox), output)
    for expected_count, payment in enumerate(
        make_example_tables()["payments"][:2], start=1
    ):
        write_to_inbox(inbox, "payments", [payment])
        assert values(LoanTables.of(ledger).payment_activity, "payment_lines") == [
            expected_count
        ]


def test_statements_from_streamed_payment_dates_match_batch(worked, inbox, output):
    job = LastPayments(worked.spark, output)
    tables = LoanTables.of(worked)
    write_to_inbox(inbox, "payments", make_example_tables()["payments"])
    process_inbox(job, inbox)
    streamed_tables = replace(
        tables, payments=tables.payments.limit(0), payment_activity=job.result()
    )
    results = [
        collect_tuples(build_loan_statements(scope_by_loan(t, 101), TOMORROW))
        for t in (tables, streamed_tables)
    ]
    assert results[0] == results[1] != []


def test_statement_stream_reloads_ledger_for_each_batch(worked, inbox, output):
    job = StatementStream(worked, output)
    write_to_inbox(
        inbox,
        "movements",
        [
            make_movement(1, 101),
            make_movement(2, 102),
            make_movement(3, 104, YESTERDAY),
        ],
    )
    process_inbox(job, inbox)
    write_tables(worked.folder, loans=[loan(101, status="C"), loan(102, status="C")])
    write_to_inbox(inbox, "movements", [make_movement(4, 101)])
    process_inbox(job, inbox)
    assert collect_tuples(job.result(), "loan_id", "account_status") == [
        (101, "0008"),
        (102, "0002"),
    ]


def test_loans_deferred_during_day_close_are_processed_after_restart(
    worked, inbox, output
):
    write_tables(worked.folder, control_values=control("S"))
    movements = [
        make_movement(1, 101),
        make_movement(2, 102, TOMORROW),
        make_movement(3, 104, YESTERDAY),
    ]
    write_to_inbox(inbox, "movements", movements)
    process_inbox(StatementStream(worked, output), inbox)
    assert StatementStream(worked, output).result().isEmpty()

    write_tables(worked.folder, control_values=control(business_date=TOMORROW))
    job = StatementStream(worked, output)
    process_inbox(job, inbox)
    assert collect_tuples(job.result(), "loan_id", "days_past_due") == [
        (101, 92),
        (102, 0),
    ]
    assert job.waiting.read().isEmpty()


def test_running_stream_processes_deferred_loans_without_new_movements(
    worked, inbox, tmp_path
):
    closed_ledger_dir = write_tables(
        tmp_path / "closed", **make_example_tables() | {"control_values": control("S")}
    )
    job = StatementStream(
        replace(worked, folder=closed_ledger_dir), str(tmp_path / "job")
    )
    write_to_inbox(inbox, "movements", [make_movement(1, 101)])
    query = job.follow(str(inbox), every=1)
    try:
        wait_until(lambda: not job.waiting.read().isEmpty())
        job.ledger = worked
        wait_until(lambda: job.waiting.read().isEmpty())
    finally:
        query.stop()
    assert values(job.result(), "loan_id") == [101]

    write_to_inbox(inbox, "movements", [make_movement(2, 102)])
    process_inbox(job, inbox)
    assert values(job.result(), "loan_id") == [101, 102]


def test_statement_stream_recovers_after_failed_batch(worked, inbox, output, tmp_path):
    missing_ledger = replace(worked, folder=str(tmp_path / "missing"))
    write_to_inbox(inbox, "movements", [make_movement(1, 101)])
    with pytest.raises(StreamingQueryException, match="PATH_NOT_FOUND"):
        process_inbox(StatementStream(missing_ledger, output), inbox)
    write_to_inbox(inbox, "movements", [make_movement(2, 102)])
    process_inbox(StatementStream(worked, output), inbox)
    assert values(StatementStream(worked, output).result(), "loan_id") == [101, 102]


def test_polling_continues_after_failed_cycle(worked, output, tmp_path):
    ledger = replace(worked, folder=str(tmp_path / "appears later"))
    state = ServiceState.at(worked.spark, output)
    service = StatementService(
        ledger, state, Sender(StandInPartner(), 2), lambda: EVENING
    )
    query = start_polling(service, every=1)
    try:
        wait_until(state.runs.batch_names)
        (tmp_path / "appears later").symlink_to(worked.folder)
        wait_until(lambda: not state.runs.read().filter("ok").isEmpty())
    finally:
        query.stop()
    runs = collect_tuples(state.runs.read(), "run_id", "ok", "processed")
    assert runs[0] == (1, False, 0)
    assert sum(processed for _, _, processed in runs) == 3


def test_reminder_alert_reports_failure_streak_duration(worked, output, caplog):
    ledger = replace(worked, folder=f"{output}/absent")
    state = ServiceState.at(worked.spark, output)
    poller = Poller(
        StatementService(ledger, state, Sender(StandInPartner()), lambda: now)
    )
    for poll_index in range(21):
        now = datetime(2024, 6, 15, 9) + poll_index * timedelta(minutes=3)
        poller.poll()
    alerts = [
        record.getMessage() for record in caplog.records if "polling" in record.name
    ]
    assert len(alerts) == 10
    assert alerts[-1] == "refresh cycles failed in a row: 20, the first 0:57:00 ago"
