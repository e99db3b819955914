"""Tests for request delivery, the HTTP transport and the audit trail. No test opens a real connection."""

import json
from dataclasses import replace
from datetime import datetime
from http import client
from unittest.mock import MagicMock

import pytest

from loanbook.delivery.outbox import Outbox
from loanbook.delivery.sender import Sender
from loanbook.delivery.transport import Response, HttpTransport, Request
from loanbook.jobs.audit import (
    append_audit,
    audit_table,
    forward_audit,
    forward_new_audit,
)
from loanbook.operators.deliveries import build_audit_records, classify_outcomes
from loanbook.plans.deliveries.queries import audit_forwarding
from loanbook.sources.ledger import ParquetLedger
from loanbook.sources.tables import Table
from tests.helpers import collect_by_key, collect_tuples, values
from tests.receivers import CrashOnceReceiver, RecordingReceiver

# The URL and token are dummy test values.
TRANSPORT = HttpTransport(
    "https://partner.invalid:8443/v1/in?x=1", {"Authorization": "made-up"}
)
REQUEST = Request(7, "7:16", '{"Rfc": "Ñ"}')


class FailsAfterOneBatch(Table):
    def _save(self, df, commit):
        if self.batch_names():
            raise OSError("the storage is full")
        super()._save(df, commit)


def requests(spark, count):
    return spark.range(count).selectExpr(
        "id AS delivery_id",
        "1L AS run_id",
        "id AS object_key",
        "string(id) AS idempotency_key",
        "'{}' AS original_request",
    )


@pytest.fixture
def connect(monkeypatch):
    connect = MagicMock()
    monkeypatch.setattr(client, "HTTPSConnection", connect)
    return connect


def test_requests_are_attempted_once_and_failures_are_isolated(spark, tmp_path):
    receiver = RecordingReceiver(tmp_path)
    attempts_df = Sender(receiver, concurrency=1).deliver(
        requests(spark, 7), datetime.now
    )
    assert collect_tuples(
        classify_outcomes(attempts_df), "object_key", "status_code", "reason"
    ) == [
        (0, 504, "Timeout Error"),
        (1, 500, "Task Exception"),
        (2, 400, "Bad Request"),
        (3, 503, "Service Unavailable"),
        (4, 201, "Created"),
        (5, 200, "OK"),
        (6, 200, "OK"),
    ]
    assert [request["timeout"] for request in receiver.received()] == [30] * 7


def test_in_flight_requests_do_not_exceed_concurrency_limit(spark, tmp_path):
    receiver = RecordingReceiver(tmp_path, delay=0.02)
    Sender(receiver, concurrency=3).deliver(requests(spark, 90), datetime.now).collect()
    intervals = [
        (request["began"], request["ended"]) for request in receiver.received()
    ]
    assert (
        max(sum(start <= ts < end for start, end in intervals) for ts, _ in intervals)
        <= 3
    )


def test_large_batch_resumes_after_last_committed_chunk(spark, tmp_path):
    receiver = RecordingReceiver(tmp_path / "partner")
    outbox = Outbox.at(spark, str(tmp_path / "out box"), per_file=5)
    outbox.put("all", requests(spark, 32))

    failing_outbox = replace(
        outbox, attempts=FailsAfterOneBatch(**vars(outbox.attempts))
    )
    with pytest.raises(OSError, match="full"):
        failing_outbox.send("all", Sender(receiver, concurrency=2), datetime.now)
    assert len(receiver.received()) == 10

    attempts_df = outbox.send("all", Sender(receiver, concurrency=3), datetime.now)
    assert values(attempts_df, "object_key") == list(range(32))
    assert receiver.keys() == sorted(map(str, range(32)))


def test_retried_task_reuses_idempotency_keys_and_is_recorded_once(
    spark, tmp_path, output
):
    receiver = CrashOnceReceiver(tmp_path / "partner")
    outbox = Outbox.at(spark, output)
    outbox.put("all", requests(spark, 8))
    attempts_df = outbox.send("all", Sender(receiver, concurrency=1), datetime.now)
    assert values(attempts_df, "object_key") == list(range(8))
    assert (len(receiver.keys()), len(set(receiver.keys()))) == (13, 8)


@pytest.mark.parametrize(
    "limits", [{"concurrency": 0}, {"concurrency": -1}, {"timeout": 0}]
)
def test_sender_rejects_non_positive_limits(limits):
    with pytest.raises(ValueError, match="above 0"):
        Sender(TRANSPORT, **limits)


def test_http_posts_utf8_json_and_returns_error_status_as_response(connect):
    connection = connect.return_value
    connection.getresponse.return_value = MagicMock(
        status=409, reason="Conflict", read="sí".encode
    )

    assert TRANSPORT.send(REQUEST, timeout=12) == Response(409, "Conflict", "sí")
    connect.assert_called_once_with("partner.invalid:8443", timeout=12)
    method, target, body, headers = connection.request.call_args.args
    assert (method, target, body) == ("POST", "/v1/in?x=1", REQUEST.document.encode())
    assert (
        headers.items()
        >= {"Idempotency-Key": "7:16", "Authorization": "made-up"}.items()
    )
    connection.close.assert_called_once()
    assert "made-up" not in repr(TRANSPORT)


@pytest.mark.parametrize(
    ("step", "raised"), [("connect", ConnectionError), ("getresponse", TimeoutError)]
)
def test_http_distinguishes_connect_timeout_from_read_timeout(connect, step, raised):
    getattr(connect.return_value, step).side_effect = TimeoutError
    with pytest.raises(raised):
        TRANSPORT.send(REQUEST, timeout=1)


def test_http_reuses_connection_until_failure(connect):
    response = MagicMock(status=200, reason="OK", read=bytes, will_close=False)
    connect.return_value.getresponse.side_effect = [
        response,
        response,
        TimeoutError,
        response,
    ]
    transport = replace(TRANSPORT)
    assert [transport.send(REQUEST, timeout=1) for _ in range(2)] == [
        Response(200, "OK")
    ] * 2
    with pytest.raises(TimeoutError):
        transport.send(REQUEST, timeout=1)
    assert (connect.call_count, connect.return_value.close.call_count) == (1, 1)
    transport.send(REQUEST, timeout=1)
    assert connect.call_count == 2


def test_http_rejects_non_http_urls():
    with pytest.raises(ValueError, match="not an HTTP address"):
        HttpTransport("partner.invalid/v1")


def test_append_audit_skips_existing_records(spark, awkward_data, output):
    deliveries_df = ParquetLedger(spark, awkward_data)["deliveries"]
    audit = audit_table(spark, output)
    append_audit(deliveries_df.filter("delivery_id < 300"), audit)
    stored_df = append_audit(deliveries_df.filter("delivery_id >= 200"), audit)
    assert collect_tuples(stored_df) == collect_tuples(
        build_audit_records(deliveries_df)
    )
    assert all("/audit_date=" in path for path in stored_df.inputFiles())


def test_forwarded_audit_records_round_trip_through_json(spark, awkward_data):
    records = collect_by_key(
        build_audit_records(ParquetLedger(spark, awkward_data)["deliveries"]),
        "delivery_id",
    )
    acknowledgements = collect_by_key(
        audit_forwarding(spark, awkward_data), "delivery_id"
    )
    assert acknowledgements.keys() == records.keys()
    for delivery_id, record in records.items():
        acknowledgement = acknowledgements[delivery_id]
        iso_fields = {
            "accepted_at": record.accepted_at
            and record.accepted_at.isoformat("T", "microseconds"),
            "audit_date": record.audit_date and record.audit_date.isoformat(),
        }
        assert (
            json.loads(acknowledgement.audit_document) == record.asDict() | iso_fields
        )
        assert acknowledgement[1:3] == (record.run_id, record.object_key)
        assert acknowledgement.recorded == (record.object_key % 9 != 0)


def test_incremental_audit_forwarding_sends_only_new_records(
    spark, awkward_data, tmp_path, output
):
    records_df = build_audit_records(ParquetLedger(spark, awkward_data)["deliveries"])
    receiver = RecordingReceiver(tmp_path / "auditor")
    for size in (20, 20, 50):
        log_df = records_df.filter(f"delivery_id < {size}")
        outbox = Outbox.at(spark, output, per_file=4)
        acknowledgements_df = forward_new_audit(
            log_df, outbox, Sender(receiver, 3), datetime.now
        )
        assert values(acknowledgements_df, "delivery_id") == list(range(size))
        assert sorted(map(int, receiver.keys())) == list(range(size))


def test_forward_audit_is_noop_without_audit_service(spark, awkward_data, output):
    records_df = build_audit_records(ParquetLedger(spark, awkward_data)["deliveries"])
    outbox = Outbox.at(spark, output)
    assert forward_audit(records_df, "all", outbox, None, datetime.now).collect() == []
    assert outbox.requests.batch_names() == []
