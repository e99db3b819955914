"""Tests for the CLI, run in-process against the shared test Spark session."""

import json

import pytest

from loanbook.cli import main
from loanbook.jobs.service import ServiceState
from loanbook.streaming.per_loan import LastPayments
from tests.helpers import collect_tuples, values, write_table
from tests.worked_ledger import TODAY, make_payment


def run(command):
    main(command.split())


def test_query_accepts_as_of_only_when_supported(worked, output):
    run(
        f"query aging_buckets --data {worked.folder} --as-of 2024-03-17 --result {output}"
    )
    assert collect_tuples(worked.spark.read.parquet(output)) == [(101, 400, 0, 0, 0)]
    with pytest.raises(SystemExit, match="loan_balances does not take as_of"):
        run(f"query loan_balances --data {worked.folder} --as-of 2024-03-17")


@pytest.mark.parametrize(
    "scope", ["--customer 1", "--loan 101", "--loans {}/movements.parquet"]
)
def test_lookup_by_customer_loan_or_id_file(worked, output, scope):
    run(
        f"lookup --data {worked.folder} {scope.format(worked.folder)} --result {output}"
    )
    assert values(worked.spark.read.parquet(output), "loan_id") == [101]


def test_deliver_sends_loaded_ledger_with_options_from_file(worked, tmp_path):
    run(f"load --data {worked.folder} --output {tmp_path}/copy")
    options = f"--loaded {tmp_path}/copy --state {tmp_path}/state --end-point stand-in://partner"
    (tmp_path / "settings").write_text("\n".join(options.split()))
    run(
        f"deliver @{tmp_path}/settings --label first --lender Ejemplo --zone UTC --concurrency 2"
    )

    (record,) = (
        ServiceState.at(worked.spark, f"{tmp_path}/state").audit.read().collect()
    )
    assert json.loads(record.original_request)["CuentaEjemplo"] == "101"


def test_refresh_respects_service_hours(worked, output, capsys):
    service_options = (
        f"--data {worked.folder} --state {output} --end-point stand-in://partner"
    )
    run(f"refresh {service_options} --hours 00:00 00:00")
    assert "outside service hours" in capsys.readouterr().out


def test_stream_processes_pending_inbox_files(spark, tmp_path, output):
    write_table(
        tmp_path / "inbox/payments/1.parquet", "payments", [make_payment(7, TODAY)]
    )
    run(f"stream last-payments --inbox {tmp_path}/inbox --state {output}")
    assert collect_tuples(
        LastPayments(spark, output).result(), "loan_id", "payment_lines"
    ) == [(7, 1)]
