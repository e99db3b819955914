"""The command line: one command per job, and one for the named queries."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from loanbook.delivery.layout import STANDARD_LAYOUT, PartnerLayout
from loanbook.delivery.sender import Sender
from loanbook.delivery.standins import StubAuditService, StandInPartner
from loanbook.delivery.transport import HttpTransport
from loanbook.jobs import increments, statements
from loanbook.jobs.load import extract_ledger, load_ledger
from loanbook.jobs.service import ServiceState, StatementService
from loanbook.operators.deliveries import compute_delivery_totals
from loanbook.plans.catalog import discover_queries
from loanbook.rules import DEFAULT_SERVICE_HOURS, ServiceHours
from loanbook.session import build_session
from loanbook.sources.control import STATEMENT_CURSOR, ControlStore
from loanbook.sources.database import DatabaseLedger
from loanbook.sources.folders import run_scope
from loanbook.sources.ledger import Ledger, LoadedLedger, ParquetLedger
from loanbook.sources.tables import Table
from loanbook.streaming.alerts import FailureAlerts
from loanbook.streaming.per_loan import (
    LastPayments,
    PartnerView,
    with_streaming_payments,
)
from loanbook.streaming.periods import (
    ChangeWindows,
    DeliveryConfirmation,
    EndpointHealth,
)
from loanbook.streaming.polling import start_polling
from loanbook.streaming.routing import MovementRouting
from loanbook.streaming.statements import StatementStream

STREAM_JOBS = {
    "change-windows": ChangeWindows,
    "delivery-confirmation": DeliveryConfirmation,
    "endpoint-health": EndpointHealth,
    "failure-alerts": FailureAlerts,
    "last-payments": LastPayments,
    "movement-routing": MovementRouting,
    "partner-view": PartnerView,
}
STUB_RECEIVERS = {
    receiver.end_point: receiver for receiver in (StandInPartner(), StubAuditService())
}
QUERY_DATE_OPTIONS = ("as_of", "first", "last", "test_from")

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, then save its result under ``--result`` or else show its first rows."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loanbook").setLevel(logging.INFO)
    spark = build_session()
    with run_scope(spark):
        result = options.command(spark, options)
        if result is not None and options.result:
            result.write.parquet(options.result)
        elif result is not None:
            result.show()


def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query on a folder of Parquet tables."""
    function = discover_queries()[options.name]
    given = {
        name: vars(options)[name]
        for name in ("output", *QUERY_DATE_OPTIONS)
        if vars(options)[name]
    }
    if unknown := given.keys() - inspect.signature(function).parameters:
        raise SystemExit(f"{options.name} does not take {', '.join(sorted(unknown))}")
    return function(spark, options.data, **given)


def load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Check the ledger and store a normalised copy of it."""
    ledger = _create_ledger(spark, options)
    if isinstance(ledger, DatabaseLedger):
        return extract_ledger(ledger, options.output, options.past_cursor)
    if options.past_cursor is not None:
        raise SystemExit("--past-cursor needs --database")
    return load_ledger(ledger, options.output)


def snapshot(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store the statements of all open loans as the business date's snapshot."""
    return statements.snapshot_portfolio(_create_ledger(spark, options), options.output)


def lookup(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the statements of a customer, a loan or a table of loans."""
    ledger = _create_ledger(spark, options)
    if options.customer is not None:
        return statements.build_customer_statements(ledger, options.customer)
    loan_ids = spark.read.parquet(options.loans) if options.loans else options.loan
    return statements.lookup_statements(ledger, loan_ids)


def increment(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store the statements of the loans that moved today since the cursor, and advance it."""
    control = ControlStore.at(spark, f"{options.output}/control")
    output = Table(spark, f"{options.output}/statements")
    return increments.run_increment(
        _create_incremental_ledger(spark, options, options.output), control, output
    )


def catch_up(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store the statements of the loans that moved since a cursor on any day, and advance it."""
    control = ControlStore.at(spark, f"{options.output}/control")
    output = Table(spark, f"{options.output}/backlog")
    ledger = _create_incremental_ledger(spark, options, options.output)
    return increments.catch_up(ledger, control, output, options.cursor)


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Deliver the statements of the loans that moved: once, or every so many seconds."""
    service = _create_service(spark, options)
    if options.every:
        start_polling(service, options.every, options.any_day).awaitTermination()
    else:
        print(service.refresh(options.any_day))


def deliver(spark: SparkSession, options: Namespace) -> DataFrame:
    """Deliver the statements of all open loans, or of those in a table."""
    loan_ids = spark.read.parquet(options.loans) if options.loans else None
    return compute_delivery_totals(
        _create_service(spark, options).deliver_portfolio(options.label, loan_ids)
    )


def replay(spark: SparkSession, options: Namespace) -> DataFrame:
    """Deliver a fresh statement for every loan whose last delivery failed."""
    return _create_service(spark, options).replay_failures()


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the files that arrive under INBOX/<table>."""
    job = STREAM_JOBS[options.job](spark, options.state)
    job.follow(options.inbox, options.every).awaitTermination()


def stream_statements(spark: SparkSession, options: Namespace) -> None:
    """Keep a table of statements current from the files that arrive under INBOX/movements."""
    job = StatementStream(
        _create_incremental_ledger(spark, options, options.state), options.state
    )
    job.follow(options.inbox, options.every).awaitTermination()


def _create_ledger(spark: SparkSession, options: Namespace) -> Ledger:
    if options.database:
        return DatabaseLedger(spark, **options.database)
    if options.loaded:
        return LoadedLedger(spark, options.loaded)
    return ParquetLedger(spark, options.data, verify=True)


def _create_incremental_ledger(
    spark: SparkSession, options: Namespace, state: str
) -> Ledger:
    return with_streaming_payments(
        _create_ledger(spark, options), options.payments_inbox, state
    )


def _create_service(spark: SparkSession, options: Namespace) -> StatementService:
    def sender(end_point: str, headers: dict[str, str]) -> Sender:
        transport = STUB_RECEIVERS.get(end_point) or HttpTransport(end_point, headers)
        return Sender(transport, options.concurrency, options.timeout)

    return StatementService(
        _create_incremental_ledger(spark, options, options.state),
        ServiceState.at(spark, options.state),
        sender(options.end_point, options.headers),
        clock=partial(datetime.now, options.zone),
        audit=not options.no_audit,
        audit_sender=options.audit_to
        and sender(options.audit_to, options.audit_headers),
        hours=(
            ServiceHours.between(*options.hours)
            if options.hours
            else DEFAULT_SERVICE_HOURS
        ),
        layout=PartnerLayout(options.lender, options.source_system),
    )


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="loanbook",
        description="Loan statements, their delivery to a partner, and portfolio analytics.",
        epilog="Arguments can also be read from a file, one per line, given as @FILE.",
        fromfile_prefix_chars="@",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        options = commands.add_parser(name, help=summary, description=summary)
        options.set_defaults(command=command)
        for add_group in groups:
            add_group(options)
        return options

    add(query, _query_options, _result_option)
    add(load, _ledger_options, _output_option, _result_option).add_argument(
        "--past-cursor",
        type=int,
        metavar="ID",
        help="add only what moved after this id",
    )
    add(snapshot, _ledger_options, _output_option, _result_option)
    add(lookup, _ledger_options, _lookup_options, _result_option)
    add(increment, _ledger_options, _payments_option, _output_option, _result_option)
    add(
        catch_up, _ledger_options, _payments_option, _output_option, _result_option
    ).add_argument(
        "--cursor", default=STATEMENT_CURSOR, help="the setting that holds the cursor"
    )
    add(refresh, _service_options, _every_option).add_argument(
        "--any-day",
        action="store_true",
        help="also take movements of other business days",
    )
    add(deliver, _service_options, _loans_option, _result_option).add_argument(
        "--label", required=True, help="names the delivery; repeat it to resume"
    )
    add(replay, _service_options, _result_option)
    add(stream, _stream_options).add_argument("job", choices=STREAM_JOBS)
    add(stream_statements, _ledger_options, _payments_option, _stream_options)
    return parser


def _result_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--result", metavar="FOLDER", help="a new folder for the result as Parquet"
    )


def _output_option(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, metavar="FOLDER")


def _add_state_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--state", required=True, metavar="FOLDER", help="kept from run to run"
    )


def _every_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep running at this pace"
    )


def _loans_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--loans", metavar="PARQUET", help="a table with a loan_id column"
    )


def _payments_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--payments-inbox",
        metavar="INBOX",
        help="follow the files under INBOX/payments instead of reading all payments every time",
    )


def _query_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    parser.add_argument("--data", required=True, metavar="FOLDER")
    parser.add_argument(
        "--output", metavar="FOLDER", help="where the query stores its tables"
    )
    for name in QUERY_DATE_OPTIONS:
        parser.add_argument(
            f"--{name.replace('_', '-')}", type=date.fromisoformat, metavar="DATE"
        )


def _ledger_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", metavar="FOLDER", help="a folder of Parquet tables")
    source.add_argument(
        "--loaded", metavar="FOLDER", help="the output of the load command"
    )
    source.add_argument(
        "--database",
        type=_json_file,
        metavar="FILE",
        help="JSON with url, options and relations",
    )


def _lookup_options(parser: ArgumentParser) -> None:
    scope = parser.add_mutually_exclusive_group(required=True)
    scope.add_argument("--customer", type=int, metavar="ID")
    scope.add_argument("--loan", type=int, metavar="ID")
    _loans_option(scope)


def _stream_options(parser: ArgumentParser) -> None:
    parser.add_argument("--inbox", required=True)
    _add_state_option(parser)
    _every_option(parser)


def _service_options(parser: ArgumentParser) -> None:
    _ledger_options(parser)
    _payments_option(parser)
    _add_state_option(parser)
    parser.add_argument(
        "--end-point",
        required=True,
        metavar="URL",
        help=f"or {StandInPartner.end_point}",
    )
    parser.add_argument(
        "--headers", type=_json_file, default={}, metavar="FILE", help="as JSON"
    )
    parser.add_argument("--concurrency", type=int, default=Sender.concurrency)
    parser.add_argument(
        "--timeout", type=float, default=Sender.timeout, metavar="SECONDS"
    )
    parser.add_argument("--no-audit", action="store_true", help="keep no audit records")
    parser.add_argument(
        "--audit-to", metavar="URL", help="forward audit records to this service"
    )
    parser.add_argument("--audit-headers", type=_json_file, default={}, metavar="FILE")
    parser.add_argument("--hours", nargs=2, metavar=("WAKE", "SLEEP"), help="as HH:MM")
    parser.add_argument("--zone", type=ZoneInfo, help="the lender's time zone")
    parser.add_argument("--lender", default=STANDARD_LAYOUT.lender)
    parser.add_argument("--source-system", default=STANDARD_LAYOUT.source_system)
