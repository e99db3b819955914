"""Run log for the statement service, using the schema that the monitoring operators expect."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from loanbook.functions.dates import Clock, timestamp_ntz_literal
from loanbook.operators.deliveries import STATEMENT_SERVICE_ID
from loanbook.rules import MINUTES_PER_DAY, POLL_INTERVAL_SECONDS
from loanbook.sources.folders import run_scope
from loanbook.sources.schemas import FLAG, LONG, MOMENT, REAL, TEXT, columns
from loanbook.sources.tables import Table, create_single_row_df

RUN_LOG_SCHEMA = columns(
    run_id=LONG,
    service_id=LONG,
    run_ts=MOMENT,
    ok=FLAG,
    job=TEXT,
    note=TEXT,
    processed=LONG,
    succeeded=LONG,
    failed=LONG,
    unrecorded=LONG,
    cursor_after=LONG,
    seconds=REAL,
)


@dataclass
class Run:
    """Status and metrics of a job run. ``ok`` means it completed, even if documents were rejected.

    ``note`` holds the reason new work was skipped, or the error that failed the run. ``unrecorded``
    counts the audit records that the audit service did not accept. ``cursor_after`` is None if the
    run never read the ledger.
    """

    run_id: int
    run_ts: datetime
    job: str
    ok: bool = False
    note: str | None = None
    processed: int = 0
    succeeded: int = 0
    failed: int = 0
    unrecorded: int = 0
    cursor_after: int | None = None
    seconds: float = 0.0

    def __str__(self) -> str:
        totals = (
            f"{self.processed} sent, {self.succeeded} accepted, {self.failed} failed"
        )
        if self.unrecorded:
            totals += f", {self.unrecorded} not recorded by the audit service"
        outcome = (
            "; ".join(filter(None, [self.processed and totals, self.note])) or totals
        )
        return f"{self.job} run {self.run_id} took {self.seconds:.1f} s: {outcome}"

    def count(self, processed: int, succeeded: int, failed: int) -> None:
        """Add a batch's delivery counts to the run totals."""
        self.processed += processed
        self.succeeded += succeeded
        self.failed += failed


def run_log_table(spark: SparkSession, folder: str) -> Table:
    """Return the run log table. Each run adds a small file, so compact after a day's worth of runs."""
    return Table(
        spark,
        folder,
        RUN_LOG_SCHEMA,
        compact_after=MINUTES_PER_DAY * 60 // POLL_INTERVAL_SECONDS,
    )


@contextmanager
def logged_run(runs: Table, job: str, clock: Clock) -> Iterator[Run]:
    """Yield a new run for the caller to update, and log it whether the block succeeds or fails.

    The run's temporary data is cleaned up on exit.
    """
    run = Run(runs.log.next_number(), clock(), job)
    try:
        with run_scope(runs.spark):
            yield run
        run.ok = True
    except Exception as error:
        run.note = f"{type(error).__name__}: {error}"
        raise
    finally:
        run.seconds = (clock() - run.run_ts).total_seconds()
        values = asdict(run) | {
            "service_id": STATEMENT_SERVICE_ID,
            "run_ts": timestamp_ntz_literal(run.run_ts),
        }
        runs.append(create_single_row_df(runs.spark, RUN_LOG_SCHEMA, **values))
