"""Streaming aggregations with one state row per loan, so state size scales with the portfolio."""

from dataclasses import dataclass, replace
from datetime import date
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators.partner import partner_view
from loanbook.operators.payments import payment_activity
from loanbook.scaling.joins import IdSet
from loanbook.sources.ledger import Ledger
from loanbook.sources.tables import KeyedTable
from loanbook.streaming.job import StreamJob


class PerLoanJob(StreamJob):
    """Idempotently upserts the updated aggregates of the loans in each micro-batch."""

    key: ClassVar[str]
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = self.empty_batch().schema
        self.loans = KeyedTable(spark, f"{folder}/loans", schema, key=(self.key,))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.loans.upsert(batch_df.sortWithinPartitions(self.key))

    def result(self) -> DataFrame:
        return self.loans.read()


class LastPayments(PerLoanJob):
    """Tracks each loan's latest payment dates, in the schema used to build statements."""

    inputs = ("payments",)
    key = "loan_id"

    def transform(self, payments: DataFrame) -> DataFrame:
        return payment_activity(payments)


@dataclass(frozen=True)
class StreamingPaymentsLedger(Ledger):
    """A ledger that computes payment activity incrementally, so statements avoid a full scan.

    Every payment line must arrive as a file under ``<inbox>/payments``, no later than its movement.
    Before each use, the ``LastPayments`` job in ``folder`` processes any new files in that inbox.
    """

    source: Ledger
    inbox: str
    folder: str

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    def __getitem__(self, table: str) -> DataFrame:
        return self.source[table]

    def for_movements(
        self, after: int, up_to: int | None, business_date: date | None
    ) -> Self:
        return replace(
            self, source=self.source.for_movements(after, up_to, business_date)
        )

    def for_loans(self, loan_ids: IdSet) -> Self:
        return replace(self, source=self.source.for_loans(loan_ids))

    def payment_activity(self) -> DataFrame:
        job = LastPayments(self.spark, self.folder)
        job.follow(self.inbox).awaitTermination()
        return job.result()


def with_streaming_payments(
    ledger: Ledger, inbox: str | None, state_dir: str
) -> Ledger:
    """Wrap the ledger in a ``StreamingPaymentsLedger`` under ``state_dir`` if ``inbox`` is set."""
    return (
        StreamingPaymentsLedger(ledger, inbox, f"{state_dir}/last_payments")
        if inbox
        else ledger
    )


class PartnerView(PerLoanJob):
    """Tracks the latest document that the partner accepted for each loan."""

    inputs = ("deliveries",)
    key = "object_key"

    def transform(self, deliveries: DataFrame) -> DataFrame:
        return partner_view(deliveries)
