"""Read access to ledger tables by name, each with its declared schema."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanbook.scaling.joins import IdSet
from loanbook.sources.commits import CommitLog
from loanbook.sources.schemas import SCHEMAS, conform_to_schema

# Tables loaded along with a set of movements, as table -> (join key, table supplying the keys).
INCREMENTAL_LOAD_DEPENDENCIES = {
    "loans": ("loan_id", "movements"),
    "installments": ("loan_id", "movements"),
    "payments": ("loan_id", "movements"),
    "customers": ("customer_id", "loans"),
    "credit_lines": ("credit_line_id", "loans"),
}


class Ledger(ABC):
    """Base class for ledger sources. Each lookup reflects the source's current state."""

    spark: SparkSession

    @abstractmethod
    def __getitem__(self, table_name: str) -> DataFrame:
        """Return a table with its declared schema."""

    def for_movements(
        self, after_id: int, up_to_id: int | None, business_date: date | None
    ) -> "Ledger":
        """Return a ledger with at least the statement inputs for loans with matching movements.

        Sources that would otherwise transfer whole tables filter out the other rows. File sources
        do not need to, since Spark skips data using file statistics.
        """
        return self

    def for_loans(self, loan_ids: IdSet) -> "Ledger":
        """Like ``for_movements``, but for an explicit set of loans."""
        return self

    def payment_activity(self) -> DataFrame | None:
        """Return each loan's current payment dates, if available without scanning payments."""
        return None


@dataclass(frozen=True)
class ParquetLedger(Ledger):
    """A ledger backed by a folder that stores each table as ``<table>.parquet``.

    With ``verify``, the file schema is validated against the declared schema on every lookup.
    This triggers a small Spark job and can be skipped if the ledger was validated at load time.
    """

    spark: SparkSession
    folder: str
    verify: bool = False

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def __getitem__(self, table_name: str) -> DataFrame:
        if self.verify:
            return conform_to_schema(
                self.spark.read.parquet(self.path(table_name)), table_name
            )
        df = self.spark.read.schema(SCHEMAS[table_name]).parquet(self.path(table_name))
        # Spark puts partition columns last, so restore the declared column order.
        column_names = SCHEMAS[table_name].names
        return df if df.columns == column_names else df.select(*column_names)


@dataclass(frozen=True)
class LoadedLedger(Ledger):
    """The complete ledger as written to a folder by the load job.

    Reads merge the latest full snapshot with subsequent incremental loads. Each incremental load is
    named after its cursor, and replaces the movements after that cursor and all their related rows.
    """

    spark: SparkSession
    folder: str

    def __getitem__(self, table_name: str) -> DataFrame:
        commit_log = CommitLog(self.spark, self.folder)
        commits = commit_log.live()
        if not commits:
            raise FileNotFoundError(
                f"no full copy of the ledger has been stored in {self.folder}"
            )
        df = ParquetLedger(self.spark, commit_log.path(commits[0]))[table_name]
        for commit in commits[1:]:
            changes = ParquetLedger(self.spark, commit_log.path(commit))
            if table_name == "movements":
                df = df.filter(col("movement_id") <= int(commit.name))
            elif table_name in INCREMENTAL_LOAD_DEPENDENCIES:
                join_key, driving_table = INCREMENTAL_LOAD_DEPENDENCIES[table_name]
                df = df.join(
                    changes[driving_table].select(join_key).distinct(), join_key, "anti"
                )
            else:
                df = df.limit(0)
            df = changes[table_name].unionByName(df)
        return df
