"""File-backed tables with overwrite, append and upsert operations that can be safely retried."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from loanbook.sources.commits import COMMIT_COLUMN, FULL, PART, Commit, CommitLog
from loanbook.sources.folders import list_folder

# Commit kind that overwrites the date range encoded in the commit's name.
_SPAN = "span"


@dataclass(frozen=True)
class Table:
    """A table stored in a folder and written in atomic batches.

    Attributes:
        schema: if set, a table that was never written reads as empty. Otherwise the schema is
            inferred from the files, so the table must be written before it is read.
        compact_after: compact the table into one batch once it has more than this many.
        partition_by: the column used to partition each batch's files.
    """

    spark: SparkSession
    folder: str
    schema: StructType | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    compact_after: int | None = None
    partition_by: str | None = None

    @property
    def log(self) -> CommitLog:
        return CommitLog(self.spark, self.folder)

    def batch_names(self) -> list[str]:
        """Return the names of all committed batches, oldest first."""
        return [commit.name for commit in self.log.history()]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        return self._scan(self.log.live(), self.schema).drop(COMMIT_COLUMN)

    def read_batches(self, batch_names: Collection[str]) -> DataFrame:
        """Read the named batches without opening any other data files."""
        requested_names = set(batch_names)
        commits = [
            commit for commit in self.log.history() if commit.name in requested_names
        ]
        return self._scan(commits, self.schema).drop(COMMIT_COLUMN)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        return self._read_back(self._write(df, FULL, uuid4().hex), df)

    def append(self, df: DataFrame, batch_name: str | None = None) -> DataFrame:
        """Append a batch and return its rows read back from storage.

        If ``batch_name`` is already committed, that batch is returned and ``df`` is never
        evaluated. This makes retries idempotent, even when evaluating ``df`` has side effects.
        """
        existing_commit = next(
            (commit for commit in self.log.history() if commit.name == batch_name), None
        )
        commit = existing_commit or self._write(df, PART, batch_name or uuid4().hex)
        if self.compact_after and len(self.log.live()) > self.compact_after:
            self.replace(self.read())
        return self._read_back(commit, df)

    def append_each(self, batches: Iterable[tuple[str, DataFrame]]) -> None:
        """Append batches under unused names, committing each before the next is computed."""
        self.log.write_series(
            (batch_name, partial(self._save, df)) for batch_name, df in batches
        )

    def _write(self, df: DataFrame, kind: str, batch_name: str) -> Commit:
        with self.log.writing(kind, batch_name) as commit:
            self._save(df, commit)
        return commit

    def _save(self, df: DataFrame, commit: Commit) -> None:
        path = self.log.path(commit)
        df.write.save(
            path, self.file_format, partitionBy=self.partition_by, **self.options
        )

    def _read_back(self, commit: Commit, written_df: DataFrame) -> DataFrame:
        return self._scan([commit], self.schema or written_df.schema).drop(
            COMMIT_COLUMN
        )

    def _scan(self, commits: list[Commit], schema: StructType | None) -> DataFrame:
        """Read the given commits, adding a column that identifies each row's commit."""
        paths = [self.log.path(commit) for commit in commits]
        if schema is not None:
            schema = StructType([*schema, StructField(COMMIT_COLUMN, StringType())])
        if paths:
            reader = self.spark.read.options(basePath=self.folder, **self.options)
            df = reader.load(paths, self.file_format, schema)
            return df.select(*schema.names) if self.partition_by and schema else df
        if schema is None:
            raise FileNotFoundError(f"no table has been written to {self.folder}")
        return create_empty_df(self.spark, schema)


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A merge-on-read table in which each batch replaces earlier rows with the same ``key``.

    An upsert writes only its own rows, so its cost scales with the batch rather than the table.
    Readers filter out superseded rows until compaction removes them.
    """

    key: tuple[str, ...]
    compact_after: int | None = 64

    def read(self) -> DataFrame:
        commits = self.log.live()
        df = self._scan(commits, self.schema)
        if len(commits) > 1:
            changes_df = self._scan(commits[1:], self.schema)
            latest_df = changes_df.groupBy(*self.key).agg(
                F.max(COMMIT_COLUMN).alias("newest")
            )
            key_conditions = [df[name].eqNullSafe(latest_df[name]) for name in self.key]
            df = df.join(
                latest_df,
                [*key_conditions, df[COMMIT_COLUMN] < latest_df["newest"]],
                "anti",
            )
        return df.drop(COMMIT_COLUMN)

    def upsert(self, df: DataFrame, batch_name: str | None = None) -> DataFrame:
        """Upsert ``df`` by key and return its rows read back from storage."""
        return self.append(df, batch_name)


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by a date ``column``, which must not be null.

    Reading or overwriting specific dates never opens or lists files in other partitions.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    column: str

    @property
    def log(self) -> CommitLog:
        return CommitLog(self.spark, self.folder)

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the current rows for the given dates, or for all dates by default."""
        prefix = f"{self.column}="
        partitions = {
            name
            for name in list_folder(self.spark, self.folder)
            if name.startswith(prefix)
        }
        if dates is not None:
            partitions &= {f"{prefix}{day}" for day in dates}
        history = self.log.history()
        if not partitions or not history:
            return create_empty_df(self.spark, self.schema)

        schema = StructType([*self.schema, StructField(COMMIT_COLUMN, StringType())])
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        df = reader.parquet(*(f"{self.folder}/{name}" for name in sorted(partitions)))
        committed_versions = ", ".join(
            f"'{_format_version(commit)}'" for commit in history
        )
        overwrites = {
            commit.name: _format_version(commit)
            for commit in history
            if commit.kind == _SPAN
        }
        for date_range, version in overwrites.items():
            in_range = col(self.column).between(
                *map(date.fromisoformat, date_range.split("_"))
            )
            df = df.filter(~in_range | (col(COMMIT_COLUMN) >= version))
        return df.filter(f"`{COMMIT_COLUMN}` IN ({committed_versions})").select(
            *self.schema.names
        )

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Append a batch, unless one with the same name is already committed."""
        if all(commit.name != batch_name for commit in self.log.history()):
            self._write(df, PART, batch_name)

    def replace_between(self, df: DataFrame, start_date: date, end_date: date) -> None:
        """Overwrite the partitions from ``start_date`` to ``end_date``, inclusive, with ``df``."""
        self._write(df, _SPAN, f"{start_date}_{end_date}")

    def _write(self, df: DataFrame, kind: str, batch_name: str) -> None:
        # Range partitioning limits files per date; the hash spreads a skewed date across tasks.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(num_partitions, self.column, F.hash(*df.columns))
        with self.log.writing(kind, batch_name) as commit:
            df = df.withColumn(COMMIT_COLUMN, lit(_format_version(commit)))
            df.write.parquet(self.folder, "append", [self.column, COMMIT_COLUMN])


def _format_version(commit: Commit) -> str:
    return f"{commit.number}-{commit.attempt}"


def create_single_row_df(
    spark: SparkSession, schema: StructType, **values: object
) -> DataFrame:
    """Create a one-row DataFrame from literals; columns without a value are null."""
    literals = (
        lit(value).alias(name) for name, value in values.items() if value is not None
    )
    return spark.range(1, numPartitions=1).select(*literals).to(schema.toNullable())


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return create_single_row_df(spark, schema).limit(0)
