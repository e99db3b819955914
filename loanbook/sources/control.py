"""Run control values: the business date, day-close flag and change log cursors."""

from dataclasses import dataclass
from datetime import date
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loanbook.sources.schemas import SCHEMAS
from loanbook.sources.tables import Table, create_single_row_df

BUSINESS_DATE = "business_date"
DAY_CLOSE = "day_close"
NOT_CLOSING = "N"
CURSOR_PREFIX = "cursor_"
STATEMENT_CURSOR = "cursor_1_1"


@dataclass(frozen=True)
class RunContext:
    """The control values at the start of a run; ``cursor`` is the last processed movement id."""

    business_date: date | None
    day_close: str | None
    cursor: int

    @property
    def gate_open(self) -> bool:
        """Whether processing is allowed, which requires a business date and an explicit
        ``NOT_CLOSING`` flag because balances are inconsistent during the day close."""
        return self.day_close == NOT_CLOSING and self.business_date is not None


def apply_day_close_gate(df: DataFrame, context: RunContext) -> DataFrame:
    """Return ``df`` if processing is allowed, otherwise an empty DataFrame that needs no scan."""
    return df if context.gate_open else df.limit(0)


def read_context(
    control_values: DataFrame, cursor_name: str = STATEMENT_CURSOR
) -> RunContext:
    """Read the business date, day-close flag and cursor. A missing or null cursor defaults to 0."""
    rows = control_values.filter(
        col("setting").isin(BUSINESS_DATE, DAY_CLOSE, cursor_name)
    ).collect()

    def get_max_value(setting: str, column: str) -> Any:
        values = (row[column] for row in rows if row["setting"] == setting)
        return max((value for value in values if value is not None), default=None)

    day_close = get_max_value(DAY_CLOSE, "text_value")
    return RunContext(
        business_date=get_max_value(BUSINESS_DATE, "date_value"),
        day_close=day_close and day_close.upper(),
        cursor=get_max_value(cursor_name, "id_value") or 0,
    )


@dataclass(frozen=True)
class ControlStore:
    """A job's writable copy of the control values, since the ledger is read-only.

    The ledger remains the source of truth for the business date and day-close flag. Each cursor is
    the maximum of the ledger and stored values, so a job resumes where the ledger left off.
    """

    table: Table

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Self:
        return cls(Table(spark, folder, SCHEMAS["control_values"]))

    def context(
        self, control_values: DataFrame, cursor_name: str = STATEMENT_CURSOR
    ) -> RunContext:
        return read_context(self._with_stored_cursors(control_values), cursor_name)

    def advance_cursor(
        self,
        control_values: DataFrame,
        position: int | None,
        cursor_name: str = STATEMENT_CURSOR,
    ) -> DataFrame:
        """Advance one cursor to ``position``, then persist and return the control values.

        A lower position or ``None`` leaves the cursor unchanged.
        """
        df = self._with_stored_cursors(control_values)
        if position is not None:
            cursor_df = create_single_row_df(
                self.table.spark, df.schema, setting=cursor_name, id_value=position
            )
            df = df.union(cursor_df)
        max_values = [
            F.max(name).alias(name) for name in df.columns if name != "setting"
        ]
        return self.table.replace(df.groupBy("setting").agg(*max_values))

    def _with_stored_cursors(self, control_values: DataFrame) -> DataFrame:
        stored_cursors = self.table.read().filter(
            col("setting").startswith(CURSOR_PREFIX)
        )
        return control_values.unionByName(stored_cursors)
