"""Test helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql.pandas.types import to_arrow_schema

from loanbook.sources.schemas import SCHEMAS


def make_arrow_table(table, rows):
    """Build an Arrow table from dicts using the named table's schema.

    Decimal values may be given as strings, and omitted columns are null.
    """
    schema = to_arrow_schema(SCHEMAS[table])
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    typed_rows = [
        row
        | {
            name: Decimal(row[name])
            for name in decimal_columns
            if row.get(name) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def frame(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def write_table(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    parquet.write_table(make_arrow_table(table, rows), path)


def write_tables(folder, **tables):
    """Write or overwrite the given tables in a ledger folder, and create any missing ones empty."""
    for table in SCHEMAS:
        path = Path(folder, f"{table}.parquet")
        if table in tables or not path.exists():
            write_table(path, table, tables.get(table, []))
    return str(folder)


def read_table(folder, table):
    return parquet.read_table(f"{folder}/{table}.parquet").to_pylist()


def run_sql(folder, sql):
    """Run a DuckDB query against a ledger folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def values(df, column):
    return [value for (value,) in collect_tuples(df, column)]


def collect_by_key(df, key):
    rows = df.collect()
    by_key = {row[key]: row for row in rows}
    assert len(by_key) == len(rows), f"{key} is not unique"
    return by_key


def assert_matches_sql(df, folder, sql):
    columns, expected = run_sql(folder, sql)
    actual = collect_tuples(df)
    assert df.columns == columns
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, _sort_rows(expected), strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def get_executed_plan(df):
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, changed):
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
