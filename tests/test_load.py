"""Tests for loading the ledger from files and extracting it from a database."""

from datetime import datetime

import pyarrow as pa
import pytest
from pyarrow import parquet

from loanbook.jobs.increments import Increment
from loanbook.jobs.statements import build_portfolio_statements
from loanbook.sources.control import read_context
from loanbook.sources.ledger import ParquetLedger
from loanbook.sources.schemas import LEDGER_SCHEMAS
from tests.helpers import (
    frame,
    read_table,
    collect_tuples,
    values,
    write_tables,
)
from tests.worked_ledger import loan, make_movement, make_example_tables


def normalise_row(table_name, row):
    code_columns = {
        "loans": ["status", "frequency_id"],
        "installments": ["status"],
    }.get(table_name, [])
    if row.get("setting") == "day_close":
        code_columns = ["text_value"]
    return row | {name: row[name] and row[name].upper() for name in code_columns}


def collect_increment_statements(ledger):
    increment = Increment.up_to_now(ledger, read_context(ledger["control_values"]))
    return collect_tuples(increment.statements(ledger))


def test_widens_narrow_types_and_drops_extra_columns(worked):
    products = {
        "extra": [1],
        "product_name": ["x"],
        "product_id": pa.array([7], pa.int16()),
    }
    parquet.write_table(pa.table(products), worked.path("products"))
    conformed_df = ParquetLedger(worked.spark, worked.folder, verify=True)["products"]
    assert conformed_df.schema == LEDGER_SCHEMAS["products"]
    assert collect_tuples(conformed_df) == [(7, "x")]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    tables = make_example_tables()
    tables["loans"].append(loan(106, customer_id=2, credit_line_id=2))
    tables["customers"].append({"customer_id": 2})
    tables["credit_lines"].append({"credit_line_id": 2})
    tables["payments"].append({"loan_id": 101, "paid_date": None})
    tables["movements"].append(
        make_movement(9, None, posted_at=datetime(2024, 3, 10, 2, 30, 0, 123456))
    )
    return ParquetLedger(
        spark, write_tables(tmp_path_factory.mktemp("source"), **tables)
    )
