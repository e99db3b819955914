"""Tests for the files and tables written by the reporting jobs."""

import csv
import json
from collections import Counter
from datetime import date
from pathlib import Path

from loanbook.jobs.exports import (
    validate_ledger,
    export_schedule,
    month_end_table,
    write_month_end_snapshots,
)
from loanbook.sources.ledger import ParquetLedger
from loanbook.sources.tables import Table
from tests.helpers import collect_tuples, values, write_tables
from tests.worked_ledger import TODAY, make_payment


def test_schedule_export_is_sorted_across_part_files(
    spark, as_if_huge, awkward_data, output
):
    exported_df = export_schedule(
        ParquetLedger(spark, awkward_data)["installments"], TODAY, output
    )
    files = sorted(Path(Table(spark, output).log.latest_path()).glob("part-*.csv"))
    lines = [
        line for path in files for line in csv.DictReader(path.read_text().splitlines())
    ]
    sort_keys = [
        (int(line["loan_id"]), line["section"], int(line["bucket_no"]))
        for line in lines
    ]
    assert len(files) > 1
    assert sort_keys == sorted(sort_keys)
    assert [int(line["line_no"]) for line in lines] == list(
        range(1, exported_df.count() + 1)
    )


def test_month_end_snapshots_overwrite_only_requested_partitions(worked, output):
    march = date(2024, 3, 31)
    april = date(2024, 4, 30)
    may = date(2024, 5, 31)
    table = month_end_table(worked.spark, output)
    write_month_end_snapshots(worked, march, april, output)
    assert collect_tuples(table.read()) == [
        (101, march, 1510, 650, 15, 1),
        (101, april, 1510, 650, 45, 2),
    ]

    write_tables(
        worked.folder, payments=[make_payment(101, april, principal_late="500")]
    )
    write_month_end_snapshots(worked, april, may, output)
    assert collect_tuples(table.read(), "month_end", "arrears", "days_late") == [
        (march, 650, 15),
        (april, 250, 44),
        (may, 400, 75),
    ]

    write_tables(
        worked.folder, payments=[make_payment(101, may, principal_late="1610")]
    )
    assert write_month_end_snapshots(worked, may, may, output).isEmpty()
    assert values(table.read(), "month_end") == [march, april]


def test_restating_a_month_writes_only_its_partition(worked, output):
    april = date(2024, 4, 30)
    write_month_end_snapshots(worked, date(2024, 3, 31), date(2024, 5, 31), output)
    existing_files = set(Path(output).rglob("*.parquet"))
    assert values(
        write_month_end_snapshots(worked, april, april, output), "month_end"
    ) == [april]
    (new_file,) = set(Path(output).rglob("*.parquet")) - existing_files
    assert "month_end=2024-04-30" in new_file.parts
    assert month_end_table(worked.spark, output).read().count() == 3


def test_invalid_rows_are_quarantined_with_all_columns_and_rule_name(worked, output):
    orphan_payment = make_payment(999, TODAY, interest_late="1.50")
    write_tables(
        worked.folder,
        payments=[orphan_payment, orphan_payment, make_payment(None, None)],
    )
    report_df = validate_ledger(worked, output)
    quarantined = collect_tuples(Table(worked.spark, output).read())

    expected_violations = {
        "loan_product": 1,
        "loan_balances": 1,
        "loan_schedule": 4,
        "payment_loan": 3,
    }
    assert Counter(rule for rule, _, _ in quarantined) == expected_violations
    assert (
        dict(
            collect_tuples(
                report_df.filter("violations > 0"), "rule_name", "violations"
            )
        )
        == expected_violations
    )
    row = json.loads(quarantined[-1][2])
    assert (list(row), row["loan_id"], row["interest_late"]) == (
        list(orphan_payment),
        999,
        1.5,
    )
