"""Tests for the physical plan properties needed to scale to large ledgers."""

import re
from dataclasses import replace

import pytest

from loanbook.jobs import statements
from loanbook.operators.portfolio import rank_delinquent_loans
from loanbook.operators.scope import LoanTables
from loanbook.operators.statement import build_loan_statements
from loanbook.plans.catalog import discover_queries
from loanbook.sources.ledger import ParquetLedger
from tests.helpers import get_executed_plan, settings, write_tables
from tests.worked_ledger import TODAY, loan

QUERIES = discover_queries()


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield


def find_file_scans(plan, table_name):
    return re.findall(rf"FileScan .*/{table_name}\.parquet.*", plan)


def test_statement_plan_scans_each_table_once_and_avoids_expensive_operators(
    spark, as_if_huge, sample_data
):
    plan = get_executed_plan(
        statements.build_portfolio_statements(ParquetLedger(spark, sample_data))
    )
    for table in ("loans", "installments", "payments", "customers", "credit_lines"):
        assert len(find_file_scans(plan, table)) == 1
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|Window|SinglePartition|Broadcast", plan
    )


def test_settled_installment_filter_is_pushed_down(worked):
    (scan,) = find_file_scans(
        get_executed_plan(statements.build_portfolio_statements(worked)), "installments"
    )
    assert "Not(EqualTo(principal_late,0.00))" in scan.partition("PushedFilters")[2]


def test_lookup_pushes_loan_id_filter_down_to_large_tables(worked):
    plan = get_executed_plan(statements.lookup_statements(worked, 101))
    for table in ("loans", "installments", "payments"):
        assert find_file_scans(plan, table)
        assert all(
            "EqualTo(loan_id,101)" in scan for scan in find_file_scans(plan, table)
        )


def test_changed_loans_pushes_down_filters_and_prunes_columns(worked):
    (scan,) = find_file_scans(
        get_executed_plan(QUERIES["changed_loans"](worked.spark, worked.folder)),
        "movements",
    )
    assert "EqualTo(op_date,2024-06-15)" in scan
    assert "GreaterThan(movement_id,10)" in scan
    assert "ReadSchema: struct<movement_id:bigint,loan_id:bigint,op_date:date>" in scan


def test_aqe_splits_skewed_customer_and_credit_line_joins(worked):
    hot_key_loans = [loan(loan_id) for loan_id in range(10_000)]
    other_loans = [
        loan(n, customer_id=n, credit_line_id=n) for n in range(10_000, 30_000)
    ]
    write_tables(worked.folder, loans=hot_key_loans + other_loans)
    tables = replace(LoanTables.of(worked), loans=worked["loans"].repartition(8))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(worked.spark, skew_join_conf):
        plan = get_executed_plan(build_loan_statements(tables, TODAY))
    assert {"credit_line_id", "customer_id"} <= set(
        re.findall(r"Join\(skew=true\) \[(\w+)#", plan)
    )


def test_worklist_applies_window_group_limit_before_shuffle(spark, sample_data):
    ledger = ParquetLedger(spark, sample_data)
    plan = get_executed_plan(
        rank_delinquent_loans(ledger["loans"], ledger["installments"], TODAY)
    )
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


def test_documents_are_parsed_once(spark, sample_data):
    assert (
        get_executed_plan(QUERIES["partner_drift"](spark, sample_data)).count(
            "from_json("
        )
        == 1
    )


def test_worklist_semi_joins_payments_before_aggregation(
    spark, as_if_huge, sample_data
):
    plan = get_executed_plan(QUERIES["collections_worklist"](spark, sample_data))
    below_aggregation = plan.rpartition("partial_max")[2]
    assert "LeftSemi" in below_aggregation
    assert find_file_scans(below_aggregation, "payments")
