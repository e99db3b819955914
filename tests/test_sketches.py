"""Tests that compare sketch estimates with exact counts and ranks."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from loanbook.operators import sketches
from loanbook.plans.catalog import expand_sql, discover_queries
from tests.helpers import run_sql, collect_tuples

QUERIES = discover_queries()
MOVEMENTS_SQL = "SELECT op_date, loan_id FROM movements WHERE op_date IS NOT NULL AND loan_id IS NOT NULL"


@pytest.fixture(params=["awkward_data", "large_sample_data"])
def data(request):
    return request.getfixturevalue(request.param)


def collect_sorted_groups(data_dir, sql):
    groups = defaultdict(list)
    for *key, value in run_sql(data_dir, expand_sql(sql))[1]:
        groups[tuple(key)].append(value)
    return {key: sorted(group) for key, group in groups.items()}


def assert_quantiles(sorted_values, quantiles, estimates):
    rank_tolerance = 0.005 * len(sorted_values) + 1
    for quantile, estimate in zip(quantiles, estimates, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= quantile * len(sorted_values)
            <= max_rank + rank_tolerance
        )


def test_active_loan_estimates_are_within_five_percent(spark, data):
    loan_ids_by_day = collect_sorted_groups(data, MOVEMENTS_SQL)
    rows = collect_tuples(QUERIES["approx_active_loans"](spark, data))
    assert [row[:1] for row in rows] == sorted(loan_ids_by_day)
    for op_date, movement_count, loans_day, loans_30d in rows:
        window_loan_ids = (
            loan_ids_by_day.get((op_date - timedelta(days=offset),), [])
            for offset in range(30)
        )
        assert movement_count == len(loan_ids_by_day[op_date,])
        assert loans_day == pytest.approx(
            len(set(loan_ids_by_day[op_date,])), rel=0.05, abs=2
        )
        assert loans_30d == pytest.approx(
            len(set().union(*window_loan_ids)), rel=0.05, abs=2
        )


def test_active_loan_estimates_stay_accurate_at_high_cardinality(spark):
    movements_df = spark.range(900_000).selectExpr(
        "date_add(DATE '2024-06-01', int(id div 300000)) AS op_date",
        "id % 500000 AS loan_id",
    )
    estimates = collect_tuples(
        sketches.estimate_active_loans(movements_df), "op_date", "loans_30d"
    )
    assert [n for _, n in estimates] == pytest.approx(
        [300_000, 500_000, 500_000], rel=0.03
    )


def test_busiest_loans_match_exact_counts_at_one_percent_threshold(spark, data):
    counts = Counter(
        (day.replace(day=1), loan_id)
        for day, loan_id in run_sql(data, MOVEMENTS_SQL)[1]
    )
    monthly_totals = Counter(month for month, _ in counts.elements())
    assert collect_tuples(QUERIES["approx_busiest_loans"](spark, data)) == sorted(
        (month, loan_id, monthly_totals[month], count)
        for (month, loan_id), count in counts.items()
        if count * 100 >= monthly_totals[month]
    )


def test_latency_quantiles_are_within_rank_tolerance(spark, data):
    groups = collect_sorted_groups(
        data,
        """
        SELECT end_point, finished_at::DATE, elapsed_ms FROM ${distinct_deliveries}
        WHERE error_kind IS NULL AND elapsed_ms IS NOT NULL AND finished_at IS NOT NULL
        """,
    )
    rows = collect_tuples(QUERIES["approx_delivery_latency"](spark, data))
    assert len(rows) == len(groups)
    for end_point, day, response_count, *estimates, max_latency in rows:
        latencies = groups[end_point, day]
        assert (response_count, max_latency) == (len(latencies), latencies[-1])
        assert_quantiles(latencies, (0.5, 0.95, 0.99), estimates)


def test_balance_quantiles_are_within_rank_tolerance(spark, data):
    sql = "SELECT product_id, principal_balance AS b FROM ${open_loan_figures} WHERE b IS NOT NULL"
    groups = collect_sorted_groups(data, sql)
    rows = collect_tuples(QUERIES["approx_balance_quantiles"](spark, data))
    assert len(rows) == len(groups)
    for product_id, loan_count, *estimates in rows:
        assert loan_count == len(groups[product_id,])
        assert_quantiles(groups[product_id,], (0.25, 0.5, 0.75, 0.95), estimates)
