"""Test effective yields against known values and a reference bisection solver."""

from collections import defaultdict
from datetime import timedelta
from operator import itemgetter

import pytest

from loanbook.operators.yields import compute_effective_yield
from loanbook.plans.loans import queries
from tests.helpers import frame, collect_by_key, read_table
from tests.worked_ledger import START_DATE, make_installment, loan


def approx_or_none(factor):
    return None if factor is None else pytest.approx(factor, rel=1e-10)


def solve_by_bisection(loan, installments):
    get_terms = itemgetter("due_date", "scheduled_principal", "scheduled_interest")
    schedule = [get_terms(row) for row in installments]
    start, amount = loan["start_date"], loan["amount"]
    if (
        not schedule
        or None in (start, amount)
        or any(None in terms for terms in schedule)
        or amount <= 0
    ):
        return None
    cash_flows = [
        ((due - start).days / 365, float(sum(amounts))) for due, *amounts in schedule
    ]
    if any(years <= 0 or cash_flow < 0 for years, cash_flow in cash_flows):
        return None

    def present_value(factor):
        return sum(cash_flow / factor**years for years, cash_flow in cash_flows)

    low, high = 0.01, 100.0
    if not present_value(high) <= amount <= present_value(low):
        return None
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if present_value(mid) > amount else (low, mid)
    return low


@pytest.mark.parametrize("ledger", ["sample_data", "awkward_data"])
def test_effective_yield_matches_bisection(spark, request, ledger):
    data_dir = request.getfixturevalue(ledger)
    schedules = defaultdict(list)
    for row in read_table(data_dir, "installments"):
        schedules[row["loan_id"]].append(row)
    loans = read_table(data_dir, "loans")
    yields_by_loan = collect_by_key(
        queries.loan_effective_yield(spark, data_dir), "loan_id"
    )
    assert len(yields_by_loan) == len(loans)
    for row in loans:
        schedule = schedules[row["loan_id"]]
        assert yields_by_loan[row["loan_id"]][1:] == (
            len(schedule),
            approx_or_none(solve_by_bisection(row, schedule)),
        )


def test_effective_yield_edge_cases(spark):
    """Check the annual factor for edge-case schedules on a loan of 100.

    Each case is (cash flows, expected factor), and each cash flow is (days since start, amount).
    """
    zero_interest_case = ([(10, "33.33"), (99, "66.67")], 1.0)
    cases = [
        ([(365, "110")], 1.1),
        ([(365, "50"), (365, "60"), (400, "0")], 1.1),
        ([(365, "20")] * 6, 1.2),
        zero_interest_case,
        ([(365, "10000")], 100.0),
        ([(365, "10000.01")], None),
        ([(365, "1")], 0.01),
        ([(365, "0.99")], None),
        ([(1, "9999999")], None),
        ([(365 * 2000, "25")], 0.25 ** (1 / 2000)),
        ([(365, "0")], None),
        ([(365, "120"), (730, "-1")], None),
        ([(0, "10"), (365, "100")], None),
        ([(365, "110"), (365, None)], None),
        ([], None),
    ]
    loans_df = frame(
        spark, "loans", [loan(loan_id, amount="100") for loan_id in range(len(cases))]
    )
    schedule = [
        make_installment(
            loan_id,
            n * 1500,
            START_DATE + timedelta(days=days),
            scheduled_principal=amount,
        )
        for loan_id, (cash_flows, _) in enumerate(cases)
        for n, (days, amount) in enumerate(cash_flows)
    ]
    yields_by_loan = collect_by_key(
        compute_effective_yield(loans_df, frame(spark, "installments", schedule)),
        "loan_id",
    )
    factors = [yields_by_loan[loan_id].annual_factor for loan_id in range(len(cases))]
    assert factors == [approx_or_none(factor) for _, factor in cases]
    assert factors[cases.index(zero_interest_case)] == 1.0
