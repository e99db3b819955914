"""Test reports on small datasets against hand-calculated expected results."""

import json
from datetime import date, datetime, timedelta

import pytest

from loanbook.plans.catalog import discover_queries
from tests.helpers import collect_tuples, write_tables
from tests.worked_ledger import (
    START_DATE,
    TODAY,
    YESTERDAY,
    make_installment,
    loan,
    make_movement,
    make_payment,
)

MARCH = date(2024, 3, 31)
APRIL = date(2024, 4, 30)
MAY = date(2024, 5, 31)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, **tables):
        return collect_tuples(
            discover_queries()[name](spark, write_tables(tmp_path, **tables))
        )

    return run_report


def at(seconds):
    return datetime(2024, 6, 15, 9) + timedelta(seconds=seconds)


def make_overdue_installment(loan_id, days_late, amount, **overrides):
    due = TODAY - timedelta(days=days_late)
    return make_installment(
        loan_id, days_late, due, status="A", principal_late=amount, **overrides
    )


def make_delivery(delivery_id, loan_id, seconds, principal=0, **overrides):
    payload = {
        "PrestamoId": str(loan_id),
        "EstatusCuenta": "0001",
        "SaldoCuenta": principal,
    }
    return {
        "delivery_id": delivery_id,
        "run_id": 1,
        "object_key": loan_id,
        "original_request": json.dumps(
            payload | {"VencidoCapital": 0, "DiasVencido": 0}
        ),
        "status_code": 200,
        "finished_at": at(seconds),
        **overrides,
    }


# Loan 1 is 31 days past due, 2 is 91 days past due, 3 is current and 4 is paid off.
PORTFOLIO_TABLES = {
    "loans": [
        loan(1, principal_current="200", principal_late="100", credit_line_id=1),
        loan(
            2,
            principal_overdue="100",
            interest_late="7",
            penalty_current="2",
            credit_line_id=1,
        ),
        loan(3, principal_current="50", product_id=None, customer_id=2),
        loan(4, status="p", principal_late="999", credit_line_id=2),
    ],
    "installments": [
        make_overdue_installment(1, 31, "100"),
        make_overdue_installment(2, 91, "100"),
        make_overdue_installment(4, 5, "999"),
        make_installment(
            1, 1, date(2024, 6, 20), scheduled_principal="80", interest_accrued="25"
        ),
        make_installment(1, 2, date(2024, 8, 20), scheduled_principal="120"),
    ],
    "customers": [{"customer_id": customer_id} for customer_id in (1, 2, 3)],
}

# Both loans are due on 20 April. Loan 1 is repaid in April and loan 2 is never repaid.
ROLL_RATE_TABLES = {
    "loans": [loan(loan_id, start_date=date(2024, 3, 5)) for loan_id in (1, 2)],
    "installments": [
        make_installment(loan_id, 1, date(2024, 4, 20), scheduled_principal="100")
        for loan_id in (1, 2)
    ],
    "payments": [make_payment(1, date(2024, 4, 25), principal_late="100")],
}


def test_portfolio_aging_report(report):
    assert report("portfolio_aging_report", **PORTFOLIO_TABLES) == [
        ("branch", 3, None, 3, 450, 0, 100, 0, 100),
        ("branch_product", 3, None, 1, 50, 0, 0, 0, 0),
        ("branch_product", 3, 1001, 2, 400, 0, 100, 0, 100),
        ("total", None, None, 3, 450, 0, 100, 0, 100),
    ]


def test_portfolio_at_risk(report):
    assert report("portfolio_at_risk", **PORTFOLIO_TABLES) == [
        (None, 1, 50, 0, 0, 0, 0, 0, 0),
        (1001, 2, 400, 400, 100, 100, 1, 0.25, 0.25),
    ]


def test_cash_flow_projection(report):
    rows = report("cash_flow_projection", **PORTFOLIO_TABLES)
    assert len(rows) == 2 * 19
    assert rows[19:22] == [
        (1001, 0, date(2024, 6, 1), date(2024, 6, 30), 1, 80, 29, 109),
        (1001, 1, date(2024, 7, 1), date(2024, 7, 31), 0, 0, 0, 109),
        (1001, 2, date(2024, 8, 1), date(2024, 8, 31), 1, 120, 0, 229),
    ]
    assert rows[18] == (None, 18, date(2025, 12, 1), date(2025, 12, 31), 0, 0, 0, 0)


def test_customer_exposure(report):
    assert report("customer_exposure", **PORTFOLIO_TABLES) == [
        (1, 2, 400, 200, 7, 2, 109, 91, 2),
        (2, 1, 50, 0, 0, 0, 0, 0, 3),
    ]


def test_credit_line_usage(report):
    credit_lines = [
        {"credit_line_id": 1, "authorized": "320", "available": "10"},
        {"credit_line_id": 2},
    ]
    assert report(
        "credit_line_usage", **PORTFOLIO_TABLES, credit_lines=credit_lines
    ) == [
        (1, 2, 400, 1.25, True, -90),
        (2, 0, 0, None, None, None),
    ]


def test_collections_worklist(report):
    payments = [
        make_payment(1, MARCH, principal_late="1"),
        make_payment(1, MAY, interest_late="1"),
    ]
    assert report("collections_worklist", **PORTFOLIO_TABLES, payments=payments) == [
        (1, 3, 2, 1, 100, 31, MARCH),
        (2, 3, 1, 1, 100, 91, START_DATE),
    ]


def test_silently_aged_loans(report):
    movements = [make_movement(1, 2), make_movement(2, 1, YESTERDAY)]
    assert report("silently_aged_loans", **PORTFOLIO_TABLES, movements=movements) == [
        (1, 31, -100, 100, 0, 0)
    ]


def test_balance_reconciliation(report):
    loans = [*PORTFOLIO_TABLES["loans"], loan(5, interest_late=None)]
    assert report("balance_reconciliation", **PORTFOLIO_TABLES | {"loans": loans}) == [
        (1, "mismatch", 300, 100, 0, 25),
        (2, "mismatch", 100, 100, 7, 0),
        (3, "no_installments", 50, 0, 0, 0),
        (5, "null_balance", 0, 0, None, 0),
    ]


def test_customer_identity_groups(report):
    # Synthetic identifiers. Customers 1, 2 and 3 match transitively; 4 and 5 share only a placeholder.
    identifiers = [
        (" a", None),
        ("A ", "n"),
        ("b", "N"),
        ("unknown", "a"),
        ("UNKNOWN", ""),
    ]
    customers = [
        {"customer_id": customer_id, "tax_id": tax_id, "national_id": national_id}
        for customer_id, (tax_id, national_id) in enumerate(identifiers, start=1)
    ]
    assert report(
        "customer_identity_groups", loans=PORTFOLIO_TABLES["loans"], customers=customers
    ) == [
        *((customer_id, 1, 3, 450) for customer_id in (1, 2, 3)),
        (4, 4, 1, 0),
        (5, 5, 1, 0),
    ]


def test_customer_profile(report):
    loans = [
        loan(1, status="P", frequency_id="m"),
        loan(2),
        loan(3, customer_id=2, product_id=7),
    ]
    assert report(
        "customer_profile",
        loans=loans,
        customers=[
            {"customer_id": n, "partner_account": 7, "tax_id": " x"} for n in (1, 2, 3)
        ],
        products=[{"product_id": 1001}],
        frequencies=[{"frequency_id": "M"}],
    ) == [(1, 7, " x", None, None)]


def test_legacy_crosswalk(report):
    id_mappings = [("a", 1), ("A", 1), ("b", 2), ("c", 2), ("unlisted", 3)]
    xref = [
        {"kind": "loan_xref", "legacy_loan_id": legacy_id, "loan_id": loan_id}
        for legacy_id, loan_id in id_mappings
    ]
    xref += [
        {"kind": "legacy_loan", "legacy_loan_id": legacy_id} for legacy_id in "aBc"
    ]
    xref += [{"kind": "customer_xref", "customer_id": 2}]
    assert report(
        "legacy_crosswalk", loans=PORTFOLIO_TABLES["loans"][:3], migration_xref=xref
    ) == [
        (1, "A", 1, False),
        (2, None, 2, False),
        (3, None, 0, True),
    ]


def test_vintage_default_curves(report):
    default_dates = [MAY, date(1900, 1, 1), date(2024, 6, 16), None]
    loans = [
        loan(n, start_date=APRIL, first_default_date=day)
        for n, day in enumerate(default_dates)
    ]
    loans.append(loan(9, status="c", start_date=APRIL, first_default_date=MAY))
    cohort = date(2024, 4, 1)
    assert report("vintage_default_curves", loans=loans) == [
        (cohort, 0, 4, 0, 0),
        (cohort, 1, 4, 1, 0.25),
        (cohort, 2, 4, 1, 0.25),
    ]


def test_payment_allocation(report):
    due_dates = enumerate([MARCH, APRIL, MAY], start=1)
    payments = [(date(2024, 3, 29), "120"), (date(2024, 5, 2), "90"), (MAY, "-40")]
    assert report(
        "payment_allocation",
        installments=[
            make_installment(1, n, due, scheduled_principal="100")
            for n, due in due_dates
        ],
        payments=[
            make_payment(1, paid_date, principal_regular=amount)
            for paid_date, amount in payments
        ],
    ) == [
        (1, 1, 100, date(2024, 3, 29), -2),
        (1, 2, 70, None, None),
        (1, 3, 0, None, None),
    ]


def test_roll_rates(report):
    assert report("roll_rates", **ROLL_RATE_TABLES) == [
        (MARCH, 0, 1, 1, 100, 0.5),
        (MARCH, 0, 5, 1, 100, 0.5),
        (APRIL, 1, 2, 1, 100, 1),
    ]


def test_roll_rate_projection(report):
    not_yet_due = make_installment(3, 1, TODAY, scheduled_principal="1")
    tables_with_may_loan = {
        "loans": [*ROLL_RATE_TABLES["loans"], loan(3, start_date=MAY)],
        "installments": [*ROLL_RATE_TABLES["installments"], not_yet_due],
    }
    counts = [
        row[-1]
        for row in report(
            "roll_rate_projection", **ROLL_RATE_TABLES | tables_with_may_loan
        )
    ]
    assert (
        counts
        == [1, 0, 1, 0, 0, 0] + [0, 0.5, 1, 0, 0, 0.5] + [0, 0, 1.5, 0, 0, 0.5] * 17
    )


def test_ledger_roll_forward(report):
    entries = [
        (MARCH, "disbursement", "100"),
        (MARCH, "penalty", "5"),
        (MARCH, None, "1"),
    ]
    entries += [
        (MAY, "interest_payment", "-6"),
        (MAY, "write_off", "-100"),
        (None, "penalty", "9"),
    ]
    assert report(
        "ledger_roll_forward",
        loans=[loan(1)],
        movements=[
            make_movement(movement_id, 1, op_date, kind=kind, amount=amount)
            for movement_id, (op_date, kind, amount) in enumerate(entries)
        ],
        recoveries=[
            {"recovery_id": 1, "loan_id": 1, "received_date": MAY, "amount": "30"},
            {"recovery_id": 2, "loan_id": 99, "received_date": APRIL, "amount": "4"},
        ],
    ) == [
        (None, date(2024, 4, 1), 0, 0, 0, 0, 0, 0, 0, 4, -4),
        (None, date(2024, 5, 1), 0, 0, 0, 0, 0, 0, 0, 0, 0),
        (1001, date(2024, 3, 1), 0, 100, 5, 0, 0, 1, 106, 0, 0),
        (1001, date(2024, 4, 1), 106, 0, 0, 0, 0, 0, 106, 0, 0),
        (1001, date(2024, 5, 1), 106, 0, 0, -6, -100, 0, 0, 30, 70),
    ]


def test_daily_high_water_marks(report):
    movements = [
        make_movement(1, 7, YESTERDAY),
        make_movement(5, 7, YESTERDAY, posted_at=at(0)),
    ]
    movements += [
        make_movement(3, None, posted_at=at(0)),
        make_movement(4, 8),
        make_movement(9, 8, None),
    ]
    assert report("daily_high_water_marks", movements=movements) == [
        (YESTERDAY, 2, 1, 1, 5, 1),
        (TODAY, 2, 1, 3, 4, 0),
    ]


def test_movement_running_balance(report):
    movements = [
        make_movement(9, 7, MARCH, amount="-30"),
        make_movement(2, 7, amount="10"),
        make_movement(5, 7),
    ]
    movements += [make_movement(3, 8, amount="1"), make_movement(4, None, amount="1")]
    assert report("movement_running_balance", movements=movements) == [
        (2, 7, 1, 10),
        (3, 8, 1, 1),
        (5, 7, 2, 10),
        (9, 7, 3, -20),
    ]


def test_movements_behind_cursor(report):
    posted_at_by_id = {1: at(0), 2: at(7.0019), 3: at(5), 4: at(5), 5: None}
    movements = [
        make_movement(movement_id, 7, posted_at=ts)
        for movement_id, ts in posted_at_by_id.items()
    ]
    assert report("movements_behind_cursor", movements=movements) == [
        (2, 7, posted_at_by_id[2], at(5), 2001)
    ]


def test_payment_movement_reconciliation(report):
    assert report(
        "payment_movement_reconciliation",
        payments=[
            make_payment(n, TODAY, principal_late="10", interest_late="1")
            for n in (1, 2, 2)
        ],
        movements=[
            make_movement(1, 1, kind="principal_payment", amount="-11"),
            make_movement(2, 2, kind="interest_payment", amount="-11"),
            make_movement(3, 2, kind="penalty", amount="-11"),
            make_movement(4, 1, MAY, kind="interest_payment", amount="-3"),
        ],
    ) == [(1, MAY, 0, 1, 0, 3, -3), (2, TODAY, 2, 1, 22, 11, 11)]


def test_service_outages(report):
    polls = [
        (0, True),
        (900, True),
        (1000, False),
        (1100, None),
        (1801, True),
        (9000, False),
    ]
    runs = [
        {"run_id": run_id, "service_id": 1, "run_ts": at(seconds), "ok": ok}
        for run_id, (seconds, ok) in enumerate(polls)
    ]
    assert report("service_outages", service_runs=runs) == [
        (1, 1, at(900), at(1801), 1, 1)
    ]


def test_audit_summary(report):
    deliveries = [make_delivery(1, 1, 0, audit_status_code=201)] * 2 + [
        make_delivery(2, 1, 0, audit_status_code=400)
    ]
    deliveries += [make_delivery(3, 1, 0, audit_error="down"), make_delivery(4, 1, 0)]
    assert report("audit_summary", deliveries=deliveries) == [(1, 1, 2, 1)]


def test_delivery_lag(report):
    deliveries = [
        make_delivery(9, 2, 0),
        make_delivery(1, 1, 20, status_code=500),
        make_delivery(3, 1, 30),
        make_delivery(2, 1, 30),
    ]
    movements = [
        make_movement(n, 1, posted_at=at(seconds))
        for n, seconds in enumerate([-1, 10.0005, 30, 31])
    ]
    assert report("delivery_lag", movements=movements, deliveries=deliveries) == [
        (1, 1, 2, 19_999),
        (2, 1, 2, 0),
        (3, 1, None, None),
    ]


def test_partner_drift(report):
    loans = [loan(n, principal_current="50") for n in (1, 2, 3)] + [loan(4, status="K")]
    deliveries = [
        make_delivery(1, 1, 0, 60),
        make_delivery(2, 1, 9, 50),
        make_delivery(3, 2, 0, 60),
        make_delivery(5, 9, 0, 5),
    ]
    deliveries += [make_delivery(4, 2, 9, 50, status_code=400)]
    assert report("partner_drift", loans=loans, deliveries=deliveries) == [
        (2, "stale", 50, 0, 60, 0, 3),
        (3, "never_sent", 50, 0, None, None, None),
        (9, "unknown_loan", None, None, 5, 0, 5),
    ]


def test_sent_statement_history(report):
    deliveries = [
        make_delivery(n, 1, n, principal)
        for n, principal in enumerate([50, "50.00", 40, 50])
    ]
    deliveries += [
        deliveries[0],
        make_delivery(8, 1, 0.5, 7, status_code=503),
        make_delivery(9, 1, 0.6, "n/d"),
    ]
    assert report("sent_statement_history", deliveries=deliveries) == [
        (1, 1, "0001", 50, 0, 0, at(0), at(2), 2),
        (1, 2, "0001", 40, 0, 0, at(2), at(3), 1),
        (1, 3, "0001", 50, 0, 0, at(3), None, 1),
    ]


def test_stream_delivery_confirmation(report):
    movements = [
        make_movement(n, 1, posted_at=at(seconds))
        for n, seconds in enumerate([99, 100, 1000, 1001])
    ]
    movements += [
        make_movement(8, 2, posted_at=at(500)),
        make_movement(9, None, posted_at=at(500)),
    ]
    deliveries = [make_delivery(1, 1, 1000)] * 2 + [
        make_delivery(2, 2, 600, status_code=400)
    ]
    assert report(
        "stream_delivery_confirmation", movements=movements, deliveries=deliveries
    ) == [(TODAY, 2, 3)]


def test_stream_endpoint_health(report):
    deliveries = [make_delivery(1, 1, 0, elapsed_ms=10)] * 4
    deliveries += [make_delivery(2, 1, 9, status_code=500, elapsed_ms=30)]
    deliveries += [
        make_delivery(3, 1, 3600, error_kind="read_timeout", elapsed_ms=9000)
    ]
    assert report("stream_endpoint_health", deliveries=deliveries) == [
        (None, at(0), 2, 1, 0, 20),
        (None, at(3600), 1, 1, 1, None),
    ]


def test_stream_partner_view(report):
    deliveries = [
        make_delivery(5, 1, 0),
        make_delivery(4, 1, 1, original_request="new"),
    ]
    deliveries += [make_delivery(6, 3, 0, status_code=400)]
    deliveries += [
        make_delivery(1, 2, 0, original_request="old"),
        make_delivery(2, 2, 0, error_kind="tls_error"),
    ]
    assert report("stream_partner_view", deliveries=deliveries) == [
        (1, 4, True, 4, at(1), "new"),
        (2, 2, False, 1, at(0), "old"),
        (3, 6, False, None, None, None),
    ]
