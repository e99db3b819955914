"""Row builders and a five-loan test ledger, small enough to calculate its statements by hand.

Loan 101 is open and in arrears, 102 is paid off, 103 is written off, 104 is cancelled, and 105 has
an unknown product. All identifiers are synthetic.
"""

from datetime import date, datetime, timedelta

from loanbook.functions.money import (
    INTEREST_PARTS,
    PAID_INTEREST_PARTS,
    PAID_PRINCIPAL_PARTS,
    PENALTY_PARTS,
    PRINCIPAL_PARTS,
)

TODAY = date(2024, 6, 15)
YESTERDAY = TODAY - timedelta(days=1)
TOMORROW = TODAY + timedelta(days=1)
EVENING = datetime(2024, 6, 15, 22, 30)
START_DATE = date(2024, 1, 10)

# Installments for loan 101. Columns: status, start_date, due_date, payable_date, principal_late,
# interest_late, scheduled_principal, scheduled_interest, accrued_to_date.
SCHEDULE = """
P 2024-01-10 2024-02-10 2024-02-10   0.00 0.00 100 10 10
B 2024-02-10 2024-03-16 2024-03-16 400.00 0.00 400 10 10
B 2024-03-16 2024-03-17 2024-03-17 200.49 0.00 250 10 10
A 2024-03-17 2024-05-15 2024-05-16 100.25 0.00 150 10 10
A 2024-05-15 2024-06-14 2024-06-14  50.25 4.00 100 10  9
V 2024-06-14 2024-06-15 2024-06-15  90.00 3.04 100 10  8
V 2024-06-15 2024-07-31 2024-07-31 200.00 1.00 200 20  1
V 2024-07-31 2025-12-31 2025-12-31 300.00 0.00 300 30  0
V 2025-12-31 2026-01-01 2026-01-01  10.00 0.00  10  1  0
"""


def control(day_close="N", cursor=10, business_date=TODAY):
    return [
        {"setting": "business_date", "date_value": business_date},
        {"setting": "day_close", "text_value": day_close},
        {"setting": "cursor_1_1", "id_value": cursor},
        {"setting": "cursor_2_1", "id_value": 9},
    ]


def loan(loan_id, **overrides):
    return {
        "loan_id": loan_id,
        "customer_id": 1,
        "product_id": 1001,
        "branch_id": 3,
        "status": "V",
        "frequency_id": "M",
        "start_date": START_DATE,
        "maturity_date": date(2026, 1, 10),
        "amount": "10000",
        **dict.fromkeys(PRINCIPAL_PARTS + INTEREST_PARTS + PENALTY_PARTS, "0"),
        **overrides,
    }


def make_installment(loan_id, installment_no, due, **overrides):
    return {
        "loan_id": loan_id,
        "installment_no": installment_no,
        "status": "V",
        "due_date": due,
        "payable_date": due,
        **dict.fromkeys(
            ("scheduled_principal", "scheduled_interest", "accrued_to_date"), "0"
        ),
        **dict.fromkeys(PRINCIPAL_PARTS + INTEREST_PARTS, "0"),
        **overrides,
    }


def make_payment(loan_id, paid_date, **amounts):
    zero_amounts = dict.fromkeys(PAID_PRINCIPAL_PARTS + PAID_INTEREST_PARTS, "0")
    return {"loan_id": loan_id, "paid_date": paid_date, **zero_amounts, **amounts}


def make_movement(movement_id, loan_id, op_date=TODAY, **overrides):
    return {
        "movement_id": movement_id,
        "loan_id": loan_id,
        "op_date": op_date,
        **overrides,
    }


def make_example_tables():
    amounts = [
        "600",
        "150.50",
        "600.49",
        "0",
        "10",
        "5",
        "2.50",
        "0",
        "1",
        "0.50",
        "0.25",
    ]
    balances = dict(
        zip(PRINCIPAL_PARTS + INTEREST_PARTS + PENALTY_PARTS, amounts, strict=True)
    )
    return {
        "control_values": control(),
        "loans": [
            loan(101, product_id=1007, credit_line_id=1, **balances),
            loan(102, status="P", product_id=1008),
            loan(103, status="K", principal_late=None, principal_overdue="50"),
            loan(104, status="C"),
            loan(105, product_id=9999),
        ],
        "installments": [
            _make_scheduled_installment(installment_no, *line.split())
            for installment_no, line in enumerate(
                SCHEDULE.strip().splitlines(), start=1
            )
        ],
        "payments": [
            make_payment(101, date(2024, 2, 10), principal_regular="50"),
            make_payment(101, date(2024, 2, 10), principal_regular="50"),
            make_payment(101, date(2024, 6, 1), interest_regular="5"),
            make_payment(102, date(2024, 4, 1), interest_regular="5"),
        ],
        "movements": [
            make_movement(10, 101, YESTERDAY),
            make_movement(11, 104, YESTERDAY),
            make_movement(12, 101),
            make_movement(13, 101),
            make_movement(14, 102),
            make_movement(15, 103),
            make_movement(16, 105),
        ],
        "customers": [
            {
                "customer_id": 1,
                "partner_account": 77,
                "tax_id": ' Ñu "x"\\\t\n',
                "person_ref": "",
            }
        ],
        "credit_lines": [
            {"credit_line_id": 1, "authorized": "15000", "available": "2500"}
        ],
        "products": [{"product_id": product_id} for product_id in (1001, 1007, 1008)],
        "frequencies": [{"frequency_id": "M", "description": "cada año"}],
    }


def _make_scheduled_installment(
    installment_no, status, start, due, payable, principal, interest, *amounts
):
    amount_columns = ("scheduled_principal", "scheduled_interest", "accrued_to_date")
    return make_installment(
        101,
        installment_no,
        date.fromisoformat(due),
        status=status,
        start_date=date.fromisoformat(start),
        payable_date=date.fromisoformat(payable),
        principal_late=principal,
        interest_late=interest,
        **dict(zip(amount_columns, amounts, strict=True)),
    )
