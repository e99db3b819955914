"""Generate a random ledger with as many edge cases as the table key constraints allow.

Values are sampled from small sets of business-rule boundary values, so ties, exact limits, nulls,
orphaned foreign keys and duplicates are all frequent, and one hot loan holds a third of the rows.
All identifiers and documents, including the malformed ones, are synthetic.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from loanbook.functions.money import (
    INTEREST_PARTS,
    PAID_INTEREST_PARTS,
    PAID_PRINCIPAL_PARTS,
    PENALTY_PARTS,
    PRINCIPAL_PARTS,
)
from tests.worked_ledger import TODAY, TOMORROW, YESTERDAY, control

LOAN_IDS = range(-3, 90)
HOT_LOAN_ID = 5
AMOUNTS = "0 0 0.01 0.25 0.50 49.50 100 100 100 -0.50 -100 999.99".split()
DAYS = [
    *(
        TODAY - timedelta(days=days)
        for days in (-1, 0, 1, 2, 30, 31, 32, 60, 61, 90, 91, 92, 181)
    ),
    *map(
        date.fromisoformat,
        "2024-05-31 2024-06-01 2024-06-30 2024-07-01 2024-02-29".split(),
    ),
    *map(
        date.fromisoformat,
        "2025-12-31 2026-01-01 2021-12-05 2022-01-31 2023-06-30".split(),
    ),
]
MOVEMENT_KINDS = (
    "principal_payment",
    "interest_payment",
    "Interest_Payment",
    "write_off",
)
MIGRATION_KINDS = (
    "loan_xref",
    "loan_xref",
    "legacy_loan",
    "customer_xref",
    "LOAN_XREF",
)

# Timestamps near the service-hour boundaries, midnight, and the daylight saving time gap.
TIMESTAMPS = [
    base_time + timedelta(seconds=seconds)
    for base_time in (
        datetime(2024, 6, 14, 23, 57),
        datetime(2024, 6, 15, 6),
        datetime(2024, 6, 15, 23),
        datetime(2024, 3, 10, 2, 45),
    )
    for seconds in (
        -0.000001,
        0,
        0.0015,
        59.9,
        60,
        180,
        899.999999,
        900,
        900.000001,
        1800,
    )
]
MALFORMED_DOCUMENTS = (
    "",
    " ",
    "[]",
    "null",
    "{}",
    '{"PrestamoId": "5", "Sal',
    "{'DiasVencido': 1}",
)


class _RandomSampler(Random):
    def maybe(self, *choices, nulls=0.08):
        return None if self.random() < nulls else self.choice(choices)

    def amounts(self, names):
        return {name: self.maybe(*AMOUNTS, nulls=0.03) for name in names}

    def days(self, *names):
        return {name: self.maybe(*DAYS) for name in names}

    def loan_id(self):
        return (
            HOT_LOAN_ID if self.random() < 1 / 3 else self.choice([*LOAN_IDS, 998, 999])
        )

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed):
    rng = _RandomSampler(seed)
    return {
        "control_values": control(day_close="n", cursor=600),
        "loans": [_random_loan(rng, loan_id) for loan_id in LOAN_IDS],
        "installments": [
            _random_installment(rng, number) for number in range(-500, 3000, 7)
        ],
        "payments": rng.with_copies([_random_payment(rng) for _ in range(200)]),
        "movements": [
            _random_movement(rng, number) for number in rng.sample(range(-9, 1500), 600)
        ],
        "customers": [_random_customer(rng, customer_id) for customer_id in range(40)],
        "credit_lines": [
            {
                "credit_line_id": credit_line_id,
                **rng.amounts(["authorized", "available"]),
            }
            for credit_line_id in range(20)
        ],
        "products": [
            {"product_id": product_id} for product_id in (1001, 1002, 1007, 1008)
        ],
        "frequencies": [
            {"frequency_id": code, "description": text}
            for code, text in (("M", "cada año "), ("Ñ", None), ("q", "lower case"))
        ],
        "migration_xref": rng.with_copies([_random_migration(rng) for _ in range(120)]),
        "service_runs": [
            _random_run(rng, run_id) for run_id in rng.sample(range(500), 400)
        ],
        "deliveries": rng.with_copies(
            [_random_delivery(rng, number) for number in range(500)]
        ),
        "recoveries": [
            {"recovery_id": number, "loan_id": rng.maybe(rng.loan_id())}
            | rng.days("received_date")
            | rng.amounts(["amount"])
            for number in range(30)
        ],
    }


def _random_loan(rng, loan_id):
    return {
        "loan_id": loan_id,
        "credit_line_id": rng.maybe(*range(22), nulls=0.4),
        "customer_id": rng.maybe(*[7] * 20, *range(42)),
        "product_id": rng.maybe(*[1001] * 5, 1007, 1007, 1008, 1008, 9999),
        "branch_id": rng.maybe(1, 1, 1, 2),
        "status": rng.maybe(*"VVVVVvBIPpKkCc", "", "P "),
        "frequency_id": rng.maybe(*"MMMMMMMmmmññq", " M"),
        "fixed_rate": rng.maybe("12.1250", "-0.0050", "66.6649"),
        **rng.days("start_date", "maturity_date", "first_default_date"),
        **rng.amounts(("amount", *PRINCIPAL_PARTS, *INTEREST_PARTS, *PENALTY_PARTS)),
    }


def _random_installment(rng, installment_no):
    scheduled_columns = ("scheduled_principal", "scheduled_interest", "accrued_to_date")
    return {
        "loan_id": rng.loan_id(),
        "installment_no": installment_no,
        "status": rng.maybe(*"VVPpAaBbK", "", " A"),
        **rng.days("start_date", "due_date", "payable_date"),
        **rng.amounts(scheduled_columns + PRINCIPAL_PARTS + INTEREST_PARTS),
    }


def _random_payment(rng):
    return {
        "loan_id": rng.maybe(rng.loan_id()),
        **rng.days("paid_date"),
        **rng.amounts(PAID_PRINCIPAL_PARTS + PAID_INTEREST_PARTS),
    }


def _random_movement(rng, movement_id):
    return {
        "movement_id": movement_id,
        "loan_id": rng.maybe(rng.loan_id()),
        "op_date": rng.maybe(TODAY, TODAY, YESTERDAY, TOMORROW, rng.choice(DAYS)),
        "posted_at": rng.maybe(*TIMESTAMPS),
        "kind": rng.maybe(*MOVEMENT_KINDS),
        **rng.amounts(["amount"]),
    }


def _random_customer(rng, customer_id):
    def random_identifier():
        code = f"ñ{rng.randrange(40)}"
        return rng.maybe(
            code, code, code.upper(), f" {code} ", f"\t{code}", " ", "unknown"
        )

    return {
        "customer_id": customer_id,
        "partner_account": rng.maybe(1, 2),
        **{
            name: random_identifier()
            for name in ("tax_id", "national_id", "person_ref")
        },
    }


def _random_migration(rng):
    code = f"ñl-{rng.choice([0, rng.randrange(25)])}"
    return {
        "kind": rng.choice(MIGRATION_KINDS),
        "legacy_loan_id": rng.maybe(code, code.upper(), f"{code} "),
        "loan_id": rng.maybe(rng.loan_id()),
        "customer_id": rng.maybe(*range(42)),
    }


def _random_run(rng, run_id):
    mostly_failing = 100 <= run_id < 300
    return {
        "run_id": run_id,
        "service_id": rng.choice([1, 1, 1, 2, run_id % 11]),
        "run_ts": rng.maybe(*TIMESTAMPS),
        "ok": rng.maybe(rng.random() < (0.01 if mostly_failing else 0.6)),
    }


def _random_delivery(rng, delivery_id):
    loan_id = rng.loan_id()
    document = json.dumps(
        {
            "PrestamoId": rng.maybe(str(loan_id), loan_id, "7", nulls=0.02),
            "EstatusCuenta": "0001",
            "SaldoCuenta": rng.maybe(
                *[100, "100.00", 100.0, -0.5] * 4, "n/d", 1.234, nulls=0.3
            ),
            "VencidoCapital": rng.maybe(0, "0.0", 100, nulls=0.02),
            "DiasVencido": rng.choice([*[0, "0"] * 9, -3, 1.5]),
        }
    )
    return {
        "delivery_id": delivery_id,
        "run_id": rng.randrange(60),
        "object_key": loan_id,
        "original_request": rng.maybe(
            *[document] * 40, f"{document}x", *MALFORMED_DOCUMENTS
        ),
        "end_point": rng.maybe("main", "main", "Main"),
        "error_kind": rng.maybe(
            "read_timeout", "connect_timeout", "READ_TIMEOUT", "", nulls=0.85
        ),
        "error_message": rng.maybe("it broke"),
        "status_code": rng.maybe(200, 200, 200, 201, 399, 400, 499, 500),
        "reason": rng.maybe("OK", ""),
        "response_text": rng.maybe("sí\n", ""),
        "elapsed_ms": rng.maybe(*range(50)),
        "finished_at": rng.maybe(*TIMESTAMPS[:-9]),
        "audit_error": rng.maybe("", "down", nulls=0.8),
        "audit_status_code": rng.maybe(201, 399, 400, nulls=0.3),
    }
