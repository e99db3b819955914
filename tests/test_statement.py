"""Tests for loan statements and their business rules, using the hand-calculated example ledger."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from loanbook.delivery.layout import PartnerLayout, to_partner_layout
from loanbook.functions.dates import day
from loanbook.jobs import statements
from loanbook.operators.delinquency import build_delinquency_profile
from loanbook.operators.payments import get_latest_payments
from loanbook.operators.scope import LoanTables, restrict_to_scope
from loanbook.operators.statement import build_loan_statements, statement_schema
from loanbook.rules import DEFAULT_STATEMENT_RULES, AgingBand, StatementRules
from loanbook.sources.ledger import ParquetLedger
from loanbook.sources.tables import Table
from tests.helpers import (
    frame,
    collect_by_key,
    settings,
    collect_tuples,
    values,
    write_tables,
)
from tests.worked_ledger import (
    EVENING,
    START_DATE,
    TODAY,
    YESTERDAY,
    control,
    loan,
    make_payment,
)

EMPTY_SCHEDULE_TOTALS = dict.fromkeys(
    DEFAULT_STATEMENT_RULES.aged_columns + DEFAULT_STATEMENT_RULES.due_columns, 0
)


def build_all_statements(ledger, rules=DEFAULT_STATEMENT_RULES):
    return build_loan_statements(LoanTables.of(ledger), TODAY, rules)


def test_builds_statement_for_delinquent_loan(worked):
    statements_df = build_all_statements(worked)
    assert statements_df.schema.simpleString() == statement_schema().simpleString()
    assert collect_by_key(statements_df, "loan_id")[
        101
    ].asDict() == EMPTY_SCHEDULE_TOTALS | {
        "loan_id": 101,
        "customer_id": 1,
        "person_ref": "",
        "partner_account": 77,
        "tax_id": ' Ñu "x"\\\t\n',
        "national_id": None,
        "product_code": "L24",
        "branch_id": 3,
        "term_days": 731,
        "account_status": "0001",
        "credit_limit": 15000,
        "principal_balance": Decimal("1350.99"),
        "past_due_principal": Decimal("750.99"),
        "aged_30": 151,
        "aged_90": 200,
        "aged_over_90": 400,
        "interest_balance": Decimal("17.50"),
        "penalty_balance": Decimal("1.75"),
        "days_past_due": 91,
        "due_m00": Decimal("161.90"),
        "due_m01": Decimal("201.16"),
        "due_m18": 300,
        "last_principal_date": date(2024, 2, 10),
        "last_interest_date": date(2024, 6, 1),
        "first_default_date": None,
    }


def test_includes_closed_loans_and_excludes_unknown_products(worked):
    statements_by_loan = collect_by_key(build_all_statements(worked), "loan_id")
    paid = statements_by_loan[102]
    written_off = statements_by_loan[103]
    cancelled = statements_by_loan[104]
    assert 105 not in statements_by_loan
    assert (paid.product_code, paid.account_status, paid.credit_limit) == (
        "L25",
        "0002",
        10000,
    )
    assert (paid.last_principal_date, paid.last_interest_date) == (
        START_DATE,
        START_DATE,
    )
    assert (written_off.product_code, written_off.account_status) == ("1001", "0001")
    assert (written_off.principal_balance, written_off.past_due_principal) == (None, 0)
    assert (cancelled.account_status, cancelled.days_past_due) == ("0008", 0)
    assert cancelled.asDict().items() >= EMPTY_SCHEDULE_TOTALS.items()


def test_applies_custom_statement_rules(worked):
    rules = StatementRules(
        bands=(AgingBand(1, 1, "recent", "recent"), AgingBand(2, 90, "old", "old")),
        aging_scale=2,
        months=2,
        tax_factor=Decimal("1.085"),
        product_codes={},
        interest_needs_principal=False,
    )
    statements_by_loan = collect_by_key(build_all_statements(worked, rules), "loan_id")
    delinquent = statements_by_loan[101]
    assert (delinquent.recent, delinquent.old) == (Decimal("150.50"), Decimal("600.49"))
    assert (delinquent.due_m00, delinquent.due_m01) == (
        Decimal("161.14"),
        Decimal("201.09"),
    )
    assert "due_m02" not in delinquent
    assert delinquent.product_code == "1007"
    assert statements_by_loan[102].last_interest_date == date(2024, 4, 1)


def test_max_amounts_do_not_overflow(worked):
    max_amount = "9999999999.99"
    max_balance_loan = loan(
        101, principal_late=max_amount, principal_overdue=max_amount
    )
    write_tables(worked.folder, loans=[max_balance_loan])
    assert values(build_all_statements(worked), "principal_balance") == [
        2 * Decimal(max_amount)
    ]


def test_current_installment_and_late_count(worked):
    profile_df = build_delinquency_profile(
        worked["loans"], worked["installments"], TODAY
    )
    counts = collect_tuples(profile_df, "loan_id", "current_installment", "late_count")
    assert counts[:2] == [(101, 7, 4), (102, None, None)]


def test_rebooking_counts_regular_principal_twice(spark):
    payments = [
        make_payment(1, TODAY, principal_regular="10", principal_late="-15"),
        make_payment(2, TODAY, principal_regular="10", principal_late="-20"),
        make_payment(3, TODAY, principal_regular="10", principal_late=None),
    ]
    assert collect_tuples(get_latest_payments(frame(spark, "payments", payments))) == [
        (1, TODAY, None)
    ]


def test_lookups_return_only_open_loans(worked):
    loan_ids_df = frame(
        worked.spark, "payments", [{"loan_id": n} for n in (101, 101, 102, 7, None)]
    )
    assert values(statements.build_customer_statements(worked, 1), "loan_id") == [101]
    assert values(statements.build_customer_statements(worked, 2), "loan_id") == []
    assert values(statements.lookup_statements(worked, 101), "loan_id") == [101]
    assert values(statements.lookup_statements(worked, 102), "loan_id") == []
    assert values(statements.lookup_statements(worked, loan_ids_df), "loan_id") == [101]


@pytest.mark.parametrize(("listed", "broadcast"), [(1000, 1000), (0, 1000), (0, 0)])
def test_all_scoping_strategies_match_plain_filter(
    spark, awkward_data, listed, broadcast
):
    tables = LoanTables.of(ParquetLedger(spark, awkward_data))
    limits = {
        "spark.loanbook.maxListedIds": listed,
        "spark.loanbook.maxBroadcastIds": broadcast,
    }
    with settings(spark, limits):
        scoped_tables = restrict_to_scope(tables, spark.range(-2, 40).toDF("loan_id"))
    filtered_df = build_loan_statements(tables, TODAY).filter(
        "loan_id BETWEEN -2 AND 39"
    )
    assert (
        collect_tuples(build_loan_statements(scoped_tables, TODAY))
        == collect_tuples(filtered_df)
        != []
    )


@pytest.mark.parametrize(
    "closed",
    [control("S"), control("N "), control(None), control(business_date=None), []],
)
def test_portfolio_is_empty_unless_business_day_is_open(worked, closed):
    write_tables(worked.folder, control_values=closed)
    assert statements.build_portfolio_statements(worked).collect() == []


def test_snapshot_overwrites_same_date_except_during_day_close(worked, output):
    snapshot_table = Table(worked.spark, f"{output}/{TODAY}")
    statements.snapshot_portfolio(worked, output)
    write_tables(worked.folder, loans=[loan(106)])
    statements.snapshot_portfolio(worked, output)
    assert values(snapshot_table.read(), "loan_id") == [106]

    write_tables(worked.folder, control_values=control("S"))
    assert statements.snapshot_portfolio(worked, output).collect() == []
    assert values(snapshot_table.read(), "loan_id") == [106]


def test_upsert_replaces_whole_statements_and_is_idempotent(worked, output):
    store = statements.statement_store(worked.spark, output)
    store.replace(build_all_statements(worked).withColumn("as_of", day(YESTERDAY)))
    before = collect_by_key(store.read(), "loan_id")
    write_tables(worked.folder, loans=[loan(101, principal_late=None), loan(106)])

    merged = collect_by_key(
        statements.upsert_statements(store, build_all_statements(worked), TODAY),
        "loan_id",
    )
    after = collect_by_key(store.read(), "loan_id")
    assert [merged[n].merge_action for n in (101, 102, 106)] == [
        "updated",
        "kept",
        "inserted",
    ]
    assert (after[101].principal_balance, after[101].as_of) == (None, TODAY)
    assert after[102] == before[102]

    statements.upsert_statements(store, build_all_statements(worked), TODAY)
    assert collect_by_key(store.read(), "loan_id") == after


def test_partner_layout_has_expected_fields(worked):
    layout = PartnerLayout(lender="Ejemplo", source_system="CORE")
    now = datetime(2024, 6, 15, 9, 5, 7, 123456)
    record = (
        to_partner_layout(statements.build_portfolio_statements(worked), now, layout)
        .first()
        .asDict()
    )
    assert len(record) == 68
    month_columns = " ".join(f"PagoMes{month:02d}" for month in range(19))
    expected_columns = f"""
        FolioActualizacion SistemaOriginaActividad UsuarioOriginaActividad FechaHoraCreaRegistro
        NumeroPersonaElemento NumeroPersonaElementoEjemplo NivenAcumulado Segmento OrigenProducto
        IdProducto Negocio Cuenta Serie NumeroTienda TipoCuenta GrupoTasa PlazoMaximo
        IdentificadorEjemplo CuentaEjemplo SerieCuentaEjemplo NumeroSucursalEjemplo
        TipoCuentaEjemplo EstatusCuenta LimiteCredito PorcentajeLimiteDisponible CapacidadPago
        CapacidadDisponible CapacidadPagoProductoFinanciero CapacidadPagoPFUsado MotoParaDisponer
        SaldoCuenta VencidoCapital VencidoCapital30Dias VencidoCapital60Dias VencidoCapital90Dias
        VencidoCapitalMas90Dias SaldoInteresFinanciero InteresMoratorio DiasVencido {month_columns}
        NumeroTransaccion IdParcialidad FechaUltimoPagoCapital FechaUltimoPagoInteres
        FechaPrimerIncumplimiento PrestamoId FolioArchivoMaestro FechaHoraDatos Rfc Curp
    """
    assert list(record) == expected_columns.split()
    expected_values = {
        "SistemaOriginaActividad": "CORE",
        "OrigenProducto": "EJEMPLO",
        "IdentificadorEjemplo": "1",
        "CuentaEjemplo": "101",
        "PrestamoId": "101",
        "VencidoCapitalMas90Dias": 400,
        "PagoMes18": 300,
        "FechaHoraDatos": "2024-06-15 09:05:07.000000",
    }
    assert record.items() >= expected_values.items()


def test_exported_messages_round_trip_and_overwrite_previous_export(worked, output):
    statements_df = build_all_statements(worked)
    statements.export_messages(statements_df, output, datetime(2024, 6, 15, 8))
    messages = collect_by_key(
        statements.export_messages(statements_df, output, EVENING), "message_key"
    )
    feed = collect_by_key(to_partner_layout(statements_df, EVENING), "PrestamoId")

    assert messages.keys() == feed.keys() == {"101", "102", "103", "104"}
    for key, row in feed.items():
        parsed = json.loads(messages[key].payload, parse_float=Decimal)
        assert list(parsed) == list(row.asDict())
        assert list(parsed.values()) == [
            str(v) if isinstance(v, date) else v for v in row
        ]

    files = Path(Table(worked.spark, output).log.latest_path()).glob("part-*")
    lines = [
        line for path in files for line in path.read_text(encoding="utf-8").splitlines()
    ]
    assert sorted(lines) == sorted(
        f"{key}\t{row.payload}" for key, row in messages.items()
    )
