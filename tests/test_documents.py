"""Tests for sent-document validation, using synthetic and deliberately corrupted documents."""

from decimal import Decimal

from loanbook.jobs.exports import validate_sent_documents
from loanbook.sources.tables import Table
from tests.helpers import frame, collect_by_key


def document(**overrides):
    """Build a JSON document from raw JSON field values, omitting fields set to None."""
    fields = {
        "PrestamoId": '"7"',
        "EstatusCuenta": '"0001"',
        "SaldoCuenta": "28176254.60",
        "VencidoCapital": '"-0.5"',
        "DiasVencido": "-3",
    } | overrides
    return (
        "{"
        + ", ".join(
            f'"{name}": {raw_value}' for name, raw_value in fields.items() if raw_value
        )
        + "}"
    )


DOCUMENTS = {
    "valid": [
        document(),
        f" \n{document()}\t ",
        document(SaldoCuenta="null"),
        document(SaldoCuenta="9999999999.99", DiasVencido='"999999999"'),
        document(
            Nota='"a \\"quoted\\" 1e5, {and} more\\\\"',
            Extra='{"DiasVencido": [1.5, null]}',
        ),
        document(Nota='"' + 'long \\"text\\" ' * 50_000 + '"'),
    ],
    "empty": [None, ""],
    "malformed": [
        " ",
        "null",
        "17",
        '"text"',
        f"[{document()}]",
        document()[:-1],
        document() + "x",
        document() + document(),
        document() + "," + document(),
        document() + "]",
        document()[:-1] + ",}",
        document().replace('"', "'"),
        document(DiasVencido="007"),
        document(SaldoCuenta="NaN"),
        document(SaldoCuenta="1."),
        document()[:-1] + ", 5: 1}",
        '{"Nota": "' + 'cut \\"off\\" ' * 50_000,
    ],
    "missing_field": [
        "{}",
        document(SaldoCuenta=None),
        document(PrestamoId="null"),
        document(DiasVencido=None, diasvencido="1"),
        document(VencidoCapital="null", SaldoCuenta='"n/d"'),
    ],
    "bad_value": [
        document(SaldoCuenta="1e3"),
        document(SaldoCuenta="1.500"),
        document(SaldoCuenta="12345678901"),
        document(SaldoCuenta='""'),
        document(SaldoCuenta="null", VencidoCapital="true"),
        document(VencidoCapital='"1\\n"'),
        document(VencidoCapital="[1]"),
        document(DiasVencido="1.0"),
        document(DiasVencido="1234567890"),
    ],
}


def deliveries(spark, payloads, object_key=7):
    rows = [
        {
            "delivery_id": delivery_id,
            "object_key": object_key,
            "original_request": payload,
        }
        for delivery_id, payload in enumerate(payloads)
    ]
    return frame(spark, "deliveries", rows + rows[:3])


def test_reports_first_error_and_quarantines_invalid_documents(spark, output):
    cases = [
        (verdict, payload)
        for verdict, payloads in DOCUMENTS.items()
        for payload in payloads
    ]
    deliveries_df = deliveries(spark, [payload for _, payload in cases])
    results = collect_by_key(
        validate_sent_documents(deliveries_df, output), "delivery_id"
    )
    assert [results[n].verdict for n in range(len(cases))] == [
        verdict for verdict, _ in cases
    ]

    quarantined = collect_by_key(
        Table(spark, f"{output}/quarantine").read(), "delivery_id"
    )
    invalid_cases = {
        delivery_id: case
        for delivery_id, case in enumerate(cases)
        if case[0] != "valid"
    }
    assert {
        n: (row.verdict, row.original_request) for n, row in quarantined.items()
    } == invalid_cases
    assert {results[delivery_id][3:] for delivery_id in invalid_cases} == {(None,) * 5}


def test_parses_amounts_exactly_and_compares_id_as_string(spark, output):
    payloads = [document(), document(PrestamoId="7"), document(PrestamoId='"07"')]
    results = collect_by_key(
        validate_sent_documents(deliveries(spark, payloads), output), "delivery_id"
    )
    assert results[0][3:7] == ("0001", Decimal("28176254.60"), Decimal("-0.50"), -3)
    assert [results[delivery_id].key_matches for delivery_id in range(3)] == [
        True,
        True,
        False,
    ]
