"""Tests for format-preserving pseudonymization. All keys, numbers and addresses are synthetic."""

import re
from datetime import date, datetime

import pytest

from loanbook.llm import queries
from loanbook.llm.feistel import FeistelCipher
from loanbook.llm.pseudonyms import pseudonymize
from tests.helpers import collect_by_key, read_table, settings, collect_tuples
from tests.llm.corpora import documents, generate_text

SECRET_KEY = b"test key"
VALID_IDENTIFIERS = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "BE68 5390 0754 7034": "iban",
    "219-09-9999": "ssn",
    "+1 (212) 555-0142": "phone",
    "+1 (012) 555-0142": "phone",
    "212.555.0142": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip_address",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "29/02/1984": "date",
    "Jo.Doe81@mail.example.com": "email",
}
INVALID_IDENTIFIERS = (
    "4111111111111112, DE00370400440532013000, 666-09-9999, 192.0.2.256, 1.2.3.4.5, 1983-02-29, "
    "13/13/1984, version 2.0, ab4111111111111111, 123456, a@b, ٤١١١١١١١١١١١١١١١"
)


def pseudonymize_texts(spark, texts, key=SECRET_KEY):
    rows_by_id = collect_by_key(
        pseudonymize(documents(spark, list(enumerate(texts))), key), "doc_id"
    )
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


def get_format_mask(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(card):
    return (
        sum(sum(divmod(int(d) << (i % 2), 10)) for i, d in enumerate(card[::-1])) % 10
        == 0
    )


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_cipher_is_invertible_permutation(size):
    permuted = [
        FeistelCipher(SECRET_KEY).permute(value, size, "t") for value in range(size)
    ]
    assert sorted(permuted) == list(range(size))
    assert [
        FeistelCipher(SECRET_KEY, inverse=True).permute(v, size, "t") for v in permuted
    ] == list(range(size))


def test_pseudonyms_are_valid_consistent_and_format_preserving(spark):
    rows = pseudonymize_texts(
        spark, [f"é ({value}) 12 more" for value in VALID_IDENTIFIERS]
    )
    pseudonyms = {}
    for (value, kind), row in zip(VALID_IDENTIFIERS.items(), rows, strict=True):
        assert list(map(tuple, row.pseudonyms)) == [(kind, 3, 3 + len(value))]
        pseudonyms[value] = row.text.removeprefix("é (").removesuffix(") 12 more")
        assert pseudonyms[value] != value and get_format_mask(
            pseudonyms[value]
        ) == get_format_mask(value)

    card = pseudonyms["4111111111111111"]
    assert passes_luhn(card)
    assert digits(pseudonyms["4111 1111 1111 1111"]) == card
    iban = pseudonyms["DE89370400440532013000"]
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1
    assert digits(pseudonyms["+1 (212) 555-0142"]) == "1" + digits(
        pseudonyms["212.555.0142"]
    )
    expected_date = date.fromisoformat(pseudonyms["1984-02-29"])
    assert (
        datetime.strptime(pseudonyms["29.02.1984"], "%d.%m.%Y").date() == expected_date
    )
    assert (
        datetime.strptime(pseudonyms["02/29/1984"], "%m/%d/%Y").date() == expected_date
    )


def test_restore_requires_same_key(spark):
    text = " and ".join(
        [
            *VALID_IDENTIFIERS,
            "BE68 5390 0754 7034 EUR",
            "2001-02-03T04:05",
            INVALID_IDENTIFIERS,
        ]
    )
    pseudonymized_df = pseudonymize(documents(spark, [(1, text)]), SECRET_KEY)
    assert len(pseudonymized_df.first().pseudonyms) == len(VALID_IDENTIFIERS) + 2
    assert pseudonymize(pseudonymized_df, SECRET_KEY, restore=True).first().text == text
    assert (
        pseudonymize(pseudonymized_df, b"other key", restore=True).first().text != text
    )


def test_edge_case_rows(spark):
    long_text = generate_text("long", 50_000)
    non_pii_texts = [None, "", INVALID_IDENTIFIERS, "7" * 100_000, "a" * 100_000 + "@"]
    *non_pii_rows, ip_row = pseudonymize_texts(
        spark, [*non_pii_texts, f"{long_text} 192.0.2.17"]
    )
    assert [(row.text, row.pseudonyms) for row in non_pii_rows] == [
        (text, []) for text in non_pii_texts
    ]
    assert ip_row.text.startswith(long_text) and not ip_row.text.endswith("192.0.2.17")

    docs = documents(spark, [(None, "192.0.2.17", None)] * 2)
    result_df = pseudonymize(docs.withColumn("pseudonyms", docs.source), SECRET_KEY)
    assert result_df.columns == [*docs.columns, "pseudonyms"]
    assert (
        collect_tuples(result_df, "doc_id", "text") == [(None, ip_row.text[-10:])] * 2
    )
    assert pseudonymize(documents(spark, []), SECRET_KEY).collect() == []


def test_named_query_on_sample_data(spark, sample_data):
    with settings(spark, {"spark.loanbook.pseudonymSecret": SECRET_KEY.decode()}):
        rows_by_id = collect_by_key(
            queries.pseudonymized_documents(spark, sample_data), "doc_id"
        )
    pii_pattern = re.compile(
        r"\S+@\S+|\+1 \(\d+\) [\d-]+|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    for row in read_table(sample_data, "documents"):
        matches, output_row = (
            pii_pattern.findall(row["text"]),
            rows_by_id[row["doc_id"]],
        )
        invalid_cards = [
            value for value in matches if value.isdigit() and not passes_luhn(value)
        ]
        assert output_row.n_pseudonyms == len(matches) - len(invalid_cards)
        assert [value for value in matches if value in output_row.text] == invalid_cards
        assert pii_pattern.sub("", output_row.text) == pii_pattern.sub("", row["text"])


def test_warns_when_secret_is_missing(spark, sample_data):
    with pytest.warns(UserWarning, match="anyone can undo"):
        queries.pseudonymized_documents(spark, sample_data)
