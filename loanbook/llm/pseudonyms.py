"""Format-preserving pseudonymization of PII such as identifiers, dates and email addresses.

Candidates are matched by regex, validated, and mapped through a keyed permutation of the valid
values of that format. Equal values get the same pseudonym in every document regardless of
punctuation, and distinct values never collide. No mapping table or shuffle is needed.
"""

import re
from collections.abc import Iterable
from datetime import date, timedelta
from string import ascii_lowercase, digits

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, struct

from loanbook.llm.feistel import FeistelCipher

_SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
)
_RESULT_ARROW_TYPE = pa.struct(
    {"text": pa.binary(), "spans": pa.list_(_SPAN_ARROW_TYPE)}
)
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for US social security numbers.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)


def pseudonymize(docs: DataFrame, key: bytes, restore: bool = False) -> DataFrame:
    """Pseudonymize the PII in ``text``, or reverse this with ``restore`` and the same key.

    Covers payment cards and IBANs, whose check digits stay valid; US social security numbers; phone
    numbers; IPv4 addresses; dates from 1900 to 2099; and the local part of email addresses. Values
    that fail validation are left unchanged, and text length is preserved.

    Returns all rows and columns of ``docs`` with the updated ``text`` and ``pseudonyms``, a list of
    ``(kind, start, end)`` character spans that overwrites any existing column of that name. Null
    and empty texts are unchanged and get an empty list. Long texts are not truncated. Rows are
    processed independently, so ids may be null or duplicated. Empty input gives an empty result.
    """
    result = col("pseudonyms")
    pseudonymized_df = docs.withColumn(
        "pseudonyms", pseudonymize_text(col("text"), key, restore)
    )
    return pseudonymized_df.withColumns(
        {"text": result.text, "pseudonyms": result.spans}
    )


def pseudonymize_text(text: Column, key: bytes, restore: bool = False) -> Column:
    """Pseudonymize one column, returning a struct of the updated ``text`` and its ``spans``."""
    if not key:
        raise ValueError("the key must not be empty")
    cipher = FeistelCipher(key, inverse=restore)

    @arrow_udf(f"struct<text:binary,spans:{_SPANS_TYPE}>")
    def replace(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_replace_pii(content.as_py(), cipher) for content in texts],
            _RESULT_ARROW_TYPE,
        )

    result = replace(text.cast("binary"))
    new_text = coalesce(result.text.cast("string"), text)
    return struct(new_text.alias("text"), result.spans.alias("spans"))


def _replace_pii(
    content: bytes | None, cipher: FeistelCipher
) -> tuple[bytes | None, list[tuple]]:
    """Return the updated text and its spans. Unchanged text is None to avoid sending it to the JVM."""
    if not content or not _PREFILTER_REGEX.search(content):
        return None, []
    text = content.decode(errors="surrogateescape")
    parts, spans, last_end, search_pos = [], [], 0, 0
    while match := _CANDIDATE_REGEX.search(text, search_pos):
        pseudonym = _PII_FORMATS[match.lastgroup][1](match[0], cipher)
        if pseudonym is None:
            search_pos = match.start() + 1
            continue
        parts += [text[last_end : match.start()], pseudonym]
        last_end = search_pos = match.start() + len(pseudonym)
        spans.append((match.lastgroup, match.start(), last_end))
    if not spans:
        return None, []
    return "".join([*parts, text[last_end:]]).encode(errors="surrogateescape"), spans


def _extract_digits(value: str) -> str:
    return "".join(filter(digits.__contains__, value))


def _replace_digits(value: str, replacements: Iterable[str]) -> str:
    """Replace the digits of ``value`` in order, preserving all other characters."""
    replacement_iter = iter(replacements)
    return "".join(next(replacement_iter) if char in digits else char for char in value)


def _permute_digits(number: str, cipher: FeistelCipher, tweak: str) -> str:
    return "".join(cipher.permute_symbols(number, [digits] * len(number), tweak))


def _luhn_check_digit(payload: str) -> str:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in payload[::-2])
    return str(-(doubled_sum + sum(map(int, payload[-2::-2]))) % 10)


def _pseudonymize_card(value: str, cipher: FeistelCipher) -> str | None:
    number = _extract_digits(value)
    if number[-1] != _luhn_check_digit(number[:-1]):
        return None
    payload = number[0] + _permute_digits(number[1:-1], cipher, f"card{number[0]}")
    return _replace_digits(value, payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    as_number = "".join(
        str(int(char, 36)) for char in account.replace(" ", "") + country
    )
    return f"{98 - int(as_number) * 100 % 97:02d}"


def _pseudonymize_iban(value: str, cipher: FeistelCipher) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if check_digits != _iban_check_digits(country, account):
        # A short word or number after a spaced IBAN can match as an extra group; retry without it.
        return (
            _pseudonymize_iban(value.rpartition(" ")[0], cipher)
            if value.count(" ") > 3
            else None
        )
    account = _replace_digits(
        account, _permute_digits(_extract_digits(account), cipher, f"iban{country}")
    )
    return country + _iban_check_digits(country, account) + account


def _pseudonymize_ssn(value: str, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if not all(part in valid for part, valid in zip(parts, _SSN_PARTS, strict=True)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *cipher.permute_symbols(parts, _SSN_PARTS, "ssn")
    )


def _pseudonymize_phone(value: str, cipher: FeistelCipher) -> str | None:
    number = _extract_digits(value)
    if value.startswith("+") and not number.startswith("1"):
        prefix = number[:2]
        alphabets = [digits] * (len(number) - 2)
        tweak = f"phone{number[:2]}"
    else:
        prefix = number[:-10]
        alphabets = [digits] * 10
        tweak = "phone1"
        # A North American area code or exchange is valid only if it starts with 2 to 9.
        for index in (-10, -7):
            alphabets[index] = digits[:2] if number[index] in digits[:2] else digits[2:]
    permuted = cipher.permute_symbols(number[len(prefix) :], alphabets, tweak)
    return _replace_digits(value, [*prefix, *permuted])


def _pseudonymize_ip_address(value: str, cipher: FeistelCipher) -> str | None:
    octets = [int(octet) for octet in value.split(".")]
    alphabets = [_OCTETS_BY_WIDTH[len(octet)] for octet in value.split(".")]
    if not all(octet in valid for octet, valid in zip(octets, alphabets, strict=True)):
        return None
    return ".".join(
        map(str, cipher.permute_symbols(octets, alphabets, f"ip{alphabets}"))
    )


def _pseudonymize_date(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a date in YYYY-MM-DD, DD.MM.YYYY or MM/DD/YYYY format.

    A date that can only be parsed as DD/MM/YYYY must remain unambiguously day-first. It is permuted
    among such dates only, so its pseudonym may differ from that of the same date in other formats.
    """
    separator = next(char for char in value if char not in digits)
    field_order = {"-": "Ymd", ".": "dmY", "/": "mdY"}[separator]
    parts = dict(zip(field_order, map(int, value.split(separator)), strict=True))
    is_day_first = separator == "/" and parts["m"] > 12
    if is_day_first:
        field_order, parts["d"], parts["m"] = "dmY", parts["m"], parts["d"]
    try:
        day_offset = (date(parts["Y"], parts["m"], parts["d"]) - _FIRST_DAY).days
    except ValueError:
        return None

    def preserves_field_order(day_offset: int) -> bool:
        return not is_day_first or (_FIRST_DAY + timedelta(day_offset)).day > 12

    day_offset = cipher.permute(
        day_offset, (_LAST_DAY - _FIRST_DAY).days + 1, "date", preserves_field_order
    )
    return (_FIRST_DAY + timedelta(day_offset)).strftime(
        separator.join(f"%{f}" for f in field_order)
    )


def _pseudonymize_email(value: str, cipher: FeistelCipher) -> str | None:
    local_part, _, domain = value.partition("@")
    lowercased = local_part.lower()
    alphabets = [
        next(a for a in (ascii_lowercase, digits, s) if s in a) for s in lowercased
    ]
    permuted = cipher.permute_symbols(lowercased, alphabets, f"email{domain.lower()}")
    case_restored = (
        new.upper() if old.isupper() else new for old, new in zip(local_part, permuted)
    )
    return f"{''.join(case_restored)}@{domain}"


# Maps each PII kind to its regex and a function that returns a pseudonym, or None if invalid.
_PII_FORMATS = {
    "email": (
        r"[\w.%+-]{1,64}+@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,63}",
        _pseudonymize_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7} [A-Z\d]{1,4})",
        _pseudonymize_iban,
    ),
    "card": (
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "date": (
        r"(?:19|20)\d\d-\d\d-\d\d|(?:\d\d\.\d\d\.|\d\d/\d\d/)(?:19|20)\d\d",
        _pseudonymize_date,
    ),
    "ip_address": (
        r"(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}(?!\.\d)",
        _pseudonymize_ip_address,
    ),
    "phone": (
        r"(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}"
        r"|\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
        r"|\+[2-9](?:[ .-]?\d){7,14}",
        _pseudonymize_phone,
    ),
}
_PII_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, (pattern, _) in _PII_FORMATS.items()
)
_CANDIDATE_REGEX = re.compile(
    rf"(?<!\w)(?:{_PII_PATTERN})(?:(?!\w)|(?=T\d\d:))", re.ASCII
)
_PREFILTER_REGEX = re.compile(rb"[0-9@]")
