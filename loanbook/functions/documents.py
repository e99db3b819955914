"""JSON serialization of rows and strict parsing of JSON documents."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    to_json,
    xxhash64,
)

_NUMBER_PREFIX_PATTERN = r'(?s)\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
_NUMBER_PATTERN = r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def to_json_document(columns: Sequence[str]) -> Column:
    """Serialize the columns as a single-line JSON object, including null fields."""
    return to_json(struct(*columns), _LOSSLESS_JSON_OPTIONS)


def parse_json_fields(document: Column) -> Column:
    """Parse exactly one complete JSON object into a string map, returning null for other input.

    By default, ``from_json`` is too permissive for validation in two ways. It parses numbers as
    doubles, losing their original formatting, so numbers are quoted first. It also ignores content
    after the first value, so the document is wrapped in an array that must end with a sentinel.
    The sentinel contains the document's hash, so the document cannot forge it.
    """
    quoted = regexp_replace(
        document, _NUMBER_PREFIX_PATTERN + _NUMBER_PATTERN, '$1"$2"'
    )
    sentinel = xxhash64(document).cast("string")
    wrapped = concat(lit("["), quoted, lit(',{"end":"'), sentinel, lit('"}]'))
    parsed = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    validated = F.filter(
        array(parsed), lambda objects: get(objects, 1)["end"] == sentinel
    )
    return get(get(validated, 0), 0)
