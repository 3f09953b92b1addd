"""Strict parsing of JSON objects.

``from_json`` ignores trailing text and cannot distinguish a missing key from a null or ``85`` from
``"85"``, while ``parse_json`` rejects duplicate keys. Each object is therefore parsed with a single
``from_json`` call, and the other functions resolve these ambiguities for the few affected rows.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmscope.functions.binding import bind_once
from firmscope.functions.cells import truncate_to_int
from firmscope.functions.text import SPACE

_CORRUPT = "_corrupt"
_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT,
}
_STRING = r'"(?:[^"\\\x00-\x1f]+|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_FRACTION = (
    r"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=\s*+[,\]}])"
)
# Captures the text before the next float outside a string, its mantissa without trailing zeros, and its exponent.
_NEXT_FRACTION = (
    rf'\G((?:{_STRING}|[^"\[:,]++|[\[:,](?!\s*+{_FRACTION}))*+[\[:,]\s*+)(?={_FRACTION})'
    r"(-?[0-9]++(?:\.[0-9](?:0*+[1-9])*+)?)0*+((?:[eE][+-]?[0-9]++)?)"
)
_INTEGER_TEXT = rf"^{SPACE}*+([+-]?[0-9]++(?:_[0-9]++)*+){SPACE}*+\z"


def parse_fields(text: Column, names: Iterable[str]) -> Column:
    """Parse the named top-level keys into a struct. Validate the result with ``is_object``.

    Duplicate keys keep their last value. Strings are decoded, and other values become compact JSON
    with no loss of numeric precision. Both a JSON null and a missing key yield null.
    """
    names = (*names, _CORRUPT)
    # Parsing floats as doubles would lose precision, so encode them as sentinel-delimited strings.
    sentinel = F.concat(F.lit("#"), F.hex(F.xxhash64(text)), F.lit("#"))
    prefix = F.concat(F.lit('"'), sentinel)
    suffix = F.concat(sentinel, F.lit('"'))
    encoded = F.regexp_replace(
        text,
        F.lit(_NEXT_FRACTION),
        F.concat(F.lit("$1"), prefix, F.lit("$2$3"), suffix),
    )

    def strip_sentinels(fields: Column) -> Column:
        values = [
            reduce(F.replace, (prefix, suffix, sentinel), fields[name]).alias(name)
            for name in names
        ]
        return F.when(fields.isNotNull(), F.struct(*values))

    may_contain_float = text.rlike(rf"[\[:,]\s*+{_FRACTION}")
    return F.when(
        may_contain_float, bind_once(_parse_json(encoded, names), strip_sentinels)
    ).otherwise(_parse_json(text, names))


def _parse_json(text: Column, names: Iterable[str]) -> Column:
    return F.from_json(text, ", ".join(f"{name} string" for name in names), _STRICT)


def is_object(text: Column, fields: Column) -> Column:
    """Return whether ``text`` is exactly one valid JSON object, given its ``parse_fields`` result."""
    # There can be no trailing text if the first closing brace is the last byte.
    is_flat = F.octet_length(F.substring_index(text, "}", 1)) + 1 == F.octet_length(
        text
    )
    # Otherwise, wrap the text in an array and check that the next element is an appended sentinel.
    # The sentinel is the text's own hash, which the text cannot contain.
    sentinel = F.xxhash64(text).cast("string")
    next_item = F.get_json_object(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")), "$[1]"
    )
    return (
        F.when(fields.isNull() | fields[_CORRUPT].isNotNull(), False)
        .when(is_flat, True)
        .otherwise(next_item.eqNullSafe(sentinel))
    )


def has_key(valid_json: Column, name: str) -> Column:
    """Return whether the object has the top-level key, even if its value is null."""
    return F.array_contains(F.json_object_keys(valid_json), name)


def is_string_field(valid_json: Column, fields: Column, name: str) -> Column:
    """Return whether a parsed field was a JSON string. Reparse only if the value itself looks like JSON."""
    value = fields[name]
    was_string = _parse_json(json_skeleton(valid_json), [name, _CORRUPT])[name] == ""
    return F.when(value.rlike(r'^(?:[-0-9\[{"]|true|false)'), was_string).otherwise(
        value.isNotNull()
    )


def json_skeleton(text: Column) -> Column:
    """Replace string values with empty strings. The result is valid JSON if and only if the input is."""
    return F.regexp_replace(text, rf'\G((?:[^"]+|{_STRING}\s*:)*+){_STRING}', '$1""')


def key_types(valid_skeleton: Column) -> Column:
    """Return the ``key`` and JSON ``type`` name of each member of a ``json_skeleton``, in order."""

    def to_key_type(entry: Column) -> Column:
        value = entry["value"]
        type_name = (
            F.when(value.isNull(), "null")
            .when(value == "", "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )
        return F.struct(entry["key"].alias("key"), type_name.alias("type"))

    return F.transform(
        F.map_entries(F.from_json(valid_skeleton, "map<string,string>", _STRICT)),
        to_key_type,
    )


def strict_int(value: Column, is_string: Column) -> Column:
    """Convert a parsed field to a 64-bit integer, or null if it cannot be converted.

    Numbers are truncated toward zero and booleans map to 1 and 0. Strings must be integer literals, so
    ``85.7`` yields 85 but ``"85.7"`` yields null. ``is_string`` is not evaluated for plain digits.
    """
    integer_text = F.translate(F.regexp_extract(value, _INTEGER_TEXT, 1), "_", "")
    return (
        F.when(value.isNull() | value.rlike(r"^-?[0-9]++\z"), value.try_cast("bigint"))
        .when(is_string, integer_text.try_cast("bigint"))
        .when(value.isin("true", "false"), (value == "true").cast("bigint"))
        .otherwise(truncate_to_int(value))
    )
