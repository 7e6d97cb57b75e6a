"""Strict, standards-compliant JSON parsing that preserves value types.

``from_json`` is fast but too lenient for validation: it ignores anything after the first value,
and a number parsed as text is indistinguishable from a string. Both problems are solved by
prefixing every string with a marker (a space) before parsing. In this module, a *value* is a
string column holding the marker plus a decoded string, the JSON text of any other type, or null
for JSON null. An *object* is a map from marker-prefixed keys to such values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    substr,
    transform,
    transform_values,
    when,
)

from beaconlake.functions.expressions import first_matching_label, let
from beaconlake.functions.formats import matches_fully

_STRING_MARKER = " "
_OBJECT_TYPE = "map<string,string>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value, ignoring surrounding whitespace."""
    return get(_parse_with_sentinel(text, "string"), 1).eqNullSafe('{"end":[]}')


def parse_object(text: Column, value_type: str = "string") -> Column:
    """Parse ``text`` as a single JSON object with ``value_type`` values, or return null."""

    def extract_single_object(values: Column) -> Column:
        return when(get(values, 1)["end"].isNotNull(), get(values, 0))

    parsed = let(
        _parse_with_sentinel(text, f"map<string,{value_type}>"), extract_single_object
    )
    return when(text.contains("{"), parsed)


def parse_batches(text: Column) -> Column:
    """Parse ``text`` as a single JSON object whose members are arrays of objects.

    Non-array members and non-object elements become null. Only input containing one of these
    falls back to a second, level-by-level parse.
    """
    fallback = transform_values(
        parse_object(text), lambda _, value: transform(elements(value), members)
    )
    return coalesce(parse_object(text, f"array<{_OBJECT_TYPE}>"), fallback)


def get_member(json_object: Column, name: Column | str) -> Column:
    """Return the value of an object member. Names are case-sensitive."""
    return json_object[concat(lit(_STRING_MARKER), lit(name))]


def members(value: Column) -> Column:
    """Parse a JSON object into a map, or return null for any other type."""
    return from_json(when(value.startswith("{"), value), _OBJECT_TYPE)


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return from_json(when(value.startswith("["), value), "array<string>")


def kind(value: Column) -> Column:
    """Return ``array``, ``boolean``, ``number``, ``object`` or ``string``; null for JSON null."""
    return first_matching_label(
        [
            ("string", value.startswith(_STRING_MARKER)),
            ("object", value.startswith("{")),
            ("array", value.startswith("[")),
            ("boolean", value.isin("true", "false")),
            ("number", value.isNotNull()),
        ]
    )


def string(value: Column) -> Column:
    """Return a decoded JSON string or member name, or null for any other type."""
    return when(
        value.startswith(_STRING_MARKER), substr(value, lit(len(_STRING_MARKER) + 1))
    )


def number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type, including numeric strings."""
    # The parser renders a number that overflows a double as "Infinity", including the quotes.
    return when(kind(value) == "number", replace(value, lit('"')).try_cast("double"))


def string_or_integer(value: Column) -> Column:
    """Return a string, or the text of a number with no fraction or exponent; otherwise null."""
    return coalesce(string(value), when(matches_fully(value, "-?[0-9]+"), value))


def as_text(value: Column) -> Column:
    """Return a decoded string, or compact JSON for any other type."""
    unmarked = regexp_replace(value, rf'"{_STRING_MARKER}((?:[^"\\]++|\\.)*+")', '"$1')
    return coalesce(string(value), unmarked)


def _parse_with_sentinel(text: Column, value_type: str) -> Column:
    """Parse ``text`` wrapped in an array with a trailing sentinel; return null on any error.

    The sentinel is the second element only if ``text`` is a single value. Its key has no string
    marker, so the input cannot spoof it.
    """
    wrapped = concat(lit('{"values":['), _mark_strings(text), lit(',{"end":[]}]}'))
    parsed = from_json(
        wrapped, f"values array<{value_type}>, broken string", _STRICT_JSON_OPTIONS
    )
    return let(parsed, lambda result: when(result["broken"].isNull(), result["values"]))


def _mark_strings(text: Column) -> Column:
    """Prefix every JSON string with the marker.

    Escaped backslashes and quotes are first rewritten as Unicode escapes, so every remaining
    quote is a string delimiter. A marker after a closing quote is harmless whitespace.
    """
    for char in '\\"':
        text = replace(text, lit(f"\\{char}"), lit(f"\\u{ord(char):04x}"))
    return replace(text, lit('"'), lit('"' + _STRING_MARKER))
