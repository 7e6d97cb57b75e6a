"""Detect direct identifiers (PII) in text: e-mail addresses, IP addresses, card and phone numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from beaconlake.functions.expressions import array_sum, let
from beaconlake.llm.spans import find_matches
from beaconlake.llm.words import lower_ascii

# Java's regex engine recurses on each repetition of a group and retries from every character of a
# run. Possessive quantifiers and lookbehinds find the same matches in linear time on very long runs.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IDENTIFIER_KINDS = tuple(_PATTERNS)


def find_identifiers(text: Column) -> Column:
    """Return identifiers as ``array<struct<kind, start, end, entity>>``, ordered by kind and start.

    Each kind is matched independently, so spans of different kinds may overlap. Matches that fail
    validation are dropped entirely. ``entity`` is a hash of the normalised identifier, so it does
    not depend on formatting. Null text returns an empty array.
    """
    identifiers = concat(*(_find_by_kind(kind, text) for kind in IDENTIFIER_KINDS))
    return when(text.rlike("[0-9@]"), identifiers).otherwise(array())


def _find_by_kind(kind: str, text: Column) -> Column:
    def build_span(match: Column) -> Column:
        normalized = (
            _extract_digits(match.value)
            if kind in ("card", "phone")
            else lower_ascii(match.value)
        )
        return struct(
            lit(kind).alias("kind"),
            match.start.alias("start"),
            match.end.alias("end"),
            xxhash64(lit(kind), normalized).alias("entity"),
        )

    valid_matches = F.filter(
        find_matches(text, _PATTERNS[kind]), lambda match: _is_valid(kind, match.value)
    )
    return transform(valid_matches, build_span)


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)
    if kind == "card":
        return let(
            _extract_digits(value),
            lambda digits: when(length(digits).between(13, 19), _passes_luhn(digits)),
        )
    if kind == "phone":
        return length(_extract_digits(value)).between(9, 15)
    return lit(True)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def to_checksum_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = regexp_extract_all(reverse(digits), lit("."), 0)
    return array_sum(transform(reversed_digits, to_checksum_term)) % 10 == 0
