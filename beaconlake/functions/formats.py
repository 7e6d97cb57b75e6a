"""Strict parsers for the string formats of the public interface.

Parsers return null for malformed input rather than failing the job, and never trim whitespace.
"""

from pyspark.sql import Column
from pyspark.sql.functions import translate, when

# The published ID, date and time formats. Year 0000 is not a valid calendar year.
UUID_PATTERN = r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}"
DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
TIME_PATTERN = r"[0-2]\d:[0-5]\d:[0-5]\d(?:\.\d\d\d)?"


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_uuid(text: Column) -> Column:
    """Return whether ``text`` is 8-4-4-4-12 hex digits (case-insensitive); null for null input."""
    return matches_fully(text, UUID_PATTERN)


def canonical_uuid(text: Column) -> Column:
    """Normalize a UUID to lowercase, the form in which ad IDs are stored."""
    return when(is_uuid(text), translate(text, "ABCDEF", "abcdef"))


def strict_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.SSS]``. The regex validates the format, the cast the value."""
    return when(
        matches_fully(text, f"{DATE_PATTERN} {TIME_PATTERN}"),
        text.try_cast("timestamp"),
    )


def strict_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return when(matches_fully(text, DATE_PATTERN), text.try_cast("date"))


def strict_integer(text: Column) -> Column:
    """Parse an optionally signed decimal integer that fits in 64 bits."""
    return when(matches_fully(text, "[+-]?[0-9]+"), text.try_cast("bigint"))


def partition_number(text: Column) -> Column:
    """Parse a partition value of one to four digits, so ``06`` and ``6`` are the same month."""
    return when(matches_fully(text, "[0-9]{1,4}"), text.try_cast("int"))


def parse_partition_int(text: Column) -> Column:
    """Parse a digits-only partition value with any number of leading zeros."""
    return when(matches_fully(text, "[0-9]+"), text.try_cast("int"))


def is_malformed(field: str, text: Column) -> Column:
    """Return whether an event's ``field`` is present but malformed. The result is never null."""
    well_formed = (
        strict_timestamp(text).isNotNull() if field == "occurred_at" else is_uuid(text)
    )
    return text.isNotNull() & ~well_formed
