"""Compact binary encoding of IDs to reduce shuffle size.

The published ID format is a 36-character UUID, which shuffle compression can't shrink. A lowercase
UUID packs into 16 bytes. Any other string keeps its bytes, plus a prefix byte if it has 16 or more.
The encoding is lossless, and packed values are equal if and only if the original strings are.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    lower,
    octet_length,
    replace,
    substr,
    substring,
    unhex,
    when,
)
from pyspark.sql.types import StringType

from beaconlake.functions.formats import matches_fully

_UUID_BYTES = 16
# The 1-based byte offset and byte length of each group of hex digits.
_UUID_GROUPS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))
_LOWER_CASE_UUID = "-".join(f"[0-9a-f]{{{2 * size}}}" for _, size in _UUID_GROUPS)


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, which are eligible for packing."""
    return [field.name for field in df.schema if field.dataType == StringType()]


def pack_ids(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Encode the given string columns as packed binary, preserving nulls."""
    return df.withColumns({name: _pack_id(col(name)) for name in columns})


def unpack_ids(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Decode columns packed by ``pack_ids`` back to their original strings."""
    return df.withColumns({name: _unpack_id(col(name)) for name in columns})


def _pack_id(text: Column) -> Column:
    return (
        when(matches_fully(text, _LOWER_CASE_UUID), unhex(replace(text, lit("-"))))
        .when(
            octet_length(text) >= _UUID_BYTES, concat(lit(b"\0"), text.cast("binary"))
        )
        .otherwise(text.cast("binary"))
    )


def _unpack_id(packed: Column) -> Column:
    size = octet_length(packed)
    hex_groups = (F.hex(substring(packed, *group)) for group in _UUID_GROUPS)
    return (
        when(size == _UUID_BYTES, lower(concat_ws("-", *hex_groups)))
        .when(size > _UUID_BYTES, substr(packed, lit(2)).cast("string"))
        .otherwise(packed.cast("string"))
    )
