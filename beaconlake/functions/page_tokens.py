"""Pagination tokens: the key of the last row returned, as a Base64-encoded JSON object."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    length,
    lit,
    replace,
    struct,
    to_json,
    try_validate_utf8,
    unbase64,
    when,
)

from beaconlake.functions import strict_json
from beaconlake.functions.expressions import let
from beaconlake.functions.formats import matches_fully


def encode_token(ad_id: Column, day: Column) -> Column:
    """Encode ``{"ad_id":{"S":...},"day":{"S":...}}`` as single-line, padded standard Base64."""
    key = struct(
        struct(ad_id.alias("S")).alias("ad_id"), struct(day.alias("S")).alias("day")
    )
    return replace(base64(to_json(key).cast("binary")), lit("\r\n"))


def token_day(token: Column) -> Column:
    """Return the day after which pagination resumes, or null if the token is malformed."""
    is_base64 = matches_fully(token, "[A-Za-z0-9+/]*={0,2}") & (length(token) % 4 == 0)
    decoded = when(is_base64, try_validate_utf8(unbase64(token).cast("string")))
    day = let(
        strict_json.get_member(strict_json.parse_object(decoded), "day"),
        strict_json.members,
    )
    return let(strict_json.get_member(day, "S"), strict_json.string)
