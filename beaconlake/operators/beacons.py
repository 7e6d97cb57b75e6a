"""Parsing and validation of beacon requests: client-sent JSON batches of impressions or clicks.

Validation has two levels. A body that violates the batch schema is rejected entirely. In an
accepted batch, an item with a malformed ID or timestamp fails without affecting the others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    forall,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    struct,
    to_json,
    transform,
    when,
)

from beaconlake.functions import strict_json
from beaconlake.functions.expressions import (
    all_of,
    first_matching_label,
    total,
    with_column_no_pushdown,
)
from beaconlake.functions.formats import is_malformed
from beaconlake.functions.times import minute_start
from beaconlake.schemas import CLICKS, EVENT_TYPES, EventType

ACCEPTED = "accepted"
MAX_BATCH_ITEMS = 500


def parse_request_bodies(requests: DataFrame) -> DataFrame:
    """Parse each body once and add ``event_type``, ``envelope`` and ``elements``.

    ``elements`` is the array named after the endpoint. Each column is null where it doesn't apply.
    """
    resource = col("resource")
    event_type = first_matching_label(
        (t.name, resource == t.resource) for t in EVENT_TYPES
    )
    parsed = with_column_no_pushdown(
        requests, "envelope", strict_json.parse_batches(col("body"))
    )
    return parsed.withColumns(
        {
            "event_type": event_type,
            "elements": strict_json.get_member(col("envelope"), event_type),
        }
    )


def explode_batches(requests: DataFrame) -> DataFrame:
    """Explode parseable batches into one unvalidated row per item, numbered in the order sent."""
    elements = parse_request_bodies(_filter_known_endpoints(requests)).select(
        "request_id", "event_type", posexplode("elements").alias("item_no", "element")
    )
    return elements.select(
        "request_id", "item_no", "event_type", *_extract_event_fields(col("element"))
    )


def validate_batches(requests: DataFrame) -> DataFrame:
    """Validate each request and add its ``verdict``, ``item_count`` and parsed ``items``."""
    batches = with_column_no_pushdown(
        parse_request_bodies(requests),
        "items",
        transform("elements", _build_item_struct),
    )
    size = array_size("items")
    has_valid_envelope = col("items").isNotNull() & (F.size("envelope") == 1)
    error = first_matching_label(
        [
            ("unknown_resource", col("event_type").isNull()),
            ("not_json", col("envelope").isNull() & ~strict_json.is_json(col("body"))),
            ("bad_envelope", ~has_valid_envelope),
            ("bad_size", ~size.between(1, MAX_BATCH_ITEMS)),
            *(
                ("bad_item", _has_invalid_item(event_type))
                for event_type in EVENT_TYPES
            ),
        ]
    )
    validated = with_column_no_pushdown(
        batches, "verdict", coalesce(error, lit(ACCEPTED))
    )
    item_count = when(has_valid_envelope, size).alias("item_count")
    return validated.select(*requests.columns, "verdict", item_count, "items")


def build_item_results(requests: DataFrame) -> DataFrame:
    """Return the validation status and error details for each item in the accepted batches.

    Failures are counted before the batch is exploded to avoid a shuffle.
    """
    accepted = validate_batches(requests).filter(col("verdict") == ACCEPTED)
    batches = with_column_no_pushdown(
        accepted, "errors", transform("items", _item_error)
    )
    with_counts = with_column_no_pushdown(
        batches.select("request_id", "errors"),
        "failed_count",
        F.size(array_compact("errors")),
    )
    items = with_counts.select("*", posexplode("errors").alias("item_no", "error_code"))
    code = col("error_code")
    expected = when(code == "occurred_at", "a time written yyyy-MM-dd HH:mm:ss[.SSS]")
    return items.select(
        "request_id",
        "item_no",
        code.isNotNull().alias("failed"),
        code,
        concat(code, lit(" is not "), expected.otherwise("a UUID")).alias(
            "error_message"
        ),
        "failed_count",
    )


def build_responses(requests: DataFrame) -> DataFrame:
    """Build the HTTP status and JSON response body for each request to a known endpoint."""

    def build_result(code: Column) -> Column:
        message = when(code.isNotNull(), "malformed").alias("error_message")
        return struct(
            code.isNotNull().alias("failed"), code.alias("error_code"), message
        )

    is_accepted = col("verdict") == ACCEPTED
    records = transform(transform("items", _item_error), build_result).alias("records")
    response_body = to_json(struct(records), {"ignoreNullFields": "true"})
    return validate_batches(_filter_known_endpoints(requests)).select(
        "request_id",
        when(is_accepted, 200).otherwise(400).alias("status"),
        when(is_accepted, response_body).alias("response"),
    )


def split_events_and_rejects(requests: DataFrame, event_type: EventType) -> DataFrame:
    """Return a row per item in accepted batches and per rejected request, for one event type.

    Valid events populate only their fields and ``received_at``. Rejected rows have a ``reason``, a
    ``request_id``, and either an ``item_no`` or the full ``body``.
    """
    is_accepted = col("verdict") == ACCEPTED
    items = validate_batches(
        requests.filter(col("resource") == event_type.resource)
    ).select(
        "request_id",
        "received_at",
        *(when(~is_accepted, col(name)).alias(name) for name in ("verdict", "body")),
        posexplode_outer(when(is_accepted, col("items"))).alias("item_no", "item"),
    )
    is_rejected = col("reason").isNotNull()
    return items.withColumn(
        "reason", coalesce("verdict", _item_error(col("item")))
    ).select(
        *(f"item.{name}" for name in event_type.members),
        "received_at",
        "reason",
        *(
            when(is_rejected, col(name)).alias(name)
            for name in ("request_id", "item_no")
        ),
        "body",
    )


def aggregate_intake_per_minute(requests: DataFrame) -> DataFrame:
    """Count requests, records and bytes per endpoint and minute, including invalid requests."""
    batches = parse_request_bodies(_filter_known_endpoints(requests))
    return batches.groupBy(
        "event_type", minute_start("received_at").alias("minute_at")
    ).agg(
        count("*").alias("requests"),
        total(array_size("elements")).alias("records"),
        total(octet_length("body")).alias("body_bytes"),
        count_if(col("elements").isNull()).alias("unreadable"),
    )


def _filter_known_endpoints(requests: DataFrame) -> DataFrame:
    return requests.filter(col("resource").isin([t.resource for t in EVENT_TYPES]))


def _extract_event_fields(element: Column) -> list[Column]:
    """Extract all known event fields; missing or non-string values become null."""
    return [
        strict_json.string(strict_json.get_member(element, n)).alias(n)
        for n in CLICKS.members
    ]


def _build_item_struct(element: Column) -> Column:
    return struct(
        *_extract_event_fields(element), F.size(element).alias("member_count")
    )


def _has_invalid_item(event_type: EventType) -> Column:
    def matches_schema(item: Column) -> Column:
        has_required_fields = all_of(
            item[name].isNotNull() for name in event_type.required_members
        )
        expected = len(event_type.required_members) + item[
            event_type.optional_id
        ].isNotNull().cast("int")
        return has_required_fields & (item["member_count"] == expected)

    return (col("event_type") == event_type.name) & ~forall("items", matches_schema)


def _item_error(item: Column) -> Column:
    """Return the name of the item's first malformed field, or null if there is none."""
    return first_matching_label(
        (name, is_malformed(name, item[name])) for name in CLICKS.members
    )
