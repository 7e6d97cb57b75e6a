"""Parsing of raw events, whose fields are all strings, into typed events."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    length,
    lit,
    map_entries,
    map_filter,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import DataType, StringType, StructType

from beaconlake.functions import strict_json
from beaconlake.functions.expressions import with_column_no_pushdown
from beaconlake.functions.formats import (
    matches_fully,
    parse_partition_int,
    partition_number,
    strict_date,
    strict_timestamp,
)
from beaconlake.schemas import (
    CLICKS,
    EVENT_TYPES,
    IMPRESSIONS,
    LAKE_PARTITIONS,
    LAKE_SCHEMAS,
    EventType,
)

# Lake tables are partitioned by arrival time: year and month come from the raw file's path.
_PARTITION_SOURCES = {"year": "partition_0", "month": "partition_1"}
_STRICT_READERS = {
    "date": strict_date,
    "timestamp": strict_timestamp,
    "timestamp_ntz": strict_timestamp,
}


def with_event_time(raw: DataFrame) -> DataFrame:
    """Parse the ``occurred_at`` string as a timestamp; unparseable values become null."""
    return raw.withColumn("occurred_at", strict_timestamp(col("occurred_at")))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_events(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Union impressions and clicks, adding ``event_type`` as the first column."""
    return union_by_name(
        events.select(lit(event_type.name).alias("event_type"), "*")
        for event_type, events in ((IMPRESSIONS, impressions), (CLICKS, clicks))
    )


def count_by_event_type() -> list[Column]:
    """Return aggregate expressions that count ``impressions`` and ``clicks`` in unioned events."""
    return [count_if(col("event_type") == t.name).alias(t.name) for t in EVENT_TYPES]


def conform_to_schema(
    df: DataFrame,
    schema: StructType | str,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema`` exactly.

    ``column_mapping`` maps a target column to a differently named source column. Failed casts and
    missing columns become null; extra source columns are dropped.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    types = {field.name: field.dataType for field in df.schema}
    columns = []
    for field in schema:
        source = (column_mapping or {}).get(field.name, field.name)
        value = df[source] if source in types else lit(None)
        columns.append(
            _cast_column(value, types.get(source), field.dataType).alias(field.name)
        )
    return df.select(*columns)


def _cast_column(
    value: Column, source_type: DataType | None, target_type: DataType
) -> Column:
    if source_type == StringType() and target_type.typeName() in _STRICT_READERS:
        value = _STRICT_READERS[target_type.typeName()](value)
    return value.try_cast(target_type)


def with_lake_partitions(raw: DataFrame) -> DataFrame:
    """Add the lake's ``year`` and ``month`` partition columns to raw rows."""
    return raw.withColumns(
        {
            name: partition_number(col(source))
            for name, source in _PARTITION_SOURCES.items()
        }
    )


def with_arrival_month(raw: DataFrame) -> DataFrame:
    """Add the arrival ``year`` and ``month`` used by warehouse loads.

    This also parses values longer than four digits, which the lake assigns to the null partition.
    """
    return raw.withColumns(
        {
            name: parse_partition_int(col(source))
            for name, source in _PARTITION_SOURCES.items()
        }
    )


def to_lake_rows(raw: DataFrame, event_type: EventType) -> DataFrame:
    """Convert raw events to their lake schema, parsing once regardless of downstream filters."""
    return _parse_events(with_lake_partitions(raw), event_type)


def to_warehouse_rows(raw: DataFrame, event_type: EventType) -> DataFrame:
    """Convert raw events like ``to_lake_rows``, with year and month from ``with_arrival_month``."""
    return _parse_events(with_arrival_month(raw), event_type)


def filter_overlong_partition_values(raw: DataFrame) -> DataFrame:
    """Return the raw rows whose year or month is too long to parse as a lake partition value."""
    return raw.filter(greatest(*map(length, _PARTITION_SOURCES.values())) > 4)


def _parse_events(df: DataFrame, event_type: EventType) -> DataFrame:
    typed = conform_to_schema(df, LAKE_SCHEMAS[event_type.name])
    parsed = with_column_no_pushdown(
        typed, "parsed", struct("occurred_at", *LAKE_PARTITIONS)
    )
    return parsed.select(*event_type.ids, "parsed.*")


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into ``record``, which is null if the line is not a JSON object."""
    return with_column_no_pushdown(
        lines, "record", strict_json.parse_object(col("line"))
    )


def is_malformed_line() -> Column:
    """Check whether a non-blank line failed to parse as a record."""
    return col("record").isNull() & ~matches_fully(col("line"), r"[ \t\r]*")


def other_members() -> Column:
    """Return ``record`` fields not in any event schema, sorted by name, with values as strings."""

    def decode_entry(entry: Column) -> Column:
        name = strict_json.string(entry["key"])
        value = strict_json.as_text(entry["value"])
        return struct(name.alias("name"), value.alias("value"))

    extras = map_filter(
        "record", lambda name, _: ~strict_json.string(name).isin(*CLICKS.members)
    )
    return sort_array(transform(map_entries(extras), decode_entry))


def extract_event_fields(event_type: EventType) -> list[Column]:
    """Extract an event's fields from its ``record`` as strings.

    Producers use inconsistent types: integer IDs are converted to strings, and any other
    non-string value becomes null.
    """
    values = {
        name: strict_json.get_member(col("record"), name) for name in event_type.members
    }
    ids = [
        strict_json.string_or_integer(values[name]).alias(name)
        for name in event_type.ids
    ]
    return [*ids, strict_json.string(values["occurred_at"]).alias("occurred_at")]
