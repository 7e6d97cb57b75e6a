"""Per-minute impression counters, click counters and clickthrough rates."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    timestamp_micros,
    to_json,
    try_divide,
    unix_micros,
    when,
    window,
)

from beaconlake.functions import strict_json
from beaconlake.functions.expressions import all_of, let, with_column_no_pushdown
from beaconlake.functions.formats import strict_timestamp
from beaconlake.functions.times import add_minutes, minute_start
from beaconlake.operators.events import count_by_event_type
from beaconlake.schemas import EVENT_TYPES, EventType

# The metric namespace that dashboards query for the impression and click counters.
NAMESPACE = "Warehouse/Advertising"
COUNTER_FIELDS = ("namespace", "name", "at", "value")


def count_per_minute(
    events: DataFrame, event_type: EventType, time_col: str
) -> DataFrame:
    """Return one counter record per non-empty minute of ``time_col`` (batch or streaming)."""
    counts = events.groupBy(window(time_col, "1 minute")).count()
    return counts.select(
        lit(NAMESPACE).alias("namespace"),
        lit(event_type.counter).alias("name"),
        col("window.start").alias("at"),
        col("count").cast("double").alias("value"),
    )


def clickthrough_per_minute(events: DataFrame, time_col: str) -> DataFrame:
    """Compute per-minute counts and clickthrough rate from unioned events (batch or streaming)."""
    counts = events.groupBy(window(time_col, "1 minute")).agg(*count_by_event_type())
    minute_at = col("window.start").alias("minute_at")
    return counts.select(minute_at, "impressions", "clicks", _clickthrough_rate())


def recent_clickthrough(
    events: DataFrame, anchor: datetime | str | None = None, minutes: int = 60
) -> DataFrame:
    """Compute counts and clickthrough rate by arrival minute for the ``minutes`` up to ``anchor``.

    Empty minutes are included. The anchor defaults to the latest arrival time. It is a literal in
    the query plan, so predicate pushdown skips older data.
    """
    if anchor is None:
        latest = events.agg(unix_micros(F.max("arrived_at"))).first()[0]
        anchor_at = timestamp_micros(lit(latest).cast("bigint"))
    else:
        anchor_at = lit(str(anchor)).cast("timestamp")
    start = add_minutes(minute_start(anchor_at), 1 - minutes)
    arrived_at = col("arrived_at")
    recent = events.filter(
        (arrived_at >= start) & (arrived_at < add_minutes(start, minutes))
    )
    time_spine = events.sparkSession.range(0, minutes, numPartitions=1).select(
        add_minutes(start, col("id")).alias("arrived_at")
    )
    gap_filled = recent.unionByName(time_spine, allowMissingColumns=True)
    return clickthrough_per_minute(gap_filled, "arrived_at")


def encode_counter() -> Column:
    """Serialize a counter record to its JSON ``payload``."""
    return to_json(
        struct(*COUNTER_FIELDS), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS"}
    )


def decode_counters(records: DataFrame) -> DataFrame:
    """Add the struct ``counter``, decoded from ``payload``; null if the payload is malformed."""

    def parse_fields(payload: Column) -> Column:
        namespace, name, ts, value = (
            strict_json.get_member(payload, n) for n in COUNTER_FIELDS
        )
        return struct(
            strict_json.string(namespace).alias("namespace"),
            strict_json.string(name).alias("name"),
            strict_timestamp(strict_json.string(ts)).alias("at"),
            strict_json.number(value).alias("value"),
        )

    def null_if_incomplete(counter: Column) -> Column:
        return when(
            all_of(counter[name].isNotNull() for name in COUNTER_FIELDS), counter
        )

    counter = let(
        let(strict_json.parse_object(col("payload")), parse_fields), null_if_incomplete
    )
    return with_column_no_pushdown(records, "counter", counter)


def pivot_counters(counters: DataFrame) -> DataFrame:
    """Pivot published counters into per-minute sums; a counter with no records is null."""
    name = col("name")
    ad_counters = counters.filter(
        (col("namespace") == NAMESPACE) & name.isin([t.counter for t in EVENT_TYPES])
    )
    sums = ad_counters.groupBy(minute_start("at").alias("minute_at")).agg(
        *(
            F.sum(when(name == t.counter, col("value"))).alias(t.name)
            for t in EVENT_TYPES
        )
    )
    return sums.select("*", _clickthrough_rate())


def _clickthrough_rate() -> Column:
    """Divide clicks by impressions. They are counted independently, so the rate can exceed 1."""
    rate = try_divide(coalesce("clicks", lit(0)), col("impressions"))
    return rate.alias("clickthrough_rate")
