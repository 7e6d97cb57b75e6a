"""Streaming counts based on arrival time.

The per-minute aggregations keep one small state row per minute and use no watermark. Every row is
therefore counted regardless of file order, and the current minute is visible immediately.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, to_date, window
from pyspark.sql.streaming import StreamingQuery

from beaconlake.folders import Folder
from beaconlake.functions.expressions import all_not_null, drop_unparsed_rows
from beaconlake.functions.times import HOUR, MINUTE, format_day, period_start
from beaconlake.operators import beacons, counters
from beaconlake.operators.events import (
    count_by_event_type,
    union_events,
    with_event_time,
)
from beaconlake.schemas import COUNTER_SCHEMA, TRAFFIC_KEYS, TRAFFIC_SCHEMA, EventType
from beaconlake.session import cached
from beaconlake.sinks.keyed import KeyedTable, TimePartitioning, expand_periods
from beaconlake.streaming.runs import StreamConfig

_TRENDING_STEP_MINUTES = 15


def counter_table(folder: Folder) -> KeyedTable:
    return KeyedTable(
        folder,
        COUNTER_SCHEMA,
        ("namespace", "name", "at"),
        periods=TimePartitioning("at"),
    )


def count_arrivals(
    events: DataFrame, event_type: EventType, table: KeyedTable, config: StreamConfig
) -> StreamingQuery:
    """Upsert one counter record for each minute in which events of this type arrived."""
    return config.upsert_into(
        counters.count_per_minute(events, event_type, "arrived_at"), table
    )


def clickthrough_table(folder: Folder) -> KeyedTable:
    schema = "minute_at timestamp, impressions bigint, clicks bigint, clickthrough_rate double"
    return KeyedTable(
        folder, schema, ("minute_at",), periods=TimePartitioning("minute_at")
    )


def track_clickthrough(
    impressions: DataFrame, clicks: DataFrame, table: KeyedTable, config: StreamConfig
) -> StreamingQuery:
    """Upsert counts and click-through rate per arrival minute, using one aggregation and no join."""
    events = union_events(impressions, clicks)
    return config.upsert_into(
        counters.clickthrough_per_minute(events, "arrived_at"), table
    )


def intake_table(folder: Folder) -> KeyedTable:
    schema = (
        "event_type string, minute_at timestamp, requests bigint, records bigint, "
        "body_bytes bigint, unreadable bigint"
    )
    return KeyedTable(
        folder,
        schema,
        ("event_type", "minute_at"),
        periods=TimePartitioning("minute_at"),
    )


def track_intake(
    requests: DataFrame, table: KeyedTable, config: StreamConfig
) -> StreamingQuery:
    """Upsert request, record and byte counts per endpoint and minute."""
    return config.upsert_into(beacons.aggregate_intake_per_minute(requests), table)


def live_traffic_table(folder: Folder) -> KeyedTable:
    schema = f"{TRAFFIC_SCHEMA}, last_arrived_at timestamp"
    merge_aggs = {"impressions": F.sum, "clicks": F.sum, "last_arrived_at": F.max}
    return KeyedTable(folder, schema, TRAFFIC_KEYS, merge_aggs, TimePartitioning("day"))


def track_ad_traffic(
    impressions: DataFrame, clicks: DataFrame, table: KeyedTable, config: StreamConfig
) -> StreamingQuery:
    """Maintain event counts per ad and event date, however late the events arrive.

    No watermark could ever evict this state, so the stream is stateless: each batch's counts are
    added to the table under its batch ID, which makes replays idempotent.
    """

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy("ad_id", to_date("occurred_at").alias("day")).agg(
            *count_by_event_type(), F.max("arrived_at").alias("last_arrived_at")
        )
        table.upsert(counts.withColumn("day", format_day("day")), batch_id)

    events = with_event_time(union_events(impressions, clicks))
    valid_events = drop_unparsed_rows(
        events.filter(all_not_null("ad_id")), "occurred_at"
    )
    return config.on_updates(
        valid_events.select("event_type", "ad_id", "occurred_at", "arrived_at"),
        upsert_counts,
    )


def ranking_table(folder: Folder) -> KeyedTable:
    schema = "window_start timestamp, place int, ad_id string, clicks bigint"
    return KeyedTable(
        folder,
        schema,
        ("window_start", "place"),
        periods=TimePartitioning("window_start"),
    )


def track_trending_ads(
    clicks: DataFrame, table: KeyedTable, config: StreamConfig, top_n: int = 5
) -> StreamingQuery:
    """Maintain the ``top_n`` most clicked ads per one-hour window, sliding every 15 minutes.

    Each batch increments the stored counts per ad and 15-minute bucket. Only the windows around
    the affected hours are then re-ranked.
    """
    partitioning = TimePartitioning("step_at", HOUR)
    schema = "step_at timestamp, ad_id string, count bigint"
    keys = ("step_at", "ad_id")
    counts_table = KeyedTable(
        table.folder / "_counts", schema, keys, {"count": F.sum}, partitioning
    )
    sliding_window = window("step_at", "1 hour", f"{_TRENDING_STEP_MINUTES} minutes")
    rank_window = Window.partitionBy("window_start").orderBy(desc("clicks"), "ad_id")

    def update_rankings(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.groupBy(*keys).count()) as counts:
            counts_table.upsert(counts, batch_id)
            start_hours = expand_periods(partitioning.of(counts), 1, 0)
        ranked_df = (
            counts_table.read(expand_periods(start_hours, 0, 1))
            .withColumn("window_start", sliding_window["start"])
            .filter(TimePartitioning("window_start", HOUR).among(start_hours))
            .groupBy("window_start", "ad_id")
            .agg(F.sum("count").alias("clicks"))
            .withColumn("place", row_number().over(rank_window))
        )
        table.upsert(ranked_df.filter(col("place") <= top_n), batch_id)

    bucket_start = period_start("arrived_at", _TRENDING_STEP_MINUTES * MINUTE).alias(
        "step_at"
    )
    return config.on_updates(
        clicks.filter(all_not_null("ad_id")).select(bucket_start, "ad_id"),
        update_rankings,
    )
