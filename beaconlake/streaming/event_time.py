"""Streaming jobs based on event time. Raw events may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from beaconlake.folders import Folder
from beaconlake.functions.expressions import (
    all_not_null,
    first_matching_label,
    with_column_no_pushdown,
)
from beaconlake.functions.formats import strict_timestamp
from beaconlake.functions.times import HOUR
from beaconlake.operators.counters import clickthrough_per_minute
from beaconlake.operators.events import union_events
from beaconlake.session import cached
from beaconlake.sinks.batches import BatchTable
from beaconlake.sinks.keyed import KeyedTable, TimePartitioning
from beaconlake.streaming.runs import StreamConfig
from beaconlake.streaming.timeliness import is_on_time, filter_on_time_events

_CLICK_SCHEMA = (
    "click_id string, impression_id string, ad_id string, occurred_at timestamp"
)
_CLICK_COLUMNS = ("click_id", "impression_id", "ad_id", "occurred_at")


def quarantine_untimely_events(
    raw_df: DataFrame, folder: Folder, config: StreamConfig
) -> StreamingQuery:
    """Quarantine the rows other jobs here skip (early, late or no valid time) with a ``reason``."""
    parsed_df = with_column_no_pushdown(
        raw_df, "event_time", strict_timestamp(col("occurred_at"))
    )
    event_time = col("event_time")
    reason = first_matching_label(
        [
            ("untimed", event_time.isNull()),
            ("early", col("arrived_at") < event_time),
            ("late", lit(True)),
        ]
    )
    rejected_df = parsed_df.filter(~is_on_time(event_time)).withColumn("reason", reason)
    return config.append_to(rejected_df.drop("event_time"), folder)


def track_clickthrough(
    impressions: DataFrame, clicks: DataFrame, table: KeyedTable, config: StreamConfig
) -> StreamingQuery:
    """Upsert both streams' counts and the click-through rate per minute of event time.

    The state is one small row per minute, so one stream may lag the other by any amount.
    """
    on_time_events = filter_on_time_events(union_events(impressions, clicks))
    return config.upsert_into(
        clickthrough_per_minute(on_time_events, "occurred_at"), table
    )


def unique_clicks_table(folder: Folder) -> BatchTable:
    return BatchTable(folder, _CLICK_SCHEMA)


def deduplicate_clicks(
    clicks: DataFrame, table: BatchTable, config: StreamConfig
) -> StreamingQuery:
    """Append the first occurrence of each click. Clicks without an ID are not deduplicated.

    Duplicates share an event time, so each batch is checked against only the affected hours.
    """
    partitioning = TimePartitioning("occurred_at", HOUR)
    schema = f"{_CLICK_SCHEMA}, batch_id bigint"
    state_table = KeyedTable(
        table.folder / "_seen", schema, _CLICK_COLUMNS, periods=partitioning
    )
    has_id = all_not_null("click_id")

    def append_new_clicks(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            seen_clicks = state_table.read(partitioning.of(batch_df)).select(
                *_CLICK_COLUMNS
            )
            new_clicks = batch_df.filter(has_id).distinct().subtract(seen_clicks)
            table.append(new_clicks.union(batch_df.filter(~has_id)), batch_id)
        written_clicks = table.read(batch_id).filter(has_id)
        state_table.upsert(
            written_clicks.withColumn("batch_id", lit(batch_id)), batch_id
        )

    return config.on_updates(
        filter_on_time_events(clicks).select(*_CLICK_COLUMNS), append_new_clicks
    )
