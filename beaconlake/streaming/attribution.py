"""Join the impression and click streams within an attribution window.

Each micro-batch is joined with the stored events of the affected hours, using the same salted join
as the batch job. Events may therefore arrive out of order, and hot keys are spread over many tasks.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from beaconlake.folders import Folder, materialize
from beaconlake.functions.times import HOUR, MINUTE
from beaconlake.operators.advertising import JOIN_KEYS, attribute_clicks
from beaconlake.operators.events import union_by_name, union_events
from beaconlake.schemas import CLICKS, IMPRESSIONS, EventType, string_columns_ddl
from beaconlake.session import run_concurrently
from beaconlake.sinks.batches import BatchTable
from beaconlake.sinks.keyed import KeyedTable, TimePartitioning, expand_periods
from beaconlake.streaming.runs import StreamConfig
from beaconlake.streaming.timeliness import filter_on_time_events

_HOURLY_PARTITIONING = TimePartitioning("occurred_at", HOUR)
_PAIR_SCHEMA = (
    "ad_id string, impression_id string, impression_at timestamp, click_id string, "
    "click_at timestamp"
)
_MAX_COPIES_PER_CHUNK = 10_000


@dataclass(frozen=True)
class ClickAttribution:
    """Matches each on-time impression with its on-time clicks in the next ``window_minutes``.

    A pair is final, and is appended to ``pairs`` as soon as both events have arrived. Any later
    file can match an unclicked impression, so its match status is stored as an updatable flag.
    """

    folder: Folder
    window_minutes: int = 30

    @property
    def pairs(self) -> BatchTable:
        return BatchTable(self.folder / "pairs", _PAIR_SCHEMA)

    def start(
        self, impressions: DataFrame, clicks: DataFrame, config: StreamConfig
    ) -> StreamingQuery:
        """Start the attribution query on the two raw event streams."""
        on_time_events = filter_on_time_events(union_events(impressions, clicks))
        return config.on_updates(
            on_time_events.select("event_type", *CLICKS.members), self._pair_batch
        )

    def rows(self) -> DataFrame:
        """Return all pairs so far, plus unmatched impressions with null click columns."""
        unclicked = _explode_copies(self._seen(IMPRESSIONS).read().filter("NOT paired"))
        unmatched_df = unclicked.select(
            *JOIN_KEYS, col("occurred_at").alias("impression_at")
        )
        return union_by_name([self.pairs.read(), unmatched_df])

    def _seen(self, event_type: EventType) -> KeyedTable:
        """Return the state table of distinct events, with counts and the impression match flag."""
        schema = f"{string_columns_ddl(*event_type.ids)}, occurred_at timestamp, copies bigint, paired boolean"
        merge_aggs = {"copies": F.sum, "paired": bool_or}
        return KeyedTable(
            self.folder / event_type.name,
            schema,
            event_type.members,
            merge_aggs,
            _HOURLY_PARTITIONING,
        )

    def _pair_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write pairs before updating state, so the join only sees state from earlier batches."""
        events = materialize(
            batch_df.groupBy(*batch_df.columns).agg(count("*").alias("copies"))
        )
        impressions, clicks = (
            events.filter(col("event_type") == event_type.name).withColumn(
                "paired", lit(False)
            )
            for event_type in (IMPRESSIONS, CLICKS)
        )
        if not self.pairs.holds(batch_id):
            self.pairs.append(
                self._new_pairs(impressions, clicks, _HOURLY_PARTITIONING.of(events)),
                batch_id,
            )
        matched_df = self.pairs.read(batch_id).select(
            *JOIN_KEYS,
            col("impression_at").alias("occurred_at"),
            lit(True).alias("paired"),
        )
        grouped = union_by_name([impressions, matched_df]).groupBy(*IMPRESSIONS.members)
        impression_updates = grouped.agg(
            F.sum("copies").alias("copies"), bool_or("paired").alias("paired")
        )
        run_concurrently(
            self.folder.spark,
            lambda: self._seen(IMPRESSIONS).upsert(impression_updates, batch_id),
            lambda: self._seen(CLICKS).upsert(clicks, batch_id),
        )

    def _new_pairs(
        self, impressions: DataFrame, clicks: DataFrame, hours: set[int]
    ) -> DataFrame:
        """Return the pairs in which at least one event is new."""
        window_hours = math.ceil(self.window_minutes * MINUTE / HOUR)

        def union_with_state(
            new_df: DataFrame, event_type: EventType, state_hours: set[int]
        ) -> DataFrame:
            state_df = (
                self._seen(event_type)
                .read(state_hours)
                .withColumn("is_new", lit(False))
            )
            events = union_by_name([new_df.withColumn("is_new", lit(True)), state_df])
            return events.select(
                *event_type.members, struct("copies", "is_new").alias(event_type.name)
            )

        attributed_df = attribute_clicks(
            union_with_state(
                impressions, IMPRESSIONS, expand_periods(hours, window_hours, 0)
            ),
            union_with_state(clicks, CLICKS, expand_periods(hours, 0, window_hours)),
            self.window_minutes,
        )
        new_pairs = attributed_df.filter(
            "click_at IS NOT NULL AND (impressions.is_new OR clicks.is_new)"
        )
        pair_counts = new_pairs.withColumn(
            "copies", col("impressions.copies") * col("clicks.copies")
        )
        return _explode_copies(pair_counts.drop("impressions", "clicks"))


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in chunks to limit array size."""
    copies, offset = col("copies"), col("done")
    chunk_offsets = explode(sequence(lit(0), copies - 1, lit(_MAX_COPIES_PER_CHUNK)))
    copy_indices = explode(
        sequence(lit(1), least(copies - offset, lit(_MAX_COPIES_PER_CHUNK)))
    )
    return (
        df.withColumn("done", chunk_offsets)
        .withColumn("copy", copy_indices)
        .drop("copies", "done", "copy")
    )
