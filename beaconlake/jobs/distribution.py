"""Impressions and clicks co-bucketed by ad, so that per-ad queries avoid shuffling events."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from beaconlake.operators.events import union_events
from beaconlake.schemas import CLICKS, IMPRESSIONS, EventType
from beaconlake.session import run_concurrently
from beaconlake.sinks.batches import next_version_folder
from beaconlake.sinks.buckets import BucketedTable
from beaconlake.workspace import Workspace


@dataclass(frozen=True)
class BucketedEvents:
    """Impression and click tables with identical bucketing."""

    impressions: BucketedTable
    clicks: BucketedTable

    def ad_summary(self) -> DataFrame:
        """Return the row counts and the first and last event times for each ad.

        Partial aggregation runs per file. A bucketed scan would avoid the small shuffle of the
        partial results, but would send every row of the hottest ad to a single task.
        """
        events = union_events(self.impressions.read(), self.clicks.read())
        is_click = col("event_type") == CLICKS.name
        return (
            events.filter(col("ad_id").isNotNull())
            .groupBy("ad_id")
            .agg(
                count_if(~is_click).alias("impression_rows"),
                count_if(is_click).alias("click_rows"),
                F.min("occurred_at").alias("first_at"),
                F.max("occurred_at").alias("last_at"),
            )
        )


def write_bucketed_events(
    impressions: DataFrame, clicks: DataFrame, workspace: Workspace
) -> BucketedEvents:
    """Write a new version of both tables, co-bucketed by ``ad_id`` regardless of their sizes."""
    version_folder = next_version_folder(workspace.output("events_by_ad"))

    def write_table(events: DataFrame, event_type: EventType) -> BucketedTable:
        df = events.select(*event_type.members)
        name = workspace.table_name(f"{event_type.name}_by_ad_{version_folder.name}")
        table = BucketedTable(name, version_folder / event_type.name, ("ad_id",))
        table.create_if_absent(
            df.schema.toNullable().toDDL(), union_events(impressions, clicks)
        )
        table.insert(df)
        return table

    writes = partial(write_table, impressions, IMPRESSIONS), partial(
        write_table, clicks, CLICKS
    )
    return BucketedEvents(*run_concurrently(workspace.spark, *writes))
