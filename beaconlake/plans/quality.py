"""Data quality, freshness and click matching checks for events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from beaconlake.jobs.reconcile import reconcile_lake
from beaconlake.operators import advertising, quality
from beaconlake.operators.events import union_by_name, union_events
from beaconlake.plans._inputs import load_events, read_raw_events, read_parsed_events
from beaconlake.schemas import EVENT_TYPES, EventType
from beaconlake.session import run_concurrently
from beaconlake.sources.tables import read_table
from beaconlake.workspace import Workspace


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, malformed and overlong values per raw table, arrival day and field."""
    return union_by_name(
        map(quality.profile, read_raw_events(spark, data_dir), EVENT_TYPES)
    )


def verify_lake(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Load new raw files, then verify that the lake contains each raw event exactly once."""
    ws = Workspace.open(spark, workspace)

    def verify_table(event_type: EventType) -> DataFrame:
        lake_events = load_events(ws, data_dir, event_type)
        return reconcile_lake(
            read_table(spark, data_dir, event_type.raw_table),
            lake_events,
            event_type,
            ws,
        )

    return union_by_name(
        run_concurrently(
            spark, *(partial(verify_table, event_type) for event_type in EVENT_TYPES)
        )
    )


def late_partition_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events stored outside their event month's partition, which daily loads never select."""
    return quality.count_misplaced_rows(
        union_events(*read_parsed_events(spark, data_dir))
    )


def arrival_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly freshness as the lag between client event time and arrival time."""
    return quality.compute_arrival_lag(
        union_events(*read_parsed_events(spark, data_dir))
    )


def realtime_batch_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down per-minute differences between arrival-time and event-time counts by cause."""
    return quality.compare_live_and_batch_counts(
        union_events(*read_parsed_events(spark, data_dir))
    )


def click_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ad's clicks by impression match status and mismatch reason."""
    return advertising.audit_matches(*read_parsed_events(spark, data_dir))


def click_delay_by_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the impression-to-click delay for each ad."""
    return advertising.summarize_delays_by_ad(*read_parsed_events(spark, data_dir))
