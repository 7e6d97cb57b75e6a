"""Beacon request ingestion."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from beaconlake.folders import materialize
from beaconlake.jobs import advertising, etl
from beaconlake.operators import beacons
from beaconlake.operators.events import union_events
from beaconlake.operators.traffic import traffic_from_advertising
from beaconlake.plans._inputs import read_raw_events
from beaconlake.schemas import (
    ARRIVAL_PARTITIONS,
    CLICKS,
    EVENT_TYPES,
    IMPRESSIONS,
    EventType,
)
from beaconlake.session import run_concurrently
from beaconlake.sinks.batches import write_edition
from beaconlake.sources import raw_files
from beaconlake.sources.tables import read_documents, table_folder
from beaconlake.streaming.capture import (
    capture,
    stream_landed_events,
    read_landed_events,
)
from beaconlake.streaming.feeds import stream_documents
from beaconlake.streaming.runs import StreamConfig, await_queries
from beaconlake.workspace import Workspace


def explode_beacon_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode beacon batches into one row per event, in the order sent and without validation."""
    return beacons.explode_batches(read_documents(spark, data_dir, "beacon_requests"))


def validate_beacon_batches(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Validate each beacon request against the batch schema and quarantine rejected requests."""
    is_rejected = col("verdict") != beacons.ACCEPTED
    validated = beacons.validate_batches(
        read_documents(spark, data_dir, "beacon_requests")
    )
    results = materialize(
        validated.withColumn("body", when(is_rejected, col("body"))).drop("items")
    )
    write_edition(
        results.filter(is_rejected),
        Workspace.open(spark, workspace).quarantine("requests"),
    )
    return results.select("request_id", "verdict", "item_count")


def capture_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each item in an accepted batch failed and, if so, on which field."""
    return beacons.build_item_results(
        read_documents(spark, data_dir, "beacon_requests")
    )


def capture_response_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON response body for each beacon request, indicating which events failed."""
    return beacons.build_responses(read_documents(spark, data_dir, "beacon_requests"))


def capture_impressions(
    spark: SparkSession,
    data_dir: str,
    *,
    interval_seconds: int | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Stream impression beacons into raw gzip files by arrival hour and return landed events."""
    ws = Workspace.open(spark, workspace)
    _run_capture(ws, data_dir, IMPRESSIONS, interval_seconds=interval_seconds)
    return read_landed_events(ws, IMPRESSIONS)


def capture_clicks(
    spark: SparkSession,
    data_dir: str,
    *,
    interval_seconds: int | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Stream click beacons into raw gzip files by arrival hour and return landed events."""
    ws = Workspace.open(spark, workspace)
    _run_capture(ws, data_dir, CLICKS, interval_seconds=interval_seconds)
    return read_landed_events(ws, CLICKS)


def beacons_to_raw_tables(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Capture impression and click beacons and append newly landed events to the raw tables.

    The workspace's ``raw_tables`` folder can then be used as ``data_dir`` for any event-based plan.
    """
    ws = Workspace.open(spark, workspace)
    _run_capture(ws, data_dir, *EVENT_TYPES)
    raw_tables_dir = (ws.root / "raw_tables").path
    queries = []
    for event_type in EVENT_TYPES:
        stream_config = StreamConfig(ws.checkpoint(event_type.raw_table))
        landed_events = stream_landed_events(ws, event_type)
        queries.append(
            stream_config.append_to(
                landed_events, table_folder(spark, raw_tables_dir, event_type.raw_table)
            )
        )
    await_queries(*queries)
    events = union_events(*read_raw_events(spark, raw_tables_dir))
    return events.select(
        "event_type", *CLICKS.members, *ARRIVAL_PARTITIONS, "arrived_at"
    )


def beacons_to_ad_traffic(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Run the full pipeline: beacons, raw files, lake, advertising table and daily traffic."""
    ws = Workspace.open(spark, workspace)
    _run_capture(ws, data_dir, *EVENT_TYPES)

    def load_table(event_type: EventType) -> DataFrame:
        etl.load_raw_files(raw_files.from_folder(ws.root, event_type), event_type, ws)
        return ws.lake(event_type.name).read()

    impressions, clicks = run_concurrently(
        spark, *(partial(load_table, event_type) for event_type in EVENT_TYPES)
    )
    advertising.rebuild(impressions, clicks, ws)
    counts = traffic_from_advertising(advertising.get_event_month_table(ws).read())
    return write_edition(counts, ws.output("captured_ad_traffic"))


def _run_capture(
    ws: Workspace,
    data_dir: str,
    *event_types: EventType,
    interval_seconds: int | None = None,
) -> None:
    requests = stream_documents(ws.spark, data_dir, "beacon_requests")
    queries = []
    for event_type in event_types:
        stream_config = StreamConfig(
            ws.checkpoint(f"capture_{event_type.name}"), interval_seconds
        )
        queries.append(capture(requests, event_type, ws, stream_config))
    await_queries(*queries)
