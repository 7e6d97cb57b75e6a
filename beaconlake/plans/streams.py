"""Entry points for the streaming jobs.

By default a plan processes all available data in the stored tables and returns its result. With
``interval_seconds`` it polls the tables' directories for new files until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from beaconlake.operators.alarms import DELIVERY_ALARMS
from beaconlake.operators.counters import pivot_counters
from beaconlake.operators.events import union_events
from beaconlake.schemas import CLICKS, EVENT_TYPES, IMPRESSIONS, EventType
from beaconlake.streaming import counters, event_time, monitoring
from beaconlake.streaming.attribution import ClickAttribution
from beaconlake.streaming.feeds import stream_documents, stream_table
from beaconlake.streaming.runs import StreamConfig, await_queries
from beaconlake.workspace import Workspace


class _StreamingJob:
    """Output, quarantine and checkpoint locations and the trigger interval of a streaming job."""

    def __init__(self, name: str, workspace: Workspace, interval_seconds: int | None):
        self.output = workspace.output(name)
        self.side_output = workspace.quarantine(name)
        self.run = StreamConfig(workspace.checkpoint(name) / "main", interval_seconds)
        self.side_run = StreamConfig(
            workspace.checkpoint(name) / "side", interval_seconds
        )


def stream_impression_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    interval_seconds: int | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Count arriving impressions per minute and publish the counts as metrics."""
    job = _StreamingJob(
        "impressions_counter", Workspace.open(spark, workspace), interval_seconds
    )
    return _count_arrivals(spark, data_dir, IMPRESSIONS, job)


def stream_click_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    interval_seconds: int | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Count arriving clicks per minute and publish the counts as metrics."""
    job = _StreamingJob(
        "clicks_counter", Workspace.open(spark, workspace), interval_seconds
    )
    return _count_arrivals(spark, data_dir, CLICKS, job)


def realtime_clickthrough(
    spark: SparkSession,
    data_dir: str,
    *,
    interval_seconds: int | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Track impressions, clicks and clickthrough rate per arrival minute."""
    job = _StreamingJob(
        "live_clickthrough", Workspace.open(spark, workspace), interval_seconds
    )
    table = counters.clickthrough_table(job.output)
    await_queries(
        counters.track_clickthrough(
            *_read_event_streams(spark, data_dir), table, job.run
        )
    )
    return table.read()


def stream_intake_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    interval_seconds: int | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Track request, record and byte counts per endpoint and minute."""
    job = _StreamingJob("intake", Workspace.open(spark, workspace), interval_seconds)
    table = counters.intake_table(job.output)
    requests = stream_documents(spark, data_dir, "beacon_requests")
    await_queries(counters.track_intake(requests, table, job.run))
    return table.read()


def stream_ad_traffic_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    interval_seconds: int | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Incrementally upsert daily event counts per ad, ahead of the nightly load."""
    job = _StreamingJob(
        "live_ad_traffic", Workspace.open(spark, workspace), interval_seconds
    )
    table = counters.live_traffic_table(job.output)
    await_queries(
        counters.track_ad_traffic(*_read_event_streams(spark, data_dir), table, job.run)
    )
    return table.read()


def stream_trending_ads(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = 5,
    interval_seconds: int | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Rank the most clicked ads over a one-hour window that slides every 15 minutes."""
    job = _StreamingJob(
        "trending_ads", Workspace.open(spark, workspace), interval_seconds
    )
    table = counters.ranking_table(job.output)
    clicks = stream_table(spark, data_dir, CLICKS.raw_table)
    await_queries(counters.track_trending_ads(clicks, table, job.run, places))
    return table.read()


def stream_event_time_clickthrough(
    spark: SparkSession,
    data_dir: str,
    *,
    interval_seconds: int | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Track clickthrough rate per event-time minute and quarantine events that are not on time."""
    job = _StreamingJob(
        "event_time_clickthrough", Workspace.open(spark, workspace), interval_seconds
    )
    table = counters.clickthrough_table(job.output)
    streams = _read_event_streams(spark, data_dir)
    await_queries(
        event_time.track_clickthrough(*streams, table, job.run),
        event_time.quarantine_untimely_events(
            union_events(*streams), job.side_output, job.side_run
        ),
    )
    return table.read()


def stream_deduplicate_clicks(
    spark: SparkSession,
    data_dir: str,
    *,
    interval_seconds: int | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Deduplicate on-time clicks and quarantine clicks that are not on time."""
    job = _StreamingJob(
        "unique_clicks", Workspace.open(spark, workspace), interval_seconds
    )
    table = event_time.unique_clicks_table(job.output)
    clicks = stream_table(spark, data_dir, CLICKS.raw_table)
    await_queries(
        event_time.deduplicate_clicks(clicks, table, job.run),
        event_time.quarantine_untimely_events(clicks, job.side_output, job.side_run),
    )
    return table.read()


def stream_click_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    window_minutes: int = 30,
    interval_seconds: int | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Join each streamed impression to its clicks within the attribution window."""
    job = _StreamingJob(
        "attributed_clicks", Workspace.open(spark, workspace), interval_seconds
    )
    attribution = ClickAttribution(job.output, window_minutes)
    await_queries(attribution.start(*_read_event_streams(spark, data_dir), job.run))
    return attribution.rows()


def stream_alarm_transitions(
    spark: SparkSession,
    data_dir: str,
    *,
    interval_seconds: int | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Emit a notification whenever a delivery alarm fires or clears on the metrics stream."""
    job = _StreamingJob(
        "alarm_notices", Workspace.open(spark, workspace), interval_seconds
    )
    monitor = monitoring.AlarmMonitor(job.output, DELIVERY_ALARMS)
    await_queries(
        monitor.start(stream_table(spark, data_dir, "service_metrics"), job.run)
    )
    if interval_seconds is None:
        monitor.flush()
    return monitor.notices()


def relay_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    interval_seconds: int | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Publish valid counter records from the stream, drop malformed ones and acknowledge both."""
    job = _StreamingJob(
        "metric_relay", Workspace.open(spark, workspace), interval_seconds
    )
    relay = monitoring.MetricRelay(job.output)
    await_queries(
        relay.start(stream_documents(spark, data_dir, "metric_records"), job.run)
    )
    return relay.outcomes()


def stream_counters_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    interval_seconds: int | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Relay per-minute counters and other collectors' metrics, and pivot them for the dashboard."""
    job = _StreamingJob(
        "dashboard_relay", Workspace.open(spark, workspace), interval_seconds
    )
    relay = monitoring.MetricRelay(job.output)
    records = stream_documents(spark, data_dir, "metric_records")
    await_queries(
        relay.start_with_counters(
            records, *_read_event_streams(spark, data_dir), job.run
        )
    )
    return pivot_counters(relay.published.read())


def _count_arrivals(
    spark: SparkSession, data_dir: str, kind: EventType, job: _StreamingJob
) -> DataFrame:
    table = counters.counter_table(job.output)
    events = stream_table(spark, data_dir, kind.raw_table)
    await_queries(counters.count_arrivals(events, kind, table, job.run))
    return table.read()


def _read_event_streams(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [stream_table(spark, data_dir, kind.raw_table) for kind in EVENT_TYPES]
