"""Dashboards and alarms, computed from stored events and metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from beaconlake.functions.times import DAY
from beaconlake.operators import alarms, counters, metrics
from beaconlake.operators.alarms import DELIVERY_ALARMS
from beaconlake.operators.events import union_by_name, union_events
from beaconlake.plans._inputs import read_raw_events, read_parsed_events
from beaconlake.schemas import EVENT_TYPES
from beaconlake.sources.tables import read_documents, read_table


def minute_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the per-minute impression and click counters by event time."""
    return union_by_name(
        counters.count_per_minute(events, event_type, "occurred_at")
        for event_type, events in zip(EVENT_TYPES, read_parsed_events(spark, data_dir))
    )


def published_clickthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the published impression and click counters to one row per minute, with CTR."""
    decoded = counters.decode_counters(
        read_documents(spark, data_dir, "metric_records")
    )
    return counters.pivot_counters(decoded.select("counter.*"))


def clickthrough_last_hour(
    spark: SparkSession, data_dir: str, *, anchor: str | None = None
) -> DataFrame:
    """Compute counts and CTR for the 60 minutes up to ``anchor`` (default: the latest arrival)."""
    return counters.recent_clickthrough(
        union_events(*read_raw_events(spark, data_dir)), anchor
    )


def ops_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dashboard panel's time series using its configured statistic and period."""
    panels = read_table(spark, data_dir, "dashboard_panels")
    return metrics.build_dashboard_series(_read_metric_samples(spark, data_dir), panels)


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rollups for each metric series: count, sum, mean, maximum and exact p95."""
    daily_rollup = metrics.rollup(_read_metric_samples(spark, data_dir), DAY)
    rollup_by_date = daily_rollup.withColumn("period_at", to_date("period_at"))
    return rollup_by_date.withColumnRenamed("period_at", "sample_date")


def gateway_error_rates(
    spark: SparkSession, data_dir: str, *, stage: str = "Prod"
) -> DataFrame:
    """Report each endpoint's hourly requests, error rate and tail latency."""
    return metrics.compute_gateway_health(_read_metric_samples(spark, data_dir), stage)


def metric_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each metric series long enough to leave an alarm with insufficient data."""
    return metrics.find_reporting_gaps(
        _read_metric_samples(spark, data_dir), DELIVERY_ALARMS.minutes
    )


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous minutes relative to each series' baseline, without static thresholds."""
    return metrics.detect_anomalies(_read_metric_samples(spark, data_dir))


def delivery_stream_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List delivery stream alarm minutes: a threshold breach in three of the last five minutes."""
    monitored_samples = DELIVERY_ALARMS.watched(_read_metric_samples(spark, data_dir))
    return alarms.find_alarm_minutes(monitored_samples, DELIVERY_ALARMS).drop("peak")


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group delivery alarms into episodes with a start time, end time and peak value."""
    return alarms.find_alarm_episodes(
        DELIVERY_ALARMS.watched(_read_metric_samples(spark, data_dir)), DELIVERY_ALARMS
    )


def _read_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_metrics")
