"""Approximate metrics computed from sketches and samples."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from beaconlake.operators import estimates
from beaconlake.plans._inputs import read_raw_events
from beaconlake.session import run_concurrently
from beaconlake.sinks.batches import write_edition
from beaconlake.sources.tables import read_table
from beaconlake.workspace import Workspace


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ads and impressions per arrival day and overall."""
    return estimates.estimate_daily_distinct_counts(
        read_table(spark, data_dir, "raw_impressions")
    )


def approx_rolling_active_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active ads over rolling 7-day and 28-day windows."""
    return estimates.estimate_rolling_active_ads(
        read_table(spark, data_dir, "ad_traffic")
    )


def approx_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily tail latencies per resource and across all resources."""
    return estimates.estimate_latency_p95(
        read_table(spark, data_dir, "service_metrics")
    )


def approx_heavy_ads(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter ads, whose large share of impressions causes data skew."""
    return estimates.find_heavy_hitter_ads(
        read_table(spark, data_dir, "raw_impressions"), min_share
    )


def sampled_clickthrough(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = 0.1,
    workspace: str | None = None
) -> DataFrame:
    """Write a deterministic sample of impressions and their clicks, then estimate daily CTR."""
    ws, (impressions, clicks) = Workspace.open(spark, workspace), read_raw_events(
        spark, data_dir
    )
    is_sampled = estimates.in_sample(fraction)
    _, sampled_clicks = run_concurrently(
        spark,
        partial(
            write_edition,
            impressions.filter(is_sampled),
            ws.output("sampled_impressions"),
        ),
        partial(write_edition, clicks.filter(is_sampled), ws.output("sampled_clicks")),
    )
    return estimates.sampled_clickthrough(impressions, sampled_clicks, fraction)
