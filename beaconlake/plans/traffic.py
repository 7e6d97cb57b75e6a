"""Plans that load, audit and report on daily traffic per ad."""

from pyspark.sql import DataFrame, SparkSession

from beaconlake.jobs.advertising import load_traffic
from beaconlake.operators import reports, traffic
from beaconlake.operators.periods import RunDateRange
from beaconlake.plans._inputs import FIRST_DAY, LAST_DAY, RUN_DAY, read_parsed_events
from beaconlake.sinks.batches import write_edition
from beaconlake.sources.tables import read_table
from beaconlake.workspace import Workspace


def load_ad_traffic(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: str = RUN_DAY,
    workspace: str | None = None
) -> DataFrame:
    """Upsert one day's unclicked impressions and clicks per ad; return the full serving table.

    If the workspace has no serving table, it is initialized from the input table ``ad_traffic``.
    """
    table = Workspace.open(spark, workspace).traffic()
    table.create_if_absent(read_table(spark, data_dir, "ad_traffic"))
    load_traffic(_recompute_traffic(spark, data_dir, RunDateRange.of(run_day)), table)
    return table.read()


def ad_traffic_backfill(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Backfill traffic counts for all days using the same logic as the nightly load.

    Each run writes a full new version of a separate table. The serving table is not modified.
    """
    counts = traffic.traffic_from_events(*read_parsed_events(spark, data_dir))
    return write_edition(
        counts, Workspace.open(spark, workspace).output("recounted_ad_traffic")
    )


def ad_clickthrough_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct impressions, clicked impressions and clickthrough rate per ad and day."""
    return traffic.daily_clickthrough(*read_parsed_events(spark, data_dir))


def late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily ad counts that changed after midnight due to late-arriving events."""
    return traffic.find_restatements(*read_parsed_events(spark, data_dir))


def stored_traffic_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY
) -> DataFrame:
    """Compare the serving table with recomputed counts; return missing, extra and stale rows."""
    days = RunDateRange.of(first_day, last_day)
    stored_df = read_table(spark, data_dir, "ad_traffic")
    return traffic.detect_drift(
        stored_df, _recompute_traffic(spark, data_dir, days), days
    )


def top_ads_daily(spark: SparkSession, data_dir: str, *, places: int = 10) -> DataFrame:
    """Return each day's top ads by clicked impressions, with each ad's share."""
    return traffic.rank_top_ads(*read_parsed_events(spark, data_dir), places)


def business_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the serving table by day, week and month, including active and new ads."""
    return reports.build_period_report(read_table(spark, data_dir, "ad_traffic"))


def rolling_ad_clickthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's rolling weekly traffic and clickthrough rate, and the prior week's rate."""
    return reports.compute_rolling_weekly_traffic(
        read_table(spark, data_dir, "ad_traffic")
    )


def _recompute_traffic(
    spark: SparkSession, data_dir: str, days: RunDateRange
) -> DataFrame:
    return traffic.traffic_from_events(
        *read_parsed_events(spark, data_dir, shown_on=days)
    )
