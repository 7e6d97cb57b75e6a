"""Models of clickthrough, traffic and click validity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beaconlake.folders import materialize
from beaconlake.models import (
    dayparts,
    forecast,
    hour_effects,
    invalid_clicks,
    smoothing,
)
from beaconlake.models.click_model import MAX_CELL_WEIGHT, ClickModel
from beaconlake.models.profiles import count_hourly_events
from beaconlake.operators.events import with_event_time
from beaconlake.operators.periods import get_run_day
from beaconlake.plans._inputs import (
    FIRST_DAY,
    RUN_DAY,
    read_raw_events,
    read_parsed_events,
)
from beaconlake.sinks.batches import next_version_folder
from beaconlake.sources.tables import read_table
from beaconlake.workspace import Workspace


def smoothed_ad_clickthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each ad's clickthrough rate by shrinking it towards a prior fitted on all ads."""
    return smoothing.compute_smoothed_rates(*read_raw_events(spark, data_dir))


def hour_adjusted_clickthrough(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Compute each ad's clickthrough rate, adjusted for hour-of-day effects."""
    return hour_effects.compute_adjusted_rates(
        count_hourly_events(*read_parsed_events(spark, data_dir)), iterations
    )


def click_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: str = RUN_DAY,
    max_cell_weight: float = MAX_CELL_WEIGHT,
    workspace: str | None = None,
) -> DataFrame:
    """Fit a click model on the days before ``test_from``, save it and score the holdout set."""
    impressions, clicks = read_parsed_events(spark, data_dir)
    flagged = impressions.withColumn("held_out", col("occurred_at") >= test_from)
    counts = materialize(count_hourly_events(flagged, clicks, "held_out"))
    model_folder = next_version_folder(
        Workspace.open(spark, workspace).output("click_model")
    )
    ClickModel.fit(counts.filter("NOT held_out"), max_cell_weight).save(model_folder)
    return ClickModel.load(model_folder).score(
        counts.filter("held_out").drop("held_out")
    )


def ad_traffic_forecast(
    spark: SparkSession, data_dir: str, *, first_day: str = FIRST_DAY
) -> DataFrame:
    """Forecast each active ad's daily traffic for the week starting on ``first_day``."""
    traffic = read_table(spark, data_dir, "ad_traffic")
    return forecast.forecast_traffic(traffic, get_run_day(first_day))


def ad_daypart_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ads into four segments by their hour-of-day impression distribution."""
    return dayparts.cluster_ads(
        with_event_time(read_table(spark, data_dir, "raw_impressions"))
    )


def invalid_click_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each click for bot activity or fraud and report the signals it triggered."""
    return invalid_clicks.score_clicks(*read_parsed_events(spark, data_dir))
