"""Test the physical plan optimizations needed to process large tables."""

import re

import pytest

from beaconlake.operators.load_paths import EXTERNAL, WAREHOUSE_ENTITIES
from beaconlake.operators.periods import RunDateRange
from beaconlake.operators.serving import query_ad_traffic
from beaconlake.operators.skew import HOT_KEY_THRESHOLD_SETTING
from beaconlake.plans import capture, lake, monitoring, serving, traffic
from beaconlake.schemas import EVENT_TYPES_BY_NAME
from tests.comparison import get_physical_plan


@pytest.mark.parametrize(
    "plan",
    [
        capture.explode_beacon_batches,
        capture.capture_outcomes,
        serving.validate_traffic_requests,
    ],
)
def test_validation_avoids_shuffles_and_python_udfs(spark, small_data, plan):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(plan(spark, small_data))
    )


def test_daily_load_prunes_partitions_and_pushes_down_date_filter(spark, small_data):
    impressions_df = lake.impressions_etl(spark, small_data)
    plan = get_physical_plan(
        EXTERNAL.select(
            impressions_df,
            WAREHOUSE_ENTITIES["impressions"],
            RunDateRange.of("2019-06-06"),
        )
    )
    assert re.search(r"PartitionFilters: .*year.*month", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(occurred_at", plan)


def test_lookup_filter_is_pushed_down_to_every_table_version(spark, small_data):
    traffic_df = traffic.load_ad_traffic(spark, small_data)
    plan = get_physical_plan(
        query_ad_traffic(traffic_df, "a", "2019-06-01", "2019-06-06")
    )
    assert len(re.findall(r"PushedFilters: .*EqualTo\(ad_id,a\)", plan)) >= 2


def test_last_hour_prunes_columns_and_pushes_down_arrival_filter(spark, small_data):
    plan = get_physical_plan(monitoring.clickthrough_last_hour(spark, small_data))
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<arrived_at:timestamp>"] * 2
    assert plan.count("GreaterThanOrEqual(arrived_at") == 2


def test_co_bucketed_tables_join_without_shuffle(
    spark, small_data, workspace, configure
):
    configure(HOT_KEY_THRESHOLD_SETTING, 5)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lake.distribute_by_ad(spark, small_data, workspace=workspace.root.path)
    impressions_df, clicks_df = (
        workspace.table(f"{name}_by_ad_edition_000000") for name in EVENT_TYPES_BY_NAME
    )
    assert "Exchange" not in get_physical_plan(
        impressions_df.join(clicks_df, "ad_id").groupBy("ad_id").count()
    )


def test_rank_limit_is_applied_before_shuffle(spark, small_data):
    plan = get_physical_plan(traffic.top_ads_daily(spark, small_data))
    assert re.search(r"row_number\(\), 11, Partial", plan)


def test_event_times_are_parsed_once(spark, small_data):
    assert (
        get_physical_plan(traffic.ad_clickthrough_daily(spark, small_data)).count(
            "RLIKE"
        )
        == 1
    )
