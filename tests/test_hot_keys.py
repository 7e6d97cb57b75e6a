"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from beaconlake.cli import get_all_plans
from beaconlake.operators import skew
from beaconlake.operators.percentiles import aggregate_with_percentiles
from beaconlake.plans import sql
from tests.comparison import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.inputs import (
    InputTables,
    make_timestamp,
    make_event,
    sample,
    make_traffic_row,
    uuid_of,
)


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure(skew.HOT_KEY_THRESHOLD_SETTING, 20)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    """Build inputs with one hot key in impressions, one in clicks, one in both and one unmatched."""
    tables = InputTables(tmp_path_factory.mktemp("skewed"))
    rng, ad_id = random.Random(5), uuid_of("a")

    def make_random_timestamp():
        return make_timestamp("23:00", seconds=rng.randrange(0, 7200, 20))

    def generate_events(*hot_ids):
        for _ in range(150):
            impression_id = rng.choice(
                [*hot_ids, None, *map(str, rng.sample(range(60), 2))]
            )
            occurred_at = rng.choice([*[make_random_timestamp()] * 9, "unreadable"])
            yield make_event(
                impression_id,
                rng.choice([*[ad_id] * 8, "b", None]),
                occurred_at,
                make_random_timestamp(),
            )

    for _ in range(3):
        tables.add(
            "raw_impressions",
            *generate_events("1", "both"),
            make_event("2", ad_id, make_random_timestamp()),
        )
        tables.add(
            "raw_clicks",
            *generate_events("2", "both", "orphan"),
            make_event("1", ad_id, make_random_timestamp()),
        )
    latencies = (rng.choice([5, rng.lognormvariate(3, 2)]) for _ in range(600))
    gateway_metric = {"metric_name": "Latency", "namespace": "Gateway", "scope": "Prod"}
    tables.add(
        "service_metrics",
        *(
            sample(make_random_timestamp(), latency_ms, **gateway_metric)
            for latency_ms in latencies
        ),
    )
    panel = {"panel_id": 1, "statistic": "p95", "period_seconds": 3600}
    tables.add("dashboard_panels", gateway_metric | panel)
    days = [
        str(make_timestamp("00:00", days=-days_ago).date()) for days_ago in range(150)
    ]
    tables.add("ad_traffic", *(make_traffic_row(ad_id, day, 2, 1) for day in days))
    base_request = {
        "requested_at": make_timestamp("10:00"),
        "ad_id": ad_id,
        "limit_param": "70",
    }
    requests = (
        base_request | {"request_id": request_id, "start_param": day}
        for request_id, day in enumerate(days)
    )
    tables.add("traffic_requests", *requests)
    return tables.path


@pytest.mark.parametrize(
    "name",
    [
        "extract_advertising",
        "ad_traffic_backfill",
        "ad_clickthrough_daily",
        "late_arrival_restatement",
        "top_ads_daily",
        "click_match_audit",
        "click_delay_by_ad",
        "deduplicate_impressions",
        "distribute_by_ad",
        "arrival_lag_by_hour",
        "serve_ad_traffic",
        "ad_traffic_range_totals",
        "ops_dashboard",
        "metric_rollup",
        "metric_anomalies",
        "gateway_error_rates",
    ],
)
def test_plans_match_reference_sql_on_skewed_data(spark, skewed, name):
    assert_matches_sql(
        get_all_plans()[name](spark, skewed), sql.get_plan_sql(name), skewed
    )


def test_identical_hot_key_rows_are_salted_across_shards(spark):
    key_col = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    df = spark.range(600, numPartitions=10).select(key_col)
    shard_counts_df = (
        skew.HotKeys.find(df, ["key"])
        .scatter(df, "shard")
        .groupBy("key", "shard")
        .count()
    )
    assert shard_counts_df.agg(F.max("count"), F.sum("count")).first() == (20, 600)
    assert shard_counts_df.filter("key >= 0 AND shard > 0").isEmpty()


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_skew_aware_join_splits_hot_key_across_partitions(spark, configure, hot_side):
    configure(skew.HOT_KEY_THRESHOLD_SETTING, 10_000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids_df = spark.range(300_000)
    uniform_df = ids_df.selectExpr("id AS key")
    skewed_df = ids_df.selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    join_inputs = (
        (skewed_df, uniform_df) if hot_side == "left" else (uniform_df, skewed_df)
    )
    joined_df = skew.skew_aware_left_join(*join_inputs, ["key"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == (300_000 if hot_side == "left" else 399_999)
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_percentiles_of_hot_groups_are_exact(spark):
    rng = np.random.default_rng(1)
    groups = {
        "dense": 1000 + rng.random(3000) / 1e6,
        "tied": rng.integers(0, 3, 500).astype(float),
        "signed": rng.standard_cauchy(501) * 1e9,
        "two clumps": np.r_[rng.random(250) / 1e9, 1e12 + rng.random(250)],
        "small": np.array([1.0, 2.0]),
        None: rng.random(100),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = spark.createDataFrame([*rows, ("tied", None)], "name string, value double")
    result_df = aggregate_with_percentiles(
        df, ["name"], "value", {"median": 0.5, "p95": 0.95}
    )
    for name, *percentiles in result_df.collect():
        assert percentiles == pytest.approx(
            np.percentile(groups[name], [50, 95]), rel=1e-14
        )
    assert_same_rows(result_df.select("name"), [(name,) for name in groups])


def test_percentiles_with_overlapping_ranges_share_one_aggregation_buffer(spark):
    values = np.random.default_rng(2).normal(5, 0.01, 2000)
    rows = [*(("hot", float(value)) for value in values), ("silent", None)]
    df = spark.createDataFrame(rows, "name string, value double")
    percentiles = {
        "most": 1.0,
        "median": 0.5,
        "middle": 0.5,
        "next": 0.501,
        "least": 0.0,
    }
    result_df = aggregate_with_percentiles(df, ["name"], "value", percentiles)
    assert get_physical_plan(result_df).count("partial_percentile") == 1
    expected = np.quantile(values, list(percentiles.values())).tolist()
    assert_same_rows(
        result_df, [("hot", *expected), ("silent", *[None] * len(percentiles))]
    )
