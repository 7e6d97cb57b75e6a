"""Test that final streaming results are independent of micro-batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from beaconlake.operators.alarms import DELIVERY_ALARMS
from beaconlake.operators.skew import HOT_KEY_THRESHOLD_SETTING
from beaconlake.plans import sql, streams
from beaconlake.sources.tables import read_table
from beaconlake.streaming import feeds
from beaconlake.streaming.attribution import ClickAttribution
from beaconlake.streaming.monitoring import AlarmMonitor, MetricRelay
from beaconlake.streaming.runs import StreamConfig, await_queries
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.inputs import (
    InputTables,
    make_timestamp,
    make_beacon_request,
    make_event,
    make_beacon_item,
    sample,
)

RAW_EVENT_TABLES = ("raw_impressions", "raw_clicks")


@pytest.fixture(scope="module")
def busy_hours(tmp_path_factory):
    """Write ten hours of dense data in three files per table, so related rows span micro-batches."""
    tables = InputTables(tmp_path_factory.mktemp("busy"))
    rng = random.Random(3)

    def make_random_event():
        occurred_at = make_timestamp("20:00", minutes=5 * rng.randrange(120))
        arrived_at = make_timestamp(
            str(occurred_at), minutes=rng.choice([0, 0, 1, 30, 60, 61, -5, -6])
        )
        reported_time = rng.choice(
            [*[occurred_at] * 20, make_timestamp("2031-01-01"), "unreadable"]
        )
        ids = (rng.choice([*candidates, None]) for candidates in ("ijk", "abcdefg"))
        return make_event(
            *ids, reported_time, arrived_at, click_id=rng.choice(["x", "y", None])
        )

    for file_no in range(3):
        tables.add("raw_impressions", *(make_random_event() for _ in range(400)))
        clicks = [make_random_event() for _ in range(200)]
        resent_clicks = (
            click | {"arrived_at": make_timestamp(str(click["arrived_at"]), minutes=59)}
            for click in clicks[:100]
        )
        tables.add("raw_clicks", *clicks, *resent_clicks)
        timestamps = [
            make_timestamp("10:00", seconds=rng.randrange(7200)) for _ in range(60)
        ]
        tables.add(
            "service_metrics",
            *(sample(timestamp, rng.choice([10, 9000])) for timestamp in timestamps),
        )
        tables.add(
            "beacon_requests",
            make_beacon_request(file_no, [make_beacon_item()] * (file_no + 1)),
        )
        tables.add(
            "metric_records", {"delivery_id": file_no, "record_no": 0, "record_id": "r"}
        )
    return tables.path


def test_attribution_with_hot_keys_on_both_sides(spark, busy_hours, configure):
    configure(HOT_KEY_THRESHOLD_SETTING, 8)
    attributed_df = streams.stream_click_attribution(spark, busy_hours)
    assert_matches_sql(
        attributed_df, sql.get_plan_sql("stream_click_attribution"), busy_hours
    )


def test_impression_is_unclicked_until_click_arrives(spark, tables, folder):
    attribution = ClickAttribution(folder)

    def process_events(table_name, *events):
        tables.add(table_name, *events)
        event_streams = (
            feeds.stream_table(spark, tables.path, name) for name in RAW_EVENT_TABLES
        )
        await_queries(
            attribution.start(*event_streams, StreamConfig(folder / "progress"))
        )
        return attribution.rows().select("impression_id", "click_at")

    impressions = make_event("clicked", "a", make_timestamp("10:45")), make_event(
        "ignored", "a", make_timestamp("10:45")
    )
    assert_same_rows(
        process_events("raw_impressions", *impressions),
        [("clicked", None), ("ignored", None)],
    )
    attributed_df = process_events(
        "raw_clicks",
        make_event("clicked", "a", make_timestamp("11:15"), make_timestamp("12:15")),
    )
    assert_same_rows(
        attributed_df, [("clicked", make_timestamp("11:15")), ("ignored", None)]
    )


def test_alarm_transitions_wait_for_window_close_and_are_retracted_by_late_samples(
    spark, tables, folder
):
    monitor = AlarmMonitor(folder, DELIVERY_ALARMS)

    def process_samples(*samples):
        tables.add("service_metrics", *samples)
        stream = feeds.stream_table(spark, tables.path, "service_metrics")
        await_queries(monitor.start(stream, StreamConfig(folder / "checkpoint")))
        return monitor.notices().select("minute_at", "state")

    assert_same_rows(
        process_samples(
            *(sample(make_timestamp(f"10:5{minute}"), 5000) for minute in (6, 7, 8))
        ),
        [],
    )
    assert_same_rows(
        process_samples(sample(make_timestamp("20:00"), 0)),
        [(make_timestamp("10:58"), "ALARM"), (make_timestamp("11:01"), "OK")],
    )
    assert_same_rows(process_samples(sample(make_timestamp("10:57"), 0)), [])


def test_records_are_acknowledged_in_delivery_order_across_batches(
    spark, tables, folder
):
    relay = MetricRelay(folder)
    for record_keys in ([(2, 1), (3, 0)], [(2, 0), (1, 0)]):
        records = (
            {"delivery_id": d, "record_no": n, "record_id": "r"} for d, n in record_keys
        )
        tables.add("metric_records", *records)
        stream = feeds.stream_table(spark, tables.path, "metric_records")
        await_queries(relay.start(stream, StreamConfig(folder / "progress")))
    acknowledged_keys = [row[:2] for row in relay.acknowledgements().collect()]
    assert acknowledged_keys == [(1, 0), (2, 0), (2, 1), (3, 0)]


def test_plan_with_trigger_interval_processes_new_data_until_stopped(
    spark, tables, workspace
):
    options = {"places": 1, "interval_seconds": 1, "workspace": workspace.root.path}
    with ThreadPoolExecutor() as pool:
        ranking_future = pool.submit(
            streams.stream_trending_ads, spark, tables.path, **options
        )
        while not (spark.streams.active or ranking_future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for ad_id, click_count in (("first", 1), ("overtaker", 2)):
                tables.add(
                    "raw_clicks",
                    *[make_event("i", ad_id, make_timestamp("10:00"))] * click_count,
                )
                query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(
        ranking_future.result().select("ad_id", "clicks"), [("overtaker", 2)] * 4
    )


def test_early_late_and_untimed_clicks_are_quarantined_with_reason(
    spark, tables, workspace
):
    arrival_times = {
        "early": "09:54:59",
        "earliest": "09:55",
        "latest": "11:00",
        "late": "11:00:01",
    }
    clicks = [
        make_event(name, "a", make_timestamp("10:00"), make_timestamp(arrived_at))
        for name, arrived_at in arrival_times.items()
    ]
    tables.add(
        "raw_clicks", *clicks, make_event("untimed", "a", None, make_timestamp("10:00"))
    )
    valid_df = streams.stream_deduplicate_clicks(
        spark, tables.path, workspace=workspace.root.path
    )
    assert_same_rows(valid_df.select("impression_id"), [("earliest",), ("latest",)])
    quarantined_df = spark.read.parquet(workspace.quarantine("unique_clicks").path)
    assert_same_rows(
        quarantined_df.select("impression_id", "reason"),
        [(reason, reason) for reason in ("early", "late", "untimed")],
    )
