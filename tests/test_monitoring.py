"""Test alarms, dashboards and counters on handwritten time series."""

import json

import pytest

from beaconlake.plans import monitoring, streams
from beaconlake.streaming.monitoring import MetricRelay
from tests.comparison import assert_same_rows
from tests.inputs import make_timestamp, make_event, sample


def timestamp_at_minute(minute):
    return make_timestamp("10:00", minutes=minute)


@pytest.fixture
def incident(tables):
    """Write metrics that breach at minutes 1, 2 and 4, average exactly the threshold at 3, and end at 4."""
    datapoints = [
        (0, 100),
        (1, 9000),
        (2, 5000),
        (3, 3000),
        (3, 5000),
        (3, "inf"),
        (4, 4001),
    ]
    tables.add(
        "service_metrics",
        *(sample(timestamp_at_minute(minute), value) for minute, value in datapoints)
    )
    return tables.path


def test_three_breaches_in_five_minutes_trigger_alarm(spark, incident):
    alarms_df = monitoring.delivery_stream_alarms(spark, incident)
    assert_same_rows(
        alarms_df.drop("resource", "metric_name"),
        [(timestamp_at_minute(4), 3, 4001.0), (timestamp_at_minute(5), 3, None)],
    )


def test_alarm_episode_peak_includes_triggering_breaches(spark, incident):
    episodes_df = monitoring.alarm_episodes(spark, incident)
    assert_same_rows(
        episodes_df,
        [
            (
                "r",
                "IncomingRecords",
                timestamp_at_minute(4),
                timestamp_at_minute(6),
                2,
                9000.0,
            )
        ],
    )


def test_alarm_clears_after_stream_ends(spark, incident):
    transitions_df = streams.stream_alarm_transitions(spark, incident).select(
        "minute_at", "state"
    )
    assert_same_rows(
        transitions_df,
        [(timestamp_at_minute(4), "ALARM"), (timestamp_at_minute(6), "OK")],
    )


def test_reporting_gap_requires_five_minutes_without_samples(spark, tables):
    tables.add(
        "service_metrics",
        *(sample(timestamp_at_minute(minute), "nan") for minute in (0, 5, 11, 11.5, 12))
    )
    gaps_df = monitoring.metric_reporting_gaps(spark, tables.path)
    assert_same_rows(
        gaps_df,
        [
            (
                "Delivery",
                "IncomingRecords",
                "r",
                "",
                timestamp_at_minute(6),
                timestamp_at_minute(11),
                5,
            )
        ],
    )


def test_each_panel_has_its_own_scope_statistic_and_period(spark, tables):
    panels = [
        (None, "Sum", 60),
        ("Prod", "p95", 86400),
        (None, "p99", 60),
        (None, "Sum", 0),
    ]
    for panel_id, (scope, statistic, period) in enumerate(panels):
        metric = {
            "namespace": "Delivery",
            "metric_name": "IncomingRecords",
            "scope": scope,
        }
        panel_config = {
            "panel_id": panel_id,
            "statistic": statistic,
            "period_seconds": period,
        }
        tables.add("dashboard_panels", metric | panel_config)
    prod_samples = sample(timestamp_at_minute(0), 10, scope="Prod"), sample(
        timestamp_at_minute(1), 30, scope="Prod"
    )
    tables.add("service_metrics", sample(timestamp_at_minute(0), 1), *prod_samples)
    assert_same_rows(
        monitoring.ops_dashboard(spark, tables.path).drop("resource"),
        [
            (0, "", timestamp_at_minute(0), 1, 1.0),
            (0, "Prod", timestamp_at_minute(0), 1, 10.0),
            (0, "Prod", timestamp_at_minute(1), 1, 30.0),
            (1, "Prod", make_timestamp("00:00"), 2, 29.0),
        ],
    )


def test_last_hour_covers_sixty_minutes_ending_at_anchor(spark, tables):
    tables.add(
        "raw_impressions",
        *(make_event("i", "a", timestamp_at_minute(minute)) for minute in (-60, -59, 1))
    )
    tables.add("raw_clicks", make_event("i", "a", timestamp_at_minute(0.9)))
    last_hour_df = monitoring.clickthrough_last_hour(
        spark, tables.path, anchor=str(timestamp_at_minute(0.5))
    )
    assert last_hour_df.count() == 60
    assert_same_rows(
        last_hour_df.filter("impressions + clicks > 0"),
        [(timestamp_at_minute(-59), 1, 0, 0.0), (timestamp_at_minute(0), 0, 1, None)],
    )


def test_malformed_counters_are_dropped_but_acknowledged(spark, tables, workspace):
    # Synthetic records; all but the first two are intentionally malformed.
    valid_counter = dict(
        namespace="Warehouse/Advertising",
        name="Clicks",
        at=str(timestamp_at_minute(0)),
        value=2,
    )
    payloads = [
        *map(
            json.dumps, (valid_counter, valid_counter, valid_counter | {"value": "2"})
        ),
        '{"name":"cut',
        None,
    ]
    for record_no, payload in enumerate(payloads):
        record = {
            "delivery_id": 1,
            "record_no": record_no,
            "record_id": "r",
            "payload": payload,
        }
        tables.add("metric_records", record)
    outcomes_df = streams.relay_metrics(
        spark, tables.path, workspace=workspace.root.path
    )
    assert_same_rows(
        outcomes_df.select("result", "published", "value"),
        [("Ok", True, 2.0)] * 2 + [("Ok", False, None)] * 3,
    )
    assert MetricRelay(workspace.output("metric_relay")).dropped.read().count() == 3
    clickthrough_df = monitoring.published_clickthrough(spark, tables.path)
    assert_same_rows(clickthrough_df, [(timestamp_at_minute(0), None, 4.0, None)])
