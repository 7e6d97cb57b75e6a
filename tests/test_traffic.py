"""Tests for click matching and traffic aggregation, using one day of handwritten events."""

from datetime import date

import pytest

from beaconlake.jobs.advertising import load_traffic
from beaconlake.operators.traffic import traffic_from_advertising
from beaconlake.plans import lake, quality, traffic
from beaconlake.sinks.keyed import MissingTableError
from tests.comparison import assert_same_rows
from tests.inputs import make_timestamp, make_event, make_traffic_row

DAY = "2019-06-06"


@pytest.fixture
def day_of_events(tables):
    tables.add(
        "raw_impressions",
        make_event("clicked twice", "A", make_timestamp("00:00")),
        make_event("clicked before shown", "A", make_timestamp("10:00")),
        make_event("unclicked", "A", make_timestamp("23:59:59")),
        make_event(None, "A", make_timestamp("13:00")),
        make_event("next midnight", "A", make_timestamp("2019-06-07 00:00")),
        make_event("always clicked", "B", make_timestamp("11:00")),
        make_event("clicked under another ad", "C", make_timestamp("12:00")),
        make_event("without ad", None, make_timestamp("14:00")),
    )
    tables.add(
        "raw_clicks",
        make_event("clicked twice", "A", make_timestamp("00:00:05")),
        make_event(
            "clicked twice",
            "A",
            make_timestamp("00:01:05"),
            make_timestamp("2019-06-07 00:00"),
        ),
        make_event("clicked before shown", "A", make_timestamp("09:00")),
        make_event(None, "A", make_timestamp("13:00:01")),
        make_event("unknown", "A", make_timestamp("15:00")),
        make_event("always clicked", "B", make_timestamp("11:00")),
        make_event("clicked under another ad", "c", make_timestamp("12:00:01")),
        make_event("without ad", None, make_timestamp("14:00:01")),
    )
    return tables


def test_advertising_has_one_row_per_match_and_per_unclicked_impression(
    spark, day_of_events
):
    rows = lake.extract_advertising(spark, day_of_events.path).collect()
    assert len(rows) == 9
    assert sorted(row.ad_id for row in rows if row.click_at) == ["A", "A", "A", "B"]


def test_stored_traffic_counts_unclicked_impressions_and_requires_both_counts(
    spark, day_of_events
):
    expected = [("A", DAY, 2, 3)]
    assert_same_rows(traffic.ad_traffic_backfill(spark, day_of_events.path), expected)
    advertising_df = lake.extract_advertising(spark, day_of_events.path)
    assert_same_rows(traffic_from_advertising(advertising_df), expected)


def test_click_with_unparseable_timestamp_counts_as_unclicked(spark, day_of_events):
    day_of_events.add(
        "raw_clicks",
        make_event("always clicked", "B", "later", make_timestamp("11:01")),
    )
    traffic_df = traffic.ad_traffic_backfill(spark, day_of_events.path)
    assert_same_rows(traffic_df.filter("ad_id = 'B'"), [("B", DAY, 1, 1)])


def test_traffic_excludes_rows_with_null_ad_id(spark):
    rows = [
        (ad_id, make_timestamp("10:00"), click_at)
        for ad_id in ("A", None)
        for click_at in (make_timestamp("10:01"), None)
    ]
    advertising_df = spark.createDataFrame(rows, ["ad_id", "impression_at", "click_at"])
    assert_same_rows(traffic_from_advertising(advertising_df), [("A", DAY, 1, 1)])


def test_clickthrough_deduplicates_impressions(spark, day_of_events):
    day_of_events.add(
        "raw_impressions",
        make_event(
            "clicked twice", "A", make_timestamp("00:00"), make_timestamp("00:30")
        ),
    )
    assert_same_rows(
        traffic.ad_clickthrough_daily(spark, day_of_events.path),
        [
            ("A", DAY, 4, 2, 0.5),
            ("A", "2019-06-07", 1, 0, 0.0),
            ("B", DAY, 1, 1, 1.0),
            ("C", DAY, 1, 0, 0.0),
        ],
    )


def test_load_upserts_by_key_and_is_idempotent(spark, day_of_events, workspace):
    unaffected_rows = [("A", "2019-06-05", 7, 7), ("B", DAY, None, 1)]
    day_of_events.add(
        "ad_traffic",
        *(make_traffic_row(*row) for row in [("A", DAY, 9, 9), *unaffected_rows])
    )
    for _ in range(2):
        traffic_df = traffic.load_ad_traffic(
            spark, day_of_events.path, workspace=workspace.root.path
        )
        assert_same_rows(traffic_df, [("A", DAY, 2, 3), *unaffected_rows])


def test_load_raises_when_target_table_is_missing(workspace):
    with pytest.raises(MissingTableError):
        load_traffic(workspace.traffic().read(), workspace.traffic())
    assert not workspace.traffic().exists()


def test_late_arrival_at_midnight_restates_previous_day(spark, day_of_events):
    restated_df = traffic.late_arrival_restatement(spark, day_of_events.path)
    assert_same_rows(restated_df, [("A", DAY, 2, 2, 2, 3)])


def test_drift_treats_null_count_as_stale(spark, day_of_events):
    stored_rows = [
        ("A", DAY, 2, None),
        ("B", DAY, None, None),
        ("A", "2019-01-01", 1, 1),
    ]
    day_of_events.add("ad_traffic", *(make_traffic_row(*row) for row in stored_rows))
    assert_same_rows(
        traffic.stored_traffic_drift(spark, day_of_events.path),
        [
            ("A", DAY, "stale", 2, None, 2, 3),
            ("B", DAY, "extra", None, None, None, None),
        ],
    )


def test_top_ad_share_is_relative_to_all_ads(spark, day_of_events):
    top_ads_df = traffic.top_ads_daily(spark, day_of_events.path, places=1)
    assert_same_rows(top_ads_df, [(date(2019, 6, 6), 1, "A", 4, 2, 2 / 3)])


def test_match_audit_classifies_every_click_with_ad_id(spark, day_of_events):
    assert_same_rows(
        quality.click_match_audit(spark, day_of_events.path),
        [
            ("A", "matched", 2),
            ("A", "no_earlier_impression", 1),
            ("A", "incomplete", 1),
            ("A", "orphan", 1),
            ("B", "matched", 1),
            ("c", "other_ad", 1),
        ],
    )


def test_click_delay_is_measured_from_latest_preceding_impression(spark, day_of_events):
    day_of_events.add(
        "raw_impressions", make_event("clicked twice", "A", make_timestamp("00:00:50"))
    )
    assert_same_rows(
        quality.click_delay_by_ad(spark, day_of_events.path),
        [("A", 2, 2, 10.0, 14.5, 15.0), ("B", 1, 1, 0.0, 0.0, 0.0)],
    )


def test_rolling_window_spans_seven_calendar_days(spark, tables):
    rows = [
        ("2019-06-01", 3, 1),
        ("2019-06-07", None, 4),
        ("2019-06-08", 4, 0),
        ("soon", 9, 9),
    ]
    tables.add("ad_traffic", *(make_traffic_row("A", *row) for row in rows))
    assert_same_rows(
        traffic.rolling_ad_clickthrough(spark, tables.path).drop("ad_id"),
        [
            ("2019-06-01", 3, 1, 0.25, None),
            ("2019-06-07", 3, 5, 0.625, None),
            ("2019-06-08", 4, 4, 0.5, 0.25),
        ],
    )
