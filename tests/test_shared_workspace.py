"""Test job reruns and different jobs sharing a workspace."""

from datetime import date

import pytest

from beaconlake.jobs import advertising
from beaconlake.plans import capture, lake, serving, traffic, warehouse
from tests.comparison import assert_same_rows
from tests.inputs import (
    make_timestamp,
    make_beacon_request,
    make_event,
    make_beacon_item,
    make_traffic_row,
    uuid_of,
)

AD, DAY = uuid_of("a"), "2019-06-06"


@pytest.fixture
def run(spark, tables, workspace):
    """Run a plan on the test's tables, always in the same workspace."""
    return lambda plan, **kwargs: plan(
        spark, tables.path, workspace=workspace.root.path, **kwargs
    )


@pytest.fixture
def two_views_and_a_click(tables):
    tables.add(
        "raw_impressions",
        make_event("i", AD, make_timestamp("10:00")),
        make_event("j", AD, make_timestamp("10:00")),
    )
    tables.add("raw_clicks", make_event("i", AD, make_timestamp("10:01")))


@pytest.mark.usefixtures("two_views_and_a_click")
def test_readers_do_not_modify_advertising_tables(tables, workspace, run):
    tables.add(
        "raw_impressions", make_event("k", AD, make_timestamp("2019-05-31 10:00"))
    )
    run(lake.rebuild_advertising_partitions)
    run(lake.extract_advertising)
    advertising_tables = workspace.lake(
        "advertising"
    ), advertising.get_event_month_table(workspace)
    files_before = [sorted(table.read().inputFiles()) for table in advertising_tables]
    tables.add("raw_impressions", make_event("later", AD, make_timestamp("11:00")))
    for name in ("advertising", "advertising_by_month"):
        assert (
            run(lake.adhoc_lake_sql, statement=f"SELECT count(*) FROM {name}").first()[
                0
            ]
            == 3
        )
    assert run(warehouse.external_load_advertising, last_day="2019-05-31").count() == 1
    run(lake.register_lake_partitions).collect()
    run(lake.publish_open_lake).collect()
    assert [
        sorted(table.read().inputFiles()) for table in advertising_tables
    ] == files_before


def test_readers_see_new_events_before_first_extract(tables, run):
    for expected_count, day in enumerate(("2019-06-30", "2019-07-01"), start=1):
        tables.add(
            "raw_impressions", make_event(day, AD, make_timestamp(f"{day} 10:00"))
        )
        loaded_df = run(
            warehouse.external_load_advertising, first_day=day, last_day=day
        )
        assert loaded_df.count() == expected_count
    assert [run(lake.extract_advertising).count() for _ in range(2)] == [2, 2]


@pytest.mark.usefixtures("two_views_and_a_click")
def test_backfill_removes_stale_keys_and_preserves_history(tables, run):
    tables.add("ad_traffic", make_traffic_row("old", "2019-01-01", 5, 6))
    assert_same_rows(run(traffic.ad_traffic_backfill), [(AD, DAY, 1, 1)])
    tables.add("raw_clicks", make_event("j", AD, make_timestamp("11:00")))
    assert_same_rows(run(traffic.ad_traffic_backfill), [])
    assert_same_rows(run(traffic.load_ad_traffic), [("old", "2019-01-01", 5, 6)])


def test_late_beacon_removes_stale_key_from_captured_traffic(tables, run):
    impressions = [make_beacon_item(), make_beacon_item(impression_id=uuid_of("j"))]
    tables.add(
        "beacon_requests",
        make_beacon_request(1, impressions),
        make_beacon_request(2, impressions[:1], "/clicks"),
    )
    assert_same_rows(run(capture.beacons_to_ad_traffic), [(AD, DAY, 1, 1)])
    tables.add("beacon_requests", make_beacon_request(3, impressions[1:], "/clicks"))
    assert_same_rows(run(capture.beacons_to_ad_traffic), [])


@pytest.mark.usefixtures("two_views_and_a_click")
def test_daily_batch_updates_served_traffic_and_skips_join_without_new_events(
    tables, run, monkeypatch
):
    tables.add(
        "traffic_requests",
        {"request_id": 1, "requested_at": make_timestamp("23:00"), "ad_id": AD},
    )
    assert run(serving.serve_ad_traffic).first().days == []
    run(warehouse.daily_batch_run)
    assert run(serving.serve_ad_traffic).first().days == [(DAY, 1, 1)]
    monkeypatch.delattr(advertising, "advertising_rows")
    row_counts = dict(
        run(warehouse.daily_batch_run, scheduled_start="2019-06-07").collect()
    )
    assert (row_counts["advertising"], row_counts["ad_traffic"]) == (2, 0)


def test_incremental_load_skips_processed_files(tables, run):
    tables.add("raw_impressions", make_event("first", AD, make_timestamp("10:00")))
    run(lake.impressions_etl)
    tables.make_unreadable("raw_impressions")
    assert run(lake.impressions_etl).count() == 1
    tables.add(
        "raw_impressions",
        make_event("second", AD, make_timestamp("09:00")),
        make_event("first", AD, make_timestamp("10:00")),
    )
    assert_same_rows(
        run(lake.impressions_etl).select("impression_id"), [("first",), ("second",)]
    )


def test_warehouse_loads_rows_with_zero_padded_partition_values(tables, run):
    partition_overrides = [
        {},
        {"partition_1": "00006"},
        {"partition_0": "02019"},
        {"partition_0": "9" * 9},
    ]
    for table_name in ("raw_impressions", "raw_clicks"):
        tables.add(
            table_name,
            *(
                make_event(str(override), AD, make_timestamp("10:00"), **override)
                for override in partition_overrides
            ),
        )
    row_counts = dict(run(warehouse.daily_batch_run).collect())
    assert {
        count for name, count in row_counts.items() if name.endswith(("ions", "icks"))
    } == {3}
    assert run(warehouse.warehouse_copy_clicks).count() == 3
    assert run(warehouse.external_load_impressions).count() == 3


@pytest.mark.usefixtures("two_views_and_a_click")
def test_audit_detects_missing_and_duplicate_daily_loads(tables, workspace, run):
    tables.add("raw_clicks", make_event("k", AD, make_timestamp("2019-06-07 10:00")))
    run(warehouse.daily_batch_run)
    table_name = workspace.table_name("copy_impressions")
    workspace.spark.table(table_name).write.insertInto(table_name)
    discrepancies_df = run(warehouse.verify_warehouse).filter(
        "missing_rows + surplus_rows > 0"
    )
    expected_missing = [
        (f"{load_path}_clicks", date(2019, 6, 7), 1, 0, 1, 0)
        for load_path in ("copy", "external")
    ]
    expected_missing.append(("external_raw_clicks", date(2019, 6, 7), 1, 0, 1, 0))
    assert_same_rows(
        discrepancies_df,
        [("copy_impressions", date(2019, 6, 6), 2, 4, 0, 2), *expected_missing],
    )
