"""Tests for the three warehouse load paths and the daily batch. Edge-case IDs are synthetic."""

from datetime import date, datetime

import pytest

from beaconlake.jobs import advertising
from beaconlake.jobs.steps import Step, StepsFailedError, run_steps
from beaconlake.operators.periods import RunDateRange, get_run_day
from beaconlake.plans import sql, warehouse
from beaconlake.sinks.buckets import BucketedTable
from beaconlake.sinks.staging import read_staged, stage_csv
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.inputs import make_timestamp, make_event

MULTIBYTE_ID = "é" * 33


@pytest.fixture
def edge_cases(tables):
    events = [
        make_event("plain", "a", make_timestamp("10:00")),
        make_event("midnight", "a", make_timestamp("2019-06-07 00:00")),
        make_event(
            "day late", "a", make_timestamp("23:59"), make_timestamp("2019-06-07 00:01")
        ),
        make_event(
            "month late",
            "a",
            make_timestamp("2019-05-31 23:59"),
            make_timestamp("2019-06-01 00:01"),
        ),
        make_event(
            "unpadded", "a", make_timestamp("10:00"), partition_1="6", partition_2="006"
        ),
        make_event("signed", "a", make_timestamp("10:00"), partition_1="+6"),
        make_event("unreadable", "a", "2019-06-06T10:00:00", make_timestamp("10:00")),
        make_event("without ad", None, make_timestamp("10:00")),
        make_event(MULTIBYTE_ID, "a", make_timestamp("10:00")),
    ]
    tables.add("raw_impressions", *events)
    tables.add("raw_clicks", *events[:2])
    return tables.path


@pytest.mark.parametrize(
    "load, table, loaded, refused",
    [
        (
            warehouse.warehouse_copy_impressions,
            "copy_impressions",
            ["midnight", "day late"],
            ["ad_id is null", "impression_id is over 64 bytes"],
        ),
        (
            warehouse.external_load_impressions,
            "external_impressions",
            ["midnight", "midnight", "day late", MULTIBYTE_ID],
            ["ad_id is null"],
        ),
        (
            warehouse.external_load_raw_impressions,
            "external_raw_impressions",
            ["midnight", MULTIBYTE_ID],
            ["ad_id is null", "occurred_at is unreadable"],
        ),
    ],
)
def test_load_path_handles_edge_cases_and_recovers_from_failure(
    spark, edge_cases, workspace, fail_once, load, table, loaded, refused
):
    fail_once(BucketedTable, "insert", after=True)
    with pytest.raises(OSError):
        load(spark, edge_cases, workspace=workspace.root.path)
    rows = load(spark, edge_cases, workspace=workspace.root.path).collect()
    assert sorted(row.impression_id for row in rows) == sorted(
        ["plain", "unpadded", *loaded]
    )
    quarantined_rows = spark.read.parquet(workspace.quarantine(table).path).collect()
    assert sorted(row.reason for row in quarantined_rows) == refused


def test_daily_loads_match_single_date_range_load(spark, edge_cases, workspace):
    for day in ("2019-06-06", "2019-06-07"):
        incremental_df = warehouse.external_load_clicks(
            spark,
            edge_cases,
            first_day=day,
            last_day=day,
            workspace=workspace.root.path,
        )
    assert_same_rows(incremental_df, warehouse.external_load_clicks(spark, edge_cases))


def test_reconciliation_reports_missing_and_duplicate_rows_per_load_path(
    spark, edge_cases
):
    reconciliation_df = warehouse.reconcile_warehouse(spark, edge_cases).filter(
        "event_type = 'impressions'"
    )
    assert_same_rows(
        reconciliation_df.drop("event_type"),
        [
            (date(2019, 5, 31), 1, 0, 0, 0, False),
            (date(2019, 6, 6), 6, 3, 4, 3, False),
            (date(2019, 6, 7), 1, 1, 2, 1, False),
        ],
    )


def test_staging_round_trips_strings_and_overwrites_previous_output(spark, folder):
    texts = [
        "",
        None,
        " a ",
        "a,b",
        '"',
        '""',
        'a"b',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
    ]
    texts += [
        "#x",
        "é😀",
        "null",
        "\\N",
        "\t",
        "\0",
        "\N{BYTE ORDER MARK}a",
        "x" * 70_000,
    ]
    rows = [
        (first, second, make_timestamp("10:00:00.123"))
        for first in texts
        for second in texts
    ]
    df = spark.createDataFrame(
        [*rows, ("a", "b", None)], "a string, b string, at timestamp"
    )
    stage_csv(df.limit(3), folder)
    stage_csv(df, folder)
    assert_same_rows(read_staged(folder, df.schema), df)


def test_staging_preserves_byte_order_mark_at_start_of_file(spark, folder):
    df = spark.createDataFrame(
        [("\N{BYTE ORDER MARK}a", make_timestamp("10:00"))], "a string, at timestamp"
    )
    stage_csv(df, folder)
    assert_same_rows(read_staged(folder, df.schema), df)


def test_run_day_is_utc_date_of_scheduled_start():
    assert get_run_day("2019-06-07T01:00:00+02:00") == date(2019, 6, 6)
    assert get_run_day(datetime(2019, 6, 6, 23, 59)) == date(2019, 6, 6)
    assert RunDateRange.of("2019-12-31").end == date(2020, 1, 1)
    with pytest.raises(ValueError):
        RunDateRange.of("2019-06-07", "2019-06-06")


def test_failed_step_is_retried_once_then_dependents_are_skipped(folder):
    calls = []
    remaining_failures = {"flaky": 1, "broken": 2}

    def make_step(name, *dependencies):
        def action():
            calls.append(name)
            if remaining_failures.get(name):
                remaining_failures[name] -= 1
                raise OSError(name)

        return Step(name, action, dependencies)

    steps = [
        make_step("flaky"),
        make_step("broken", "flaky"),
        make_step("last", "broken"),
        make_step("apart"),
    ]
    with pytest.raises(StepsFailedError) as exc_info:
        run_steps(steps, folder)
    assert (exc_info.value.failed, exc_info.value.skipped) == (["broken"], ["last"])
    assert sorted(calls) == ["apart", "broken", "broken", "flaky", "flaky"]
    calls.clear()
    run_steps(steps, folder)
    assert calls == ["broken", "last"]


def test_daily_batch_loads_only_new_files_and_preserves_earlier_days(
    spark, tables, workspace
):
    for day in ("2019-06-30", "2019-07-01"):
        impressions = [
            make_event(f"{day} {suffix}", "a", make_timestamp(f"{day} 10:00"))
            for suffix in "ijk"
        ]
        tables.add("raw_impressions", *impressions)
        tables.add("raw_clicks", impressions[0])
        workspace_path = workspace.root.path
        warehouse.daily_batch_run(
            spark, tables.path, scheduled_start=day, workspace=workspace_path
        )
    traffic_df = workspace.traffic().read()
    assert_same_rows(traffic_df, [("a", "2019-06-30", 2, 1), ("a", "2019-07-01", 2, 1)])
    for table in ("impressions", "copy_advertising", "external_raw_impressions"):
        assert workspace.table(table).count() == 6


def test_daily_batch_resumes_after_failed_extract(
    spark, edge_cases, workspace, fail_once
):
    for _ in range(2):
        fail_once(advertising, "refresh")
    with pytest.raises(StepsFailedError) as exc_info:
        warehouse.daily_batch_run(spark, edge_cases, workspace=workspace.root.path)
    assert exc_info.value.skipped == [
        "ad_traffic",
        "copy_advertising",
        "external_advertising",
        "stage_advertising",
    ]
    report_df = warehouse.daily_batch_run(
        spark, edge_cases, workspace=workspace.root.path
    )
    assert_matches_sql(report_df, sql.get_plan_sql("daily_batch_run"), edge_cases)
    assert_same_rows(workspace.traffic().read(), [("a", "2019-06-06", 4, 1)])
