"""Test the lake and raw tables as read by analysts and other engines. All files are synthetic."""

import json

import pyarrow.dataset as ds
import pytest

from beaconlake.folders import Folder
from beaconlake.jobs.compaction import compact
from beaconlake.jobs.raw_tables import CrawledTable
from beaconlake.plans import capture, lake
from beaconlake.schemas import IMPRESSIONS
from tests.comparison import assert_same_rows
from tests.inputs import (
    make_timestamp,
    make_beacon_request,
    make_event,
    make_beacon_item,
    make_raw_file,
)


def test_other_engines_read_lake_time_columns_as_timestamps(spark, tables, workspace):
    tables.add("raw_impressions", make_event("i", "a", make_timestamp("10:00:00.123")))
    tables.add("raw_clicks", make_event("i", "a", make_timestamp("10:01")))
    lake.publish_open_lake(spark, tables.path, workspace=workspace.root.path)
    table_path = workspace.lake("advertising").folder.path.removeprefix("file:")
    stored_rows = (
        ds.dataset(table_path, format="orc", partitioning="hive").to_table().to_pylist()
    )
    assert [
        (row["impression_at"], row["click_at"], row["month"]) for row in stored_rows
    ] == [(make_timestamp("10:00:00.123"), make_timestamp("10:01"), 6)]


def test_orc_edge_case_timestamps_round_trip_exactly(spark, tables):
    timestamps = [
        make_timestamp(f"1969-12-31 23:59:{s}")
        for s in ("58.500", "59", "59.001", "59.999")
    ]
    timestamps += [
        make_timestamp(f"1582-10-{day} 12:00") for day in ("04", "05", "14", "15")
    ]
    tables.add(
        "raw_impressions",
        *(
            make_event("i", "a", timestamp, make_timestamp("10:00"))
            for timestamp in timestamps
        ),
    )
    stored_df = lake.impressions_etl(spark, tables.path).select("occurred_at")
    assert_same_rows(stored_df, [(timestamp,) for timestamp in timestamps])


@pytest.mark.parametrize("moves_before_the_stop", [1, 2, 3])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tables, workspace, fail_once, moves_before_the_stop
):
    options = {"workspace": workspace.root.path}
    table = workspace.lake("impressions")
    for hour in (10, 11):
        timestamps = (
            make_timestamp(f"2019-{month}-06 {hour}:00") for month in ("05", "06", "06")
        )
        tables.add(
            "raw_impressions",
            *(make_event("i", "a", timestamp) for timestamp in timestamps),
        )
        expected = lake.impressions_etl(spark, tables.path, **options).collect()
    fail_once(Folder, "move_to", call_no=moves_before_the_stop, after=True)
    with pytest.raises(OSError):
        compact(table)
    assert_same_rows(table.read(), expected)
    report_df = lake.compact_event_tables(spark, tables.path, **options)
    counts_df = report_df.select("month", "row_count", "distinct_rows", "files_after")
    assert_same_rows(counts_df, [(5, 2, 2, 1), (6, 4, 2, 1)])
    compacted_files = sorted(table.read().inputFiles())
    compact(table)
    assert sorted(table.read().inputFiles()) == compacted_files
    assert_same_rows(lake.impressions_etl(spark, tables.path, **options), expected)


def test_compaction_splits_by_target_size_and_writes_one_file_per_task(
    spark, workspace
):
    data_exprs = (
        "md5(string(id)) AS impression_id",
        "'a' AS ad_id",
        "timestamp(id) AS occurred_at",
    )
    partition_exprs = "2019 AS year", "int(id % 3) + 1 AS month"
    impressions_df = spark.range(0, 24_000, 1, 16).selectExpr(
        *data_exprs, *partition_exprs
    )
    table = workspace.lake("impressions")
    table.append(impressions_df, "scattered")
    bytes_per_month = sum(file.length for file in table.folder.listing().collect()) / 3
    report_df = compact(table, int(bytes_per_month / 2.5))
    assert_same_rows(report_df.select("month", "files_after"), [(1, 3), (2, 3), (3, 3)])
    task_ids = {path.rpartition("/part-")[2][:5] for path in table.read().inputFiles()}
    assert len(task_ids) == 9
    assert_same_rows(table.read().select(*impressions_df.columns), impressions_df)


def test_schema_evolution_adds_new_json_fields_as_typed_columns(
    spark, tables, workspace
):
    initial_record = {"ad_id": "a", "Price": 1, "mixed": True, "never": None}
    evolved_record = {
        "price": True,
        "Price": 1.5,
        "mixed": 7,
        "geo": {"c": "X"},
        "it's`": [1],
        "slot": 2**40,
    }
    tables.add(
        "raw_files",
        make_raw_file(
            "impressions/2019/06/02/10/a.gz",
            json.dumps(initial_record) + "\n[]",
            "2019-06-02 11:00",
        ),
        make_raw_file(
            "impressions/2019/06/04/10/b.gz",
            json.dumps(evolved_record) + '\n{"partition_0": "12"}',
        ),
    )
    report_df = lake.register_raw_tables(
        spark, tables.path, workspace=workspace.root.path
    )
    assert_same_rows(
        report_df.drop("table_name"),
        [
            (1, "ad_id", "ad_id", "string", 1, 1, 1),
            (1, "Price", "price", "integer", 1, 1, 1),
            (1, "mixed", "mixed", "boolean", 1, 1, 1),
            (1, "never", "never", "string", 1, 0, 0),
            (2, "ad_id", "ad_id", "string", 3, 1, 1),
            (2, "Price", "price", "number", 3, 2, 2),
            (2, "mixed", "mixed", "string", 3, 2, 2),
            (2, "never", "never", "string", 3, 0, 0),
            (2, "price", "price_2", "boolean", 3, 1, 1),
            (2, "geo", "geo", "object", 3, 1, 1),
            (2, "it's`", "it_s_", "array", 3, 1, 1),
            (2, "slot", "slot", "integer", 3, 1, 1),
            (2, "partition_0", "partition_0_2", "string", 3, 1, 1),
        ],
    )
    table_name = CrawledTable(workspace, IMPRESSIONS).name
    result_df = spark.sql(f"SELECT partition_2, price, geo.c, slot FROM {table_name}")
    expected = [
        ("02", 1.0, None, None),
        ("04", 1.5, "X", 2**40),
        ("04", None, None, None),
    ]
    assert_same_rows(result_df, expected)


def test_capture_output_directory_can_be_crawled(spark, tables, workspace):
    tables.add(
        "beacon_requests",
        make_beacon_request(
            1, [make_beacon_item(), make_beacon_item(impression_id=...)]
        ),
    )
    capture.capture_impressions(spark, tables.path, workspace=workspace.root.path)
    report_df = lake.register_raw_tables(
        spark, tables.path, raw_tree=workspace.root.path
    )
    non_null_counts = dict(report_df.select("member_name", "filled_rows").collect())
    assert non_null_counts == {
        "impression_id": 1,
        "ad_id": 2,
        "occurred_at": 2,
        "received_at": 2,
    }
