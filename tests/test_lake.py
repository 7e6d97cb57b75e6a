"""Tests for incremental crawls and lake loads. Files are synthetic, some deliberately malformed."""

import json
import logging
from datetime import date

import pytest
from pyspark.errors import ParseException, PythonException

from beaconlake.folders import Folder
from beaconlake.jobs import adhoc, etl
from beaconlake.jobs.reconcile import reconcile_lake
from beaconlake.operators.events import conform_to_schema, to_lake_rows
from beaconlake.plans import lake
from beaconlake.schemas import IMPRESSIONS, LAKE_SCHEMAS
from beaconlake.sinks.lake import LakeTable
from beaconlake.sources import raw_files
from beaconlake.sources.tables import read_table, register_table
from tests.comparison import assert_same_rows, get_physical_plan
from tests.inputs import (
    InputTables,
    make_timestamp,
    make_event,
    make_raw_file,
    make_traffic_row,
)

HOUR_PARTITION_PATH = "impressions/2019/06/06/10"


def test_conform_to_schema_renames_casts_and_drops_columns(spark):
    df = spark.createDataFrame(
        [("7", "x", "2019-06-06 10:00")], "a string, b string, t string"
    )
    target_schema = "number int, b int, t timestamp, absent string"
    assert_same_rows(
        conform_to_schema(df, target_schema, {"number": "a"}), [(7, None, None, None)]
    )


def test_lake_rows_are_partitioned_by_arrival_time_and_never_dropped(spark, tables):
    tables.add(
        "raw_impressions",
        make_event(
            "late",
            " A",
            make_timestamp("2019-05-31 23:59:59.999"),
            make_timestamp("2019-06-01 00:01"),
        ),
        make_event(None, "é", "yesterday", make_timestamp("10:00"), partition_1="June"),
        make_event(
            "unset clock",
            "a",
            make_timestamp("1601-01-01 00:00"),
            make_timestamp("10:00"),
        ),
    )
    assert_same_rows(
        lake.impressions_etl(spark, tables.path),
        [
            ("late", " A", make_timestamp("2019-05-31 23:59:59.999"), 2019, 6),
            (None, "é", None, 2019, None),
            ("unset clock", "a", make_timestamp("1601-01-01 00:00"), 2019, 6),
        ],
    )


def test_lake_preserves_timestamps_in_gregorian_cutover_gap(spark, tables):
    tables.add(
        "raw_impressions",
        make_event(
            "i", "a", make_timestamp("1582-10-10 10:00"), make_timestamp("10:00")
        ),
    )
    assert lake.impressions_etl(
        spark, tables.path
    ).first().occurred_at == make_timestamp("1582-10-10 10:00")


@pytest.mark.parametrize("after", [False, True])
def test_failed_load_is_recovered_before_new_files(
    spark, tables, workspace, fail_once, after
):
    def run_etl():
        return lake.impressions_etl(spark, tables.path, workspace=workspace.root.path)

    tables.add(
        "raw_impressions", *[make_event("first", "a", make_timestamp("10:00"))] * 2
    )
    fail_once(LakeTable, "append", after=after)
    with pytest.raises(OSError):
        run_etl()
    tables.add("raw_impressions", make_event("older", "a", make_timestamp("08:00")))
    assert_same_rows(
        run_etl().select("impression_id"), [("first",), ("first",), ("older",)]
    )


def test_append_retry_completes_partial_write_idempotently(spark, folder, fail_once):
    table = LakeTable(folder, "id string, year int, month int")
    df = spark.createDataFrame([("a", 2019, 5), ("b", 2019, 6)], table.schema)
    table.append(df, "earlier load")
    fail_once(Folder, "move_to", call_no=3)
    with pytest.raises(OSError):
        table.append(df, "load")
    assert table.read().count() == 3
    table.append(df, "load")
    table.append(df, "load")
    assert_same_rows(table.read(), df.union(df))


def test_raw_lines_are_parsed_or_quarantined(spark, tables, workspace):
    lines = [
        '{"impression_id": 12, "ad_id": 1.0, "occurred_at": "2019-06-06 10:00:00", "new": 1}\r',
        '{"impression_id": {"id": "x"}, "AD_ID": "a", "click_id": "c", "occurred_at": 5}',
        " \t\r",
        '["no object"]',
        '{"cut": "off',
    ]
    tables.add(
        "raw_files",
        make_raw_file(f"{HOUR_PARTITION_PATH}/_odd name", "\n".join(lines)),
        make_raw_file(f"{HOUR_PARTITION_PATH}/unreadable.gz", None),
        make_raw_file("impressions/2019/6/06/10/stray.gz", "{}"),
    )
    assert_same_rows(
        lake.raw_files_to_lake(spark, tables.path, workspace=workspace.root.path),
        [
            ("impressions", "12", None, None, make_timestamp("10:00"), 2019, 6),
            ("impressions", None, None, None, None, 2019, 6),
        ],
    )
    bad_lines_df = etl.get_bad_lines_table(workspace, IMPRESSIONS).read()
    assert_same_rows(
        bad_lines_df,
        [(f"data/raw/ad/{HOUR_PARTITION_PATH}/_odd name", line) for line in lines[3:]],
    )


def test_raw_file_import_requires_shared_storage(
    spark, small_data, workspace, monkeypatch
):
    # Simulate non-shared storage, where executors cannot see the driver's writes.
    monkeypatch.setattr(Folder, "write_bytes", lambda *_: None)
    with pytest.raises(PythonException, match="not a folder that all executors share"):
        lake.raw_files_to_lake(spark, small_data, workspace=workspace.root.path)
    assert not (workspace.root / "imported").exists()


def test_late_arriving_file_in_old_partition_is_loaded(spark, tables):
    tables.add(
        "raw_files",
        make_raw_file("impressions/2019/06/02/10/a.gz", "{}\n{}\n", "2019-06-02 10:15"),
        make_raw_file("impressions/2019/05/28/10/b.gz", "{}", "2019-06-03 00:00"),
    )
    report_df = lake.incremental_file_etl(spark, tables.path).filter(
        "event_type = 'impressions'"
    )
    assert_same_rows(report_df.drop("event_type"), [(1, 2, 2), (2, 1, 3), (3, 0, 3)])


def test_crawls_add_columns_and_log_missing_files(
    spark, tables, workspace, tmp_path, caplog
):
    retained_file = make_raw_file(f"{HOUR_PARTITION_PATH}/kept.gz", '{"a": 1}')
    tables.add(
        "raw_files",
        retained_file,
        make_raw_file(f"{HOUR_PARTITION_PATH}/gone.gz", '{"b": null}'),
    )
    lake.crawl_raw_schema(spark, tables.path, workspace=workspace.root.path)
    updated_tables = InputTables(tmp_path / "later")
    updated_tables.add(
        "raw_files",
        retained_file,
        make_raw_file(f"{HOUR_PARTITION_PATH}/new.gz", '{"a": "x", "A": [1]}', "13:00"),
    )
    with caplog.at_level(logging.WARNING):
        columns_df = lake.crawl_raw_schema(
            spark, updated_tables.path, workspace=workspace.root.path
        )
    assert_same_rows(
        columns_df.drop("table_name"),
        [
            ("a", "number,string", 2, make_timestamp("12:00")),
            ("b", "", 1, make_timestamp("12:00")),
            ("A", "array", 1, make_timestamp("13:00")),
        ],
    )
    assert "1 crawled files have vanished" in caplog.text


def test_recrawl_does_not_duplicate_partitions(spark, tables, workspace):
    tables.add("raw_files", make_raw_file(f"{HOUR_PARTITION_PATH}/a.gz", "{}\nbad\n\n"))
    lake.crawl_raw_partitions(spark, tables.path, workspace=workspace.root.path)
    tables.add("raw_files", make_raw_file(f"{HOUR_PARTITION_PATH}/b.gz", None, "13:00"))
    assert_same_rows(
        lake.crawl_raw_partitions(spark, tables.path, workspace=workspace.root.path),
        [
            (
                "raw_impressions",
                "2019",
                "06",
                "06",
                "10",
                2,
                1,
                1,
                make_timestamp("13:00"),
            )
        ],
    )


def test_raw_scan_exposes_fields_outside_lake_schema(spark, tables):
    record = {"ad_id": "a", "occurred_at": "soon", "geo": {"city": "X"}, "Beta": True}
    tables.add(
        "raw_files", make_raw_file(f"{HOUR_PARTITION_PATH}/a.gz", json.dumps(record))
    )
    assert_same_rows(
        lake.scan_raw_files(spark, tables.path).select(
            "ad_id", "occurred_at", "other_members"
        ),
        [("a", "soon", [("Beta", "true"), ("geo", '{"city":"X"}')])],
    )


def test_duplicate_json_keys_do_not_fail_jobs(spark, tables):
    line = '{"ad_id": "a", "ad_id": "a", "x": 1, "x": 1}'
    tables.add("raw_files", make_raw_file(f"{HOUR_PARTITION_PATH}/a.gz", line))
    for plan in (lake.scan_raw_files, lake.raw_files_to_lake):
        assert [row.ad_id for row in plan(spark, tables.path).collect()] == ["a"]


def test_extract_is_idempotent_per_run_day(spark, tables, workspace):
    def run_extract(run_day, **options):
        advertising_df = lake.extract_advertising(
            spark,
            tables.path,
            run_day=run_day,
            workspace=workspace.root.path,
            **options,
        )
        return sorted(row.month for row in advertising_df.collect())

    tables.add("raw_impressions", make_event("i", "a", make_timestamp("10:00")))
    assert run_extract("2019-05-31") == [5]
    assert run_extract("2019-06-06") == run_extract("2019-06-06") == [5, 6]
    assert run_extract("2019-06-07") == [5, 6, 6]
    assert run_extract("2019-06-08", replace=True) == [5, 6]


def test_rebuild_overwrites_only_target_month(spark, tables, workspace):
    def rebuild():
        result_df = lake.rebuild_advertising_partitions(
            spark, tables.path, month="2019-06", workspace=workspace.root.path
        )
        return result_df.select("impression_date", "row_count")

    impressions = make_event("i", "a", make_timestamp("2019-05-31 10:00")), make_event(
        "j", "a", make_timestamp("10:00")
    )
    tables.add("raw_impressions", *impressions)
    rebuild()
    tables.add("raw_impressions", *impressions)
    assert_same_rows(rebuild(), [(date(2019, 5, 31), 1), (date(2019, 6, 6), 2)])


def test_reconciliation_detects_mismatches_despite_equal_row_counts(
    spark, tables, workspace
):
    tables.add(
        "raw_impressions",
        make_event("x", None, make_timestamp("10:00")),
        make_event("y", "a", "?", make_timestamp("11:00")),
    )
    raw_df = read_table(spark, tables.path, "raw_impressions")
    swapped_ids_df = spark.createDataFrame(
        [(None, "x", make_timestamp("10:00"), 2019, 6)], LAKE_SCHEMAS["impressions"]
    )
    lake_df = (
        to_lake_rows(raw_df, IMPRESSIONS)
        .filter("impression_id = 'y'")
        .union(swapped_ids_df)
    )
    assert_same_rows(
        reconcile_lake(raw_df, lake_df, IMPRESSIONS, workspace),
        [("impressions", 2019, 6, 2, 2, 1, 1)],
    )


def test_adhoc_queries_bind_parameters_and_are_read_only(spark, tables, workspace):
    tables.add(
        "ad_traffic",
        make_traffic_row("a", "d", 1, 2),
        make_traffic_row("' OR ''='", "d", 3, 4),
    )
    table_name = register_table(spark, tables.path, "ad_traffic", workspace.database)
    query = "SELECT clicks FROM ad_traffic WHERE ad_id = ?;"
    assert_same_rows(adhoc.run_query(workspace, query, ["' OR ''='"]), [(4,)])
    for statement in (
        "DROP TABLE ad_traffic",
        "INSERT INTO ad_traffic SELECT * FROM ad_traffic",
    ):
        with pytest.raises(ParseException):
            adhoc.run_query(workspace, statement)
    assert spark.table(table_name).count() == 2
    assert spark.catalog.currentDatabase() == "default"


def test_small_file_scan_uses_default_parallelism(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "1m")
    file_names = [str(i) for i in range(5 * spark.sparkContext.defaultParallelism)]
    partition_dir = tmp_path / raw_files.RAW_PREFIX / HOUR_PARTITION_PATH
    partition_dir.mkdir(parents=True)
    for name in file_names:
        (partition_dir / name).write_text(name)
    files = raw_files.from_folder(Folder(spark, str(tmp_path)), IMPRESSIONS)
    for df in (files.listing, files.lines):
        assert "Coalesce" not in get_physical_plan(df)
        assert df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert files.listing.count() == len(file_names)
    expected = [
        (f"{raw_files.RAW_PREFIX}/{HOUR_PARTITION_PATH}/{name}", name)
        for name in file_names
    ]
    assert_same_rows(files.lines.select("object_key", "line"), expected)
