"""Test that sink writes are idempotent and tables remain readable after a failed write."""

import pytest
from pyspark.sql import functions as F

from beaconlake.folders import SHARED_FOLDER_SETTING, Folder, materialize
from beaconlake.sinks.batches import BatchTable, write_edition
from beaconlake.sinks.buckets import get_bucket_count
from beaconlake.sinks.keyed import KeyedTable, TimePartitioning
from tests.comparison import assert_same_rows

SCHEMA = "key string, value bigint"


@pytest.fixture
def rows(spark):
    return lambda **values: spark.createDataFrame(
        list(values.items()), SCHEMA
    ).coalesce(1)


def test_upsert_keeps_latest_value_even_if_null(folder, rows):
    table = KeyedTable(folder, SCHEMA, ("key",))
    table.create_if_absent(rows(a=1, b=1, c=1))
    table.upsert(rows(b=2, d=2))
    table.upsert(rows(b=None))
    table.create_if_absent(rows(z=9))
    assert_same_rows(table.read(), [("a", 1), ("b", None), ("c", 1), ("d", 2)])


def test_replayed_batch_is_ignored_even_after_compaction(folder, rows):
    table = KeyedTable(folder, SCHEMA, ("key",), {"value": F.sum}, compact_after=2)
    for batch_id in (0, 1, 1, 2, 2, 3, 0):
        table.upsert(rows(total=1, **{f"batch {batch_id}": batch_id}), batch_id)
    assert_same_rows(
        table.read(), [("total", 4), *((f"batch {n}", n) for n in range(4))]
    )
    assert len(table.superseded()) == 3


def test_compaction_rewrites_only_changed_day_partitions(spark, folder):
    table = KeyedTable(
        folder, SCHEMA, ("key",), periods=TimePartitioning("key"), compact_after=0
    )
    days = [f"1970-01-0{day}" for day in (2, 3, 4)]
    table.create_if_absent(
        spark.createDataFrame([(key, 0) for key in (*days, "no day")], SCHEMA)
    )
    for value, day in enumerate([days[0], days[1], days[0]], start=1):
        table.upsert(spark.createDataFrame([(day, value)], SCHEMA))
        assert spark.read.parquet(folder.glob("v*", last=1)[0].path).count() == 1
    assert_same_rows(table.read(), [*zip(days, (3, 2, 0)), ("no day", 0)])
    assert_same_rows(table.read({2, 3}), [(days[1], 2), (days[2], 0)])
    assert len(table.superseded()) == 4


def test_bucket_count_scales_with_data_size(spark):
    assert [get_bucket_count(spark, size) for size in (0, 3 * 2**30, 2**40)] == [
        4,
        8,
        2048,
    ]


def test_failed_upsert_leaves_table_unchanged(folder, rows, fail_once):
    table = KeyedTable(folder, SCHEMA, ("key",))
    table.create_if_absent(rows(a=1))
    fail_once(Folder, "move_to")
    with pytest.raises(OSError):
        table.upsert(rows(a=2))
    assert_same_rows(table.read(), [("a", 1)])
    table.upsert(rows(a=2))
    assert_same_rows(table.read(), [("a", 2)])


def test_batch_append_is_atomic_and_idempotent(folder, rows, fail_once):
    table = BatchTable(folder, SCHEMA)
    fail_once(Folder, "move_to")
    with pytest.raises(OSError):
        table.append(rows(lost=1), 0)
    assert table.read().isEmpty()
    for batch_id in (0, 0, 1):
        table.append(rows(a=batch_id), batch_id)
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])
    assert_same_rows(table.read(1), [("a", 1)])


def test_new_version_does_not_affect_readers_of_previous_version(folder, rows):
    first_version_df = write_edition(rows(a=1), folder)
    assert_same_rows(write_edition(rows(a=2), folder), [("a", 2)])
    assert_same_rows(first_version_df, [("a", 1)])


def test_intermediate_tables_are_materialized_in_shared_folder(spark, rows):
    files = materialize(rows(a=1)).inputFiles()
    shared_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(shared_path.removeprefix("file:") in file for file in files)
