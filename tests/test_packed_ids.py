"""Test that IDs are shuffled and stored compactly and round-trip unchanged. All IDs are synthetic."""

import gzip
import re
from pathlib import Path

import pyarrow.parquet as pq

from beaconlake.functions.packed_ids import pack_ids, unpack_ids
from beaconlake.sinks.buckets import BucketedTable
from beaconlake.sinks.staging import stage_csv
from tests.comparison import assert_same_rows, get_physical_plan
from tests.inputs import uuid_of

UUID = uuid_of("a")
# Includes a 16-character string and the UUID whose hex digits encode the same bytes.
UUID_LIKE_IDS = [
    "A" * 16,
    "41414141-4141-4141-4141-414141414141",
    "\0" + "A" * 16,
    "A" * 15,
]
SAMPLE_IDS = [
    UUID,
    UUID.upper(),
    f"{UUID}\n",
    UUID.replace("-", ""),
    "",
    "é" * 8,
    *UUID_LIKE_IDS,
]


def test_uuid_packs_to_sixteen_bytes_and_all_ids_round_trip(spark):
    ids_df = spark.createDataFrame(
        [(text, text) for text in (*SAMPLE_IDS, None)], "text string, id string"
    )
    packed_df = pack_ids(ids_df, ["id"])
    packed_by_id = dict(packed_df.collect())
    assert len(packed_by_id[UUID]) == 16 and packed_by_id[None] is None
    assert len({bytes(packed_by_id[text]) for text in SAMPLE_IDS}) == len(SAMPLE_IDS)
    assert_same_rows(unpack_ids(packed_df, ["id"]), ids_df)


def test_staged_files_are_gzipped(spark, folder):
    stage_csv(spark.range(2).coalesce(1), folder)
    (file,) = Path(folder.path).glob("part-*")
    assert gzip.decompress(file.read_bytes()) == b"id\n0\n1\n"


def test_bucketed_insert_packs_ids_before_shuffle_and_writes_sorted_files(
    spark, workspace, folder, monkeypatch
):
    id_rows = [(text,) for text in (*SAMPLE_IDS, *map(uuid_of, range(100)))]
    ids_df = spark.createDataFrame(id_rows, "ad_id string")
    physical_plans = []
    original_insert = type(ids_df.write).insertInto

    def record_plan_and_insert(writer, *args, **kwargs):
        physical_plans.append(get_physical_plan(writer._df))
        original_insert(writer, *args, **kwargs)

    monkeypatch.setattr(type(ids_df.write), "insertInto", record_plan_and_insert)
    table = BucketedTable(workspace.table_name("ads"), folder, ("ad_id",))
    table.create_if_absent("ad_id string", ids_df)
    table.insert(ids_df)
    assert re.search(r"(?s)unhex\(.*\) Exchange", physical_plans[0])
    assert_same_rows(table.read(), id_rows)
    for file in map(pq.ParquetFile, Path(folder.path).glob("part-*")):
        stored_ids = file.read()["ad_id"].to_pylist()
        assert stored_ids == sorted(stored_ids)
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"
