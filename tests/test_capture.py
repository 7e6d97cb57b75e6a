"""Tests for beacon validation and ingestion. Requests are synthetic, many deliberately invalid."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from beaconlake.folders import Folder
from beaconlake.plans import capture, streams
from beaconlake.schemas import CLICKS, IMPRESSIONS
from beaconlake.sinks.batches import latest_version_folder
from beaconlake.streaming import capture as landing
from beaconlake.streaming.feeds import stream_table
from beaconlake.streaming.runs import StreamConfig
from tests.comparison import assert_same_rows
from tests.inputs import make_timestamp, make_beacon_request, make_beacon_item, uuid_of


def test_validation_assigns_first_matching_status_to_each_request(
    spark, tables, workspace
):
    cases = [
        (
            [make_beacon_item(), make_beacon_item(impression_id=...)],
            "/impressions",
            "accepted",
            2,
        ),
        ([make_beacon_item(ad_id="malformed")] * 500, "/impressions", "accepted", 500),
        ([make_beacon_item(click_id="c")], "/clicks", "accepted", 1),
        ([make_beacon_item()], "/Impressions", "unknown_resource", None),
        (None, "/clicks", "not_json", None),
        ('{"clicks": []} x', "/clicks", "not_json", None),
        ("null", "/clicks", "bad_envelope", None),
        ('{"clicks": {}}', "/clicks", "bad_envelope", None),
        ('{"clicks": ""}', "/clicks", "bad_envelope", None),
        ('{"clicks": [{}], "more": null}', "/clicks", "bad_envelope", None),
        ('{"impressions": [{}]}', "/clicks", "bad_envelope", None),
        ([], "/clicks", "bad_size", 0),
        ([None] * 501, "/clicks", "bad_size", 501),
        ([make_beacon_item(), None], "/clicks", "bad_item", 2),
        ([json.dumps(make_beacon_item())], "/clicks", "bad_item", 1),
        ([make_beacon_item(impression_id=...)], "/clicks", "bad_item", 1),
        ([make_beacon_item(impression_id=None)], "/impressions", "bad_item", 1),
        ([make_beacon_item(ad_id=7)], "/impressions", "bad_item", 1),
        ([make_beacon_item(click_id="c")], "/impressions", "bad_item", 1),
    ]
    tables.add(
        "beacon_requests",
        *(
            make_beacon_request(request_id, *case[:2])
            for request_id, case in enumerate(cases)
        )
    )
    validation_df = capture.validate_beacon_batches(
        spark, tables.path, workspace=workspace.root.path
    )
    assert_same_rows(
        validation_df,
        [(request_id, *case[2:]) for request_id, case in enumerate(cases)],
    )
    quarantined_df = spark.read.parquet(
        latest_version_folder(workspace.quarantine("requests")).path
    )
    assert quarantined_df.count() == len(cases) - 3
    assert quarantined_df.filter("request_id = 5").first().body == '{"clicks": []} x'


def test_explode_does_not_validate_items(spark, tables):
    tables.add(
        "beacon_requests",
        make_beacon_request(1, [{"ad_id": " a", "click_id": 5, "x": 1}, "text"]),
    )
    assert_same_rows(
        capture.explode_beacon_batches(spark, tables.path),
        [
            (1, 0, "impressions", None, None, " a", None),
            (1, 1, "impressions", *[None] * 4),
        ],
    )


def test_outcomes_report_first_malformed_field(spark, tables):
    items = [
        make_beacon_item(ad_id="x", click_id="y"),
        make_beacon_item(),
        make_beacon_item(occurred_at="2019-02-30 10:00:00"),
    ]
    tables.add(
        "beacon_requests",
        make_beacon_request(1, items, "/clicks"),
        make_beacon_request(2, [make_beacon_item(extra="x")]),
    )
    assert_same_rows(
        capture.capture_outcomes(spark, tables.path).drop("error_message"),
        [
            (1, 0, True, "click_id", 2),
            (1, 1, False, None, 2),
            (1, 2, True, "occurred_at", 2),
        ],
    )


def test_ingestion_resumes_without_duplicating_events(spark, tables, workspace):
    def ingest_impressions():
        impressions_df = capture.capture_impressions(
            spark, tables.path, workspace=workspace.root.path
        )
        return impressions_df.select("impression_id", "partition_1", "partition_3")

    tables.add(
        "beacon_requests",
        make_beacon_request(1, [make_beacon_item(), make_beacon_item(ad_id="x")]),
        make_beacon_request(2, "{"),
    )
    assert_same_rows(ingest_impressions(), [(uuid_of("i"), "06", "10")])
    tables.add(
        "beacon_requests",
        make_beacon_request(
            3, [make_beacon_item(impression_id=...)], received="2019-07-01 00:05"
        ),
    )
    assert_same_rows(
        ingest_impressions(), [(uuid_of("i"), "06", "10"), (None, "07", "00")]
    )

    root = Path(workspace.root.path.removeprefix("file:"))
    (june_file,) = root.glob("data/raw/ad/impressions/*2019/*06/*06/*10/*.gz")
    record = json.loads(gzip.decompress(june_file.read_bytes()))
    assert record == make_beacon_item(received_at="2019-06-06 10:00:00.000000")
    rejected_df = landing.read_rejected_beacons(workspace, IMPRESSIONS)
    assert_same_rows(
        rejected_df.select("request_id", "item_no", "reason"),
        [(1, 1, "ad_id"), (2, None, "not_json")],
    )


@pytest.mark.parametrize("failing_move", [1, 3])
def test_retried_batch_is_written_exactly_once(
    spark, tables, workspace, fail_once, failing_move
):
    def ingest_clicks():
        return capture.capture_clicks(spark, tables.path, workspace=workspace.root.path)

    tables.add(
        "beacon_requests",
        make_beacon_request(1, [make_beacon_item()], "/clicks"),
        make_beacon_request(2, "{", "/clicks"),
    )
    fail_once(Folder, "move_to", call_no=failing_move)
    with pytest.raises(StreamingQueryException):
        ingest_clicks()
    assert ingest_clicks().count() == 1
    assert landing.read_rejected_beacons(workspace, CLICKS).count() == 1


def test_captured_events_are_available_to_raw_table_plans(spark, tables, workspace):
    def run_realtime_clickthrough():
        capture.beacons_to_raw_tables(spark, tables.path, workspace=workspace.root.path)
        raw_tables_path = (workspace.root / "raw_tables").path
        return streams.realtime_clickthrough(
            spark, raw_tables_path, workspace=workspace.root.path
        )

    tables.add(
        "beacon_requests",
        make_beacon_request(1, [make_beacon_item()] * 4, received="10:07:30"),
    )
    assert_same_rows(
        run_realtime_clickthrough(), [(make_timestamp("10:07"), 4, 0, 0.0)]
    )
    tables.add(
        "beacon_requests",
        make_beacon_request(2, [make_beacon_item()], "/clicks", received="10:07:40"),
    )
    assert_same_rows(
        run_realtime_clickthrough(), [(make_timestamp("10:07"), 4, 1, 0.25)]
    )


def test_rejects_flush_interval_above_maximum(spark, tables, workspace, folder):
    requests_df = stream_table(spark, tables.path, "beacon_requests")
    with pytest.raises(ValueError, match="900 seconds"):
        landing.capture(
            requests_df,
            IMPRESSIONS,
            workspace,
            StreamConfig(folder, interval_seconds=901),
        )


def test_end_to_end_pipeline_ingests_new_beacons_exactly_once(spark, tables, workspace):
    def run_pipeline():
        return capture.beacons_to_ad_traffic(
            spark, tables.path, workspace=workspace.root.path
        )

    impressions = [make_beacon_item(impression_id=uuid_of(i)) for i in range(3)]
    tables.add(
        "beacon_requests",
        make_beacon_request(1, impressions),
        make_beacon_request(2, impressions[:1], "/clicks"),
    )
    assert_same_rows(run_pipeline(), [(uuid_of("a"), "2019-06-06", 2, 1)])
    tables.add(
        "beacon_requests",
        make_beacon_request(
            3, impressions[1:2], "/clicks", received="2019-06-08 01:00"
        ),
    )
    assert_same_rows(run_pipeline(), [(uuid_of("a"), "2019-06-06", 1, 2)])
