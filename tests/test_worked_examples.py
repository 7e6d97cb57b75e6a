"""Check plan output against manually calculated results for a small dataset."""

from datetime import date

import pytest

from beaconlake.cli import get_all_plans
from tests.comparison import assert_same_rows
from tests.inputs import (
    InputTables,
    make_timestamp,
    make_beacon_request,
    make_event,
    make_beacon_item,
    sample,
    make_traffic_row,
    uuid_of,
)

A = uuid_of("a")
B = "b"
OURS = "Warehouse/Advertising"
JUNE_6 = date(2019, 6, 6)
MAY_31 = date(2019, 5, 31)
SHOWN = make_timestamp("10:00")
CLICKED = make_timestamp("10:00:30")
NEXT_MIDNIGHT = make_timestamp("2019-06-07 00:00")
END_OF_MAY = make_timestamp("2019-05-31 23:59")
START_OF_JUNE = make_timestamp("2019-06-01 00:20")
FAILED_RECORD_JSON = '{"failed":true,"error_code":"ad_id","error_message":"malformed"}'


@pytest.fixture(scope="module")
def examples(tmp_path_factory):
    """Write the example input tables and return their path.

    Impression i is duplicated and clicked once, j arrives in the following month, and one
    impression has an unparseable timestamp.
    """
    tables = InputTables(tmp_path_factory.mktemp("examples"))
    tables.add(
        "raw_impressions",
        make_event("i", A, SHOWN),
        make_event("i", A, SHOWN, make_timestamp("10:01")),
        make_event("j", B, END_OF_MAY, START_OF_JUNE),
        make_event(None, A, "soon", make_timestamp("10:01")),
    )
    tables.add(
        "raw_clicks",
        make_event("i", A, CLICKED),
        make_event("k", B, NEXT_MIDNIGHT, click_id=None),
    )
    tables.add(
        "ad_traffic",
        make_traffic_row(A, "2019-05-31", 3, 1),
        make_traffic_row(A, "2019-06-01", 2, None),
        make_traffic_row(B, "2019-06-01", 1, 1),
    )
    tables.add(
        "beacon_requests",
        make_beacon_request(1, [make_beacon_item(), make_beacon_item(ad_id="x" * 36)]),
        make_beacon_request(2, "é", received="10:00:59"),
        make_beacon_request(3, None, "/clicks"),
        make_beacon_request(4, [make_beacon_item()], "/elsewhere"),
    )
    gateway_metrics = [
        ("Count", 8),
        ("Count", 2),
        ("5XXError", 1),
        ("Latency", 10),
        ("Latency", 30),
    ]
    host_loads = [1, 1, 1, 1, 2, 2, 3, 3, 3, 20]
    tables.add(
        "service_metrics",
        *(
            sample(SHOWN, value, name, "Gateway", scope="Prod")
            for name, value in gateway_metrics
        ),
        *(
            sample(make_timestamp("10:00", minutes=minute), load, "Load", "Host")
            for minute, load in enumerate(host_loads)
        ),
    )
    counter_payload = (
        f'{{"namespace": "{OURS}", "name": "Clicks", "at": "{CLICKED}", "value": 2}}'
    )
    tables.add(
        "metric_records",
        dict(delivery_id=1, record_no=0, record_id="r", payload=counter_payload),
    )
    return tables.path


EXPECTED_ROWS = {
    "capture_response_bodies": [
        (1, 200, '{"records":[{"failed":false},' + FAILED_RECORD_JSON + "]}"),
        (2, 400, None),
        (3, 400, None),
    ],
    "clicks_etl": [
        ("i", "c", A, CLICKED, 2019, 6),
        ("k", None, B, NEXT_MIDNIGHT, 2019, 6),
    ],
    "register_lake_partitions": [
        ("impressions", 2019, 6, 4, END_OF_MAY, SHOWN),
        ("clicks", 2019, 6, 2, CLICKED, NEXT_MIDNIGHT),
        ("advertising", 2019, 6, 4, END_OF_MAY, SHOWN),
    ],
    "deduplicate_impressions": [
        ("i", A, SHOWN, SHOWN, 2),
        ("j", B, END_OF_MAY, START_OF_JUNE, 1),
        (None, A, None, make_timestamp("10:01"), 1),
    ],
    "distribute_by_ad": [
        (A, 3, 1, SHOWN, CLICKED),
        (B, 1, 1, END_OF_MAY, NEXT_MIDNIGHT),
    ],
    "business_traffic_report": [
        ("day", MAY_31, 1, 1, 3, 1, 0.25),
        ("day", date(2019, 6, 1), 2, 1, 3, 1, 0.25),
        ("week", date(2019, 5, 27), 2, 2, 6, 2, 0.25),
        ("month", date(2019, 5, 1), 1, 1, 3, 1, 0.25),
        ("month", date(2019, 6, 1), 2, 1, 3, 1, 0.25),
    ],
    "warehouse_copy_clicks": [("c", "i", A, CLICKED)],
    "warehouse_copy_advertising": [(A, SHOWN, CLICKED)] * 2 + [(B, END_OF_MAY, None)],
    "external_load_advertising": [(A, SHOWN, CLICKED)] * 2 + [(B, END_OF_MAY, None)],
    "external_load_raw_clicks": [("c", "i", A, CLICKED)],
    "stream_impression_counts": [
        (OURS, "Impressions", START_OF_JUNE, 1.0),
        (OURS, "Impressions", SHOWN, 1.0),
        (OURS, "Impressions", make_timestamp("10:01"), 2.0),
    ],
    "stream_click_counts": [
        (OURS, "Clicks", SHOWN, 1.0),
        (OURS, "Clicks", NEXT_MIDNIGHT, 1.0),
    ],
    # 311 bytes = 2 * 144 (items) + 2 (separator) + 19 (envelope) + 2 (request 2's one-character body).
    "stream_intake_metrics": [
        ("impressions", SHOWN, 2, 2, 311, 1),
        ("clicks", SHOWN, 1, 0, 0, 1),
    ],
    "stream_ad_traffic_upsert": [
        (A, "2019-06-06", 2, 1, make_timestamp("10:01")),
        (B, "2019-05-31", 1, 0, START_OF_JUNE),
        (B, "2019-06-07", 0, 1, NEXT_MIDNIGHT),
    ],
    "stream_event_time_clickthrough": [
        (END_OF_MAY, 1, 0, 0.0),
        (SHOWN, 2, 1, 0.5),
        (NEXT_MIDNIGHT, 0, 1, None),
    ],
    "stream_counters_to_dashboard": [
        (START_OF_JUNE, 1.0, None, 0.0),
        (SHOWN, 1.0, 3.0, 3.0),
        (make_timestamp("10:01"), 2.0, None, 0.0),
        (NEXT_MIDNIGHT, None, 1.0, None),
    ],
    "minute_event_counts": [
        (OURS, "Impressions", END_OF_MAY, 1.0),
        (OURS, "Impressions", SHOWN, 2.0),
        (OURS, "Clicks", SHOWN, 1.0),
        (OURS, "Clicks", NEXT_MIDNIGHT, 1.0),
    ],
    "metric_rollup": [
        ("Gateway", "Count", "r", "Prod", JUNE_6, 2, 10.0, 5.0, 8.0, 7.7),
        ("Gateway", "5XXError", "r", "Prod", JUNE_6, 1, 1.0, 1.0, 1.0, 1.0),
        ("Gateway", "Latency", "r", "Prod", JUNE_6, 2, 40.0, 20.0, 30.0, 29.0),
        ("Host", "Load", "r", "", JUNE_6, 10, 37.0, 3.7, 20.0, 12.35),
    ],
    "gateway_error_rates": [("r", SHOWN, 10.0, 0.0, 1.0, 0.1, 29.0)],
    "metric_anomalies": [
        ("Host", "Load", "r", "", make_timestamp("10:09"), 20.0, 2.0, 18 / 1.4826)
    ],
    "raw_quality_profile": [
        ("impressions", JUNE_6, "impression_id", 3, 1, 2, 0, 1),
        ("impressions", JUNE_6, "ad_id", 3, 0, 0, 0, 36),
        ("impressions", JUNE_6, "occurred_at", 3, 0, 1, 0, 19),
        *(
            (event_type, day, column, 1, 0, malformed_count, 0, size)
            for event_type, day in (
                ("impressions", date(2019, 6, 1)),
                ("clicks", date(2019, 6, 7)),
            )
            for column, malformed_count, size in (
                ("impression_id", 1, 1),
                ("ad_id", 1, 1),
                ("occurred_at", 0, 19),
            )
        ),
        ("clicks", date(2019, 6, 7), "click_id", 1, 1, 0, 0, None),
        ("clicks", JUNE_6, "impression_id", 1, 0, 1, 0, 1),
        ("clicks", JUNE_6, "click_id", 1, 0, 1, 0, 1),
        ("clicks", JUNE_6, "ad_id", 1, 0, 0, 0, 36),
        ("clicks", JUNE_6, "occurred_at", 1, 0, 0, 0, 19),
    ],
    "verify_lake": [
        ("impressions", 2019, 6, 4, 4, 0, 0),
        ("clicks", 2019, 6, 2, 2, 0, 0),
    ],
    "late_partition_rows": [
        ("impressions", 2019, 6, MAY_31, 1, START_OF_JUNE, START_OF_JUNE)
    ],
    "arrival_lag_by_hour": [
        ("impressions", SHOWN, 2, 0, 0, 30.0, 57.0),
        ("impressions", make_timestamp("2019-06-01 00:00"), 1, 0, 1, 1260.0, 1260.0),
        ("clicks", SHOWN, 1, 0, 0, 0.0, 0.0),
        ("clicks", NEXT_MIDNIGHT, 1, 0, 0, 0.0, 0.0),
    ],
    "realtime_batch_gap": [
        ("impressions", SHOWN, 1, 2, 0, 1, 0),
        ("impressions", make_timestamp("10:01"), 2, 0, 1, 0, 1),
        ("impressions", END_OF_MAY, 0, 1, 0, 1, 0),
        ("impressions", START_OF_JUNE, 1, 0, 1, 0, 0),
        ("clicks", SHOWN, 1, 1, 0, 0, 0),
        ("clicks", NEXT_MIDNIGHT, 1, 1, 0, 0, 0),
    ],
    "approx_heavy_ads": [(A, 3, 4), (B, 1, 4)],
}


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_plan_returns_expected_rows(spark, examples, name):
    assert_same_rows(get_all_plans()[name](spark, examples), EXPECTED_ROWS[name])
