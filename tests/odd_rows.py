"""Synthetic, deliberately malformed rows that cover edge cases of the input tables."""

import base64
import json
from itertools import product

from tests.inputs import (
    make_timestamp,
    make_beacon_request,
    make_event,
    make_beacon_item,
    make_raw_file,
    sample,
    make_traffic_row,
    uuid_of,
)

_EDGE_CASE_IDS = [
    "",
    " ",
    'a,"b"\r\n\\',
    "é" * 32,
    "😀" * 64,
    "\N{REPLACEMENT CHARACTER}",
    None,
]
_EDGE_CASE_TIMESTAMPS = [
    "2019-06-06 10:00:00.000",
    "2019-06-06 10:00:00",
    "2019-06-01 00:00:00",
    "2019-06-10 00:00:00",
    "0001-01-01 00:00:00",
    "1969-12-31 23:59:59.999",
    "9999-12-31 23:59:59.999",
    "2019-06-06 24:00:00",
    "2019-06-06",
    "",
    None,
]
_FIRST_FREE_ID = 10**12


def add_edge_case_rows(tables):
    for add_rows in (
        _add_events,
        _add_beacons,
        _add_raw_files,
        _add_traffic,
        _add_counters,
        _add_metric_samples,
    ):
        add_rows(tables)


def add_arrivals_before_1970(tables):
    for table_name in ("raw_impressions", "raw_clicks"):
        tables.add(
            table_name,
            make_event("i", "early bird", make_timestamp("1969-12-31 23:59:30")),
        )
    tables.add("service_metrics", *_make_edge_case_series("1969-12-31 23:58"))


def _add_events(tables):
    arrived_at = make_timestamp("10:00:01")
    rows = [
        make_event(
            event_id, ad_id, make_timestamp("10:00"), arrived_at, click_id=event_id
        )
        for event_id, ad_id in product(_EDGE_CASE_IDS, _EDGE_CASE_IDS)
    ]
    rows += [
        make_event("reused", "odd clocks", timestamp, arrived_at)
        for timestamp in _EDGE_CASE_TIMESTAMPS
    ]
    for level, segment in product(
        range(3), ["", "6", "-6", " 06", "99", "9999", "1" * 12, "x"]
    ):
        rows.append(
            make_event(
                "i",
                "odd paths",
                make_timestamp("10:00"),
                **{f"partition_{level}": segment},
            )
        )
    tables.add("raw_impressions", *rows, *rows[::3])
    tables.add("raw_clicks", *rows[::2], *rows[::5])


def _add_beacons(tables):
    bodies = [
        [make_beacon_item(ad_id=ad_id), make_beacon_item()] for ad_id in _EDGE_CASE_IDS
    ]
    bodies += [
        [
            make_beacon_item(occurred_at=timestamp),
            make_beacon_item(impression_id=uuid_of(timestamp)),
        ]
        for timestamp in _EDGE_CASE_TIMESTAMPS
    ]
    bodies += [
        [[make_beacon_item()]],
        [make_beacon_item(), 1.5, "x", True],
        [make_beacon_item(ad_id={"id": [1]})],
        "[]",
        '"text"',
        " ",
    ]
    requests = enumerate(
        product(bodies, ["/impressions", "/clicks", ""]), start=_FIRST_FREE_ID
    )
    tables.add(
        "beacon_requests",
        *(
            make_beacon_request(request_id, *request)
            for request_id, request in requests
        ),
    )


def _add_raw_files(tables):
    records = [
        make_beacon_item(ad_id=ad_id)
        for ad_id in [*_EDGE_CASE_IDS, -7, 1.5, True, [], {"a": "b"}]
    ]
    records += [
        make_beacon_item(occurred_at=timestamp) for timestamp in _EDGE_CASE_TIMESTAMPS
    ]
    records += [{"": None, "a.b": [], " ad_id": 1, "é": False, 'q"': "x"}, {}]
    content = "\r\n".join(json.dumps(record, ensure_ascii=False) for record in records)
    tables.add(
        "raw_files",
        make_raw_file("clicks/2019/06/06/10/odd name?*.json", content),
        make_raw_file(
            "impressions/0000/99/99/99/.hidden", content + "\n{}\r{}\n\x0c\n"
        ),
        make_raw_file(
            "impressions/2019/06/06/10/marked.gz", "\N{BYTE ORDER MARK}{}\n{}"
        ),
        make_raw_file("impressions/2019/06/06/10/too/deep.gz", content),
        make_raw_file("views/2019/06/06/10/other.gz", content),
    )


def _add_traffic(tables):
    ad_id = uuid_of("odd days")
    days = [
        "",
        "0001-01-08",
        "9999-12-31",
        "2019-02-30",
        "2019-06-06 ",
        "2019-6-6",
        "2019-06-06",
    ]
    keys = product([ad_id, *_EDGE_CASE_IDS[:-1]], days)
    tables.add("ad_traffic", *(make_traffic_row(*key, None, 2) for key in keys))
    page_tokens = [
        None,
        "",
        *(
            base64.b64encode(b'{"day":{"S":"%s"}}' % day).decode()
            for day in (b"", b"2")
        ),
    ]
    param_combinations = product(
        [None, *days[:4]], [None, days[2]], page_tokens, [None, "2", "-0", "9" * 19]
    )
    param_names = ("start_param", "end_param", "page_param", "limit_param")
    tables.add(
        "traffic_requests",
        *(
            dict(
                zip(param_names, values),
                request_id=request_id,
                requested_at=make_timestamp("23:59:59.999"),
                ad_id=ad_id,
            )
            for request_id, values in enumerate(
                param_combinations, start=_FIRST_FREE_ID
            )
        ),
    )


def _add_counters(tables):
    for record_no, (timestamp, value) in enumerate(
        product(_EDGE_CASE_TIMESTAMPS[::2], [0, -1.5e-9, 2**70, None])
    ):
        counter = dict(
            namespace="Warehouse/Advertising",
            name="Impressions",
            at=timestamp,
            value=value,
        )
        record = {
            "delivery_id": _FIRST_FREE_ID,
            "record_no": record_no,
            "record_id": "",
        }
        tables.add("metric_records", record | {"payload": json.dumps(counter)})


def _make_edge_case_series(start_time):
    values = [9000, "nan", 9000, "-inf", 9000, -0.0, 0.0, 1e15, 5e-324, 4000, 7, 8, 9]
    series_keys = product([None, ""], ["IncomingRecords", "Latency"])
    return [
        sample(
            make_timestamp(start_time, minutes=minute),
            value,
            metric_name,
            scope=scope,
            resource="",
        )
        for scope, metric_name in series_keys
        for minute, value in enumerate(values)
    ]


def _add_metric_samples(tables):
    tables.add("service_metrics", *_make_edge_case_series("23:58"))
    panels = enumerate(
        product([None, ""], ["p95", "sum"], [-60, 0, 7, 2**31 - 1]), _FIRST_FREE_ID
    )
    metric = {"namespace": "Delivery", "metric_name": "Latency"}
    tables.add(
        "dashboard_panels",
        *(
            dict(
                metric,
                panel_id=panel_id,
                scope=scope,
                statistic=statistic,
                period_seconds=period,
            )
            for panel_id, (scope, statistic, period) in panels
        ),
    )
