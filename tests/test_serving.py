"""Test traffic requests and pagination. Requests are synthetic, and many are intentionally malformed."""

import json
from datetime import date, timedelta

import pytest

from beaconlake.operators.serving import query_ad_traffic
from beaconlake.plans import serving
from beaconlake.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.inputs import make_timestamp, make_traffic_row, uuid_of

AD_ID = uuid_of("a")
DAYS = [
    str(date(2019, 6, 6) - timedelta(days_ago)) for days_ago in reversed(range(200))
]


def make_request(request_id, ad_id=AD_ID, **parameters):
    query_params = {f"{name}_param": value for name, value in parameters.items()}
    return {
        "request_id": request_id,
        "requested_at": make_timestamp("10:00"),
        "ad_id": ad_id,
        **query_params,
    }


@pytest.fixture
def history(tables):
    tables.add("ad_traffic", *(make_traffic_row(AD_ID, day, 3, 1) for day in DAYS[:-1]))
    tables.add(
        "ad_traffic",
        make_traffic_row(AD_ID, DAYS[-1], None, None),
        make_traffic_row("b", DAYS[0], 9, 9),
    )
    return tables


def test_pagination_returns_each_day_once(spark, history):
    pages, page_token = [], None
    while page_token != "":
        history.add(
            "traffic_requests",
            make_request(len(pages), start=DAYS[20], limit="90", page=page_token),
        )
        responses_df = serving.serve_ad_traffic(spark, history.path)
        response = responses_df.filter(responses_df.request_id == len(pages)).first()
        pages.append([row.day for row in response.days])
        page_token = response.next_page
    assert pages == [DAYS[20:110], DAYS[110:]]


def test_invalid_request_does_not_affect_other_requests(spark, history):
    cases = [
        (dict(), None, 1),
        (dict(ad_id=AD_ID.upper(), start=DAYS[0], limit="+007"), None, 7),
        (dict(ad_id=uuid_of("unknown")), None, 0),
        (dict(start=DAYS[5], end=DAYS[4]), None, 0),
        (dict(start=DAYS[0], limit="0"), "limit", 200),
        (dict(start=DAYS[0], limit=str(2**63 - 1)), "limit", 200),
        (dict(ad_id="a", start="bad"), "ad_id", None),
        (dict(start="", end="bad"), "start", None),
        (dict(end="2019-02-30"), "end", None),
        (dict(page="e30=", limit="ten"), "page", None),
        (dict(limit=str(2**63)), "limit", None),
    ]
    history.add(
        "traffic_requests",
        *(make_request(i, **case[0]) for i, case in enumerate(cases)),
    )
    validated_rows = (
        serving.validate_traffic_requests(spark, history.path)
        .orderBy("request_id")
        .collect()
    )
    assert [row.error for row in validated_rows] == [error for _, error, _ in cases]
    assert validated_rows[0][2:] == (
        AD_ID,
        date(2019, 6, 6),
        date(2019, 6, 6),
        None,
        100,
    )
    assert_same_rows(
        serving.serve_ad_traffic(spark, history.path).select(
            "request_id", "status", "day_count"
        ),
        [
            (i, 400 if day_count is None else 200, day_count)
            for i, (_, _, day_count) in enumerate(cases)
        ],
    )


def test_response_bodies_match_api_contract(spark, history):
    history.add(
        "traffic_requests",
        make_request(1, start="2019-06-05"),
        make_request(2, limit="ten"),
    )
    ok_response, error_response = sorted(
        serving.traffic_response_bodies(spark, history.path).collect()
    )
    assert json.loads(ok_response.body) == {
        "count": 2,
        "next": "",
        "days": [
            {
                "day": "2019-06-05",
                "impressions": 3,
                "clicks": 1,
                "clickthrough_rate": 0.25,
            },
            {
                "day": "2019-06-06",
                "impressions": 0,
                "clicks": 0,
                "clickthrough_rate": 0.0,
            },
        ],
    }
    assert (error_response.status, json.loads(error_response.body)) == (
        400,
        {"message": "Bad Request"},
    )


def test_totals_ignore_pagination(spark, history):
    history.add(
        "traffic_requests",
        make_request(1, start=DAYS[0], limit="ten"),
        make_request(2, start="x"),
    )
    totals_df = serving.ad_traffic_range_totals(spark, history.path)
    assert_same_rows(totals_df, [(1, 200, 597, 199, 0.25)])


def test_full_last_page_has_no_next_page_token(spark, history):
    pages_df = serving.ad_traffic_pages(spark, history.path).filter(
        f"ad_id = '{AD_ID}'"
    )
    first_page, last_page = pages_df.orderBy("page_no").collect()
    assert [row.day for row in first_page.days + last_page.days] == DAYS
    assert first_page.next_page and last_page.next_page == ""


def test_lookup_date_range_is_inclusive(spark, history):
    traffic_df = read_table(spark, history.path, "ad_traffic")
    assert [
        row.day
        for row in query_ad_traffic(
            traffic_df, AD_ID.upper(), DAYS[1], DAYS[4]
        ).collect()
    ] == DAYS[1:5]
    page_df = query_ad_traffic(
        traffic_df, AD_ID, DAYS[1], DAYS[9], after_day=DAYS[2], limit=2
    )
    assert [row.day for row in page_df.collect()] == DAYS[3:5]
