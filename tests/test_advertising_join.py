"""Tests for the keys shuffled by the impression-click join. All IDs are synthetic."""

import re

from beaconlake.operators.advertising import advertising_rows
from tests.comparison import assert_same_rows, get_physical_plan
from tests.inputs import make_timestamp, uuid_of


def test_join_keys_are_binary_encoded_before_shuffle_and_match_exactly(
    spark, configure
):
    def make_events_df(occurred_at, *join_keys):
        rows = [(*key, occurred_at) for key in join_keys]
        schema = "impression_id string, ad_id string, occurred_at timestamp"
        return spark.createDataFrame(rows, schema)

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    impression_id = uuid_of("i")
    ad_id = uuid_of("a")
    shown_at = make_timestamp("10:00")
    clicked_at = make_timestamp("10:01")
    impressions_df = make_events_df(
        shown_at,
        (impression_id, ad_id),
        (impression_id, ad_id.upper()),
        ("", "a"),
        (impression_id, None),
    )
    clicks_df = make_events_df(
        clicked_at,
        (impression_id, ad_id),
        (impression_id.upper(), ad_id),
        ("", "a"),
        (impression_id, None),
    )
    joined_df = advertising_rows(impressions_df, clicks_df)
    assert re.search(r"(?s)unhex\(.*\) Exchange", get_physical_plan(joined_df))
    unmatched_rows = [(ad_id.upper(), shown_at, None), (None, shown_at, None)]
    assert_same_rows(
        joined_df,
        [(ad_id, shown_at, clicked_at), ("a", shown_at, clicked_at), *unmatched_rows],
    )
