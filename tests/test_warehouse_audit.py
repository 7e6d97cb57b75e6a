"""Tests for the data the warehouse audit shuffles and stores. All IDs are synthetic."""

import re

from beaconlake.operators.reconciliation import (
    find_mismatched_rows,
    compute_hourly_checksums,
)
from tests.comparison import assert_same_rows, get_physical_plan
from tests.inputs import make_timestamp, uuid_of


def test_ids_are_compared_as_binary_and_reported_as_original_strings(spark):
    def make_df(*ids):
        rows = [(event_id, make_timestamp("10:00"), 2019, 6) for event_id in ids]
        return spark.createDataFrame(
            rows, "id string, occurred_at timestamp, year int, month int"
        )

    missing_id = uuid_of("lost")
    matched_id = uuid_of("kept")
    expected_df = make_df(missing_id, matched_id, None, "")
    stored_df = make_df(missing_id.upper(), matched_id, None, None, "")
    mismatched_df = find_mismatched_rows(
        expected_df, stored_df, compute_hourly_checksums(expected_df, stored_df)
    )
    assert re.search(r"(?s)unhex\(.*\) Exchange", get_physical_plan(mismatched_df))
    counts_df = mismatched_df.select("id", "raw_copies", "lake_copies")
    assert_same_rows(
        counts_df, [(missing_id, 1, 0), (missing_id.upper(), 0, 1), (None, 1, 2)]
    )
