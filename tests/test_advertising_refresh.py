"""Tests for the nightly incremental refresh of the advertising table. All events are synthetic."""

import random
from collections import Counter
from datetime import date
from itertools import count

import pytest

from beaconlake.jobs import advertising
from beaconlake.jobs.compaction import compact
from beaconlake.sinks.lake import LakeTable
from tests.inputs import make_timestamp

JUNE, JULY = date(2019, 6, 6), date(2019, 7, 1)


class NightlyLoadHarness:
    """Load ``(impression_id, ad_id, time)`` events into a lake, keeping a copy to check results."""

    def __init__(self, workspace):
        self.impressions = workspace.lake("impressions")
        self.clicks = workspace.lake("clicks")
        self.table = workspace.lake("advertising")
        self._spark = workspace.spark
        self._loads = count()
        self._shown = []
        self._clicked = []

    def load(self, shown=(), clicked=()):
        schema = "impression_id string, ad_id string, occurred_at timestamp"
        for lake_table, events in ((self.impressions, shown), (self.clicks, clicked)):
            if events:
                events_df = self._spark.createDataFrame(events, schema).coalesce(1)
                lake_df = events_df.selectExpr(
                    "*", "'c' AS click_id", "2019 AS year", "6 AS month"
                )
                lake_table.append(lake_df, f"load-{next(self._loads)}")
        self._shown += shown
        self._clicked += clicked

    def refresh_and_check(self, run_day=JUNE):
        advertising.refresh(self.impressions, self.clicks, self.table, run_day)
        expected = Counter()
        for *join_key, shown_at in self._shown:
            click_times = [
                clicked_at
                for *click_key, clicked_at in self._clicked
                if click_key == join_key and None not in join_key
            ]
            expected.update(
                (join_key[1], shown_at, clicked_at)
                for clicked_at in click_times or [None]
            )
        actual_rows = self.table.read().filter(f"month = {run_day.month}").collect()
        assert Counter(row[:3] for row in actual_rows) == expected


@pytest.fixture
def nights(workspace):
    return NightlyLoadHarness(workspace)


def test_incremental_refresh_matches_full_recompute(nights):
    rng = random.Random(3)
    timestamps = [
        None,
        make_timestamp("1969-12-31 23:59:59.500"),
        make_timestamp("10:00"),
        make_timestamp("11:00"),
        make_timestamp("2019-05-01 09:00"),
    ]
    column_choices = [None, *"abcdefghijkl"], [None, "x", "y"], timestamps

    def generate_events(num_events):
        return [tuple(map(rng.choice, column_choices)) for _ in range(num_events)]

    for num_impressions, num_clicks in ((0, 3), (40, 5), (0, 15), (20, 15)):
        nights.load(generate_events(num_impressions), generate_events(num_clicks))
        nights.refresh_and_check()


def test_refresh_overwrites_month_on_late_click_and_is_noop_without_new_data(
    nights, monkeypatch
):
    nights.load([(str(n), "x", make_timestamp("00:00", minutes=n)) for n in range(200)])
    nights.refresh_and_check()
    files_before = nights.table.snapshot().files()
    nights.load(
        [("new", "x", make_timestamp("23:00"))], [("199", "x", make_timestamp("23:00"))]
    )
    nights.refresh_and_check()
    files_after = nights.table.snapshot().files()
    assert not files_before & files_after and not nights.table.folder.glob("_*/*/old")
    monkeypatch.delattr(advertising, "advertising_rows")
    nights.refresh_and_check()
    assert nights.table.snapshot().files() == files_after


def test_no_rows_lost_or_duplicated_after_failure_compaction_or_month_rollover(
    nights, fail_once
):
    nights.load(
        [("i", "x", make_timestamp("10:00")), ("j", "x", make_timestamp("10:00"))]
    )
    nights.refresh_and_check()
    nights.load(
        [("k", "x", make_timestamp("11:00"))], [("i", "x", make_timestamp("11:00"))]
    )
    fail_once(LakeTable, "replace_months", after=True)
    with pytest.raises(OSError):
        nights.refresh_and_check()
    nights.refresh_and_check()
    compact(nights.impressions)
    nights.refresh_and_check()
    june_files = nights.table.snapshot().files(JUNE)
    nights.refresh_and_check(JULY)
    nights.load(clicked=[("j", "x", make_timestamp("12:00"))])
    nights.refresh_and_check(JULY)
    assert nights.table.snapshot().files(JUNE) == june_files


def test_concurrent_load_is_deferred_to_next_refresh(nights, monkeypatch):
    def join_with_concurrent_load(*event_dfs):
        monkeypatch.undo()
        nights.load([("i", "x", make_timestamp("12:00"))])
        return advertising.advertising_rows(*event_dfs)

    nights.load([("i", "x", make_timestamp("10:00"))])
    nights.refresh_and_check()
    nights.load(clicked=[("i", "x", make_timestamp("11:00"))])
    monkeypatch.setattr(advertising, "advertising_rows", join_with_concurrent_load)
    advertising.refresh(nights.impressions, nights.clicks, nights.table, JUNE)
    assert nights.table.read().count() == 1
    nights.refresh_and_check()
