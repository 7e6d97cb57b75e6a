"""Defaults and input loading helpers shared across plans."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from beaconlake.jobs import advertising, etl
from beaconlake.operators.events import with_event_time
from beaconlake.operators.periods import (
    RunDateRange,
    filter_raw_by_event_date,
    get_run_day,
)
from beaconlake.schemas import EVENT_TYPES, LAKE_SCHEMAS, EventType
from beaconlake.session import run_concurrently
from beaconlake.sources.tables import read_table, register_table
from beaconlake.workspace import Workspace

# Default run date and date range for plans.
RUN_DAY = "2019-06-06"
FIRST_DAY, LAST_DAY = "2019-05-27", "2019-06-09"


def read_raw_events(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw impressions and raw clicks tables."""
    return [
        read_table(spark, data_dir, event_type.raw_table) for event_type in EVENT_TYPES
    ]


def read_parsed_events(
    spark: SparkSession, data_dir: str, shown_on: RunDateRange | None = None
) -> list[DataFrame]:
    """Read impressions and clicks with ``occurred_at`` parsed as a timestamp.

    ``shown_on`` filters impressions by event date. Clicks are not filtered because they can be
    arbitrarily far in time from their impression.
    """
    impressions, clicks = read_raw_events(spark, data_dir)
    if shown_on:
        impressions = filter_raw_by_event_date(impressions, shown_on)
    return [with_event_time(impressions), with_event_time(clicks)]


def load_events(home: Workspace, data_dir: str, kind: EventType) -> DataFrame:
    """Incrementally load an event type's raw table into the lake and return the catalog table."""
    register_table(home.spark, data_dir, kind.raw_table, home.database)
    home.register_lake(kind.name)
    etl.load_raw_table(home.spark, home.database, kind.raw_table, kind.name)
    return home.table(kind.name)


def load_advertising(home: Workspace, data_dir: str, run_day: str) -> DataFrame:
    """Read the advertising table from the catalog, using a placeholder until the first extract."""
    events = read_parsed_events(home.spark, data_dir)
    table = home.lake("advertising")
    advertising.ensure_placeholder(*events, table, get_run_day(run_day))
    home.register_lake("advertising")
    return home.table("advertising")


def read_served_traffic(
    spark: SparkSession, data_dir: str, workspace: str | None
) -> DataFrame:
    """Read the workspace's nightly traffic table if it exists, otherwise the input table."""
    if workspace and (table := Workspace.open(spark, workspace).traffic()).exists():
        return table.read()
    return read_table(spark, data_dir, "ad_traffic")


def load_lake(
    home: Workspace,
    data_dir: str,
    run_day: str,
    table_names: Iterable[str] = tuple(LAKE_SCHEMAS),
) -> None:
    """Load the given lake tables (all three by default) and register them in the catalog."""
    loaders = {
        event_type.name: partial(load_events, home, data_dir, event_type)
        for event_type in EVENT_TYPES
    }
    loaders["advertising"] = partial(load_advertising, home, data_dir, run_day)
    run_concurrently(home.spark, *(loaders[name] for name in table_names))
