"""Jobs that write the advertising table and the traffic table aggregated from it."""

import hashlib
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc, year

from beaconlake.folders import Folder, materialize
from beaconlake.functions.expressions import drop_unparsed_rows
from beaconlake.operators.advertising import JOIN_KEYS, advertising_rows
from beaconlake.session import run_concurrently
from beaconlake.sinks.batches import (
    latest_version_folder,
    next_version_folder,
    write_edition,
)
from beaconlake.sinks.keyed import KeyedTable
from beaconlake.sinks.lake import LakeTable
from beaconlake.sizing import input_bytes, prefilter
from beaconlake.workspace import Workspace

# Extracts write all history to the run month's partition, so event-month data has its own table.
EVENT_MONTH_TABLE = "advertising_by_month"
_PLACEHOLDER_MARKER_PREFIX = "_stand-in-for"


def extract(
    impressions: DataFrame,
    clicks: DataFrame,
    table: LakeTable,
    run_day: date,
    replace: bool = False,
) -> None:
    """Write the advertising rows for all given events to the run day's month partition.

    Appends are idempotent per run day. However, every extract covers the full history, so a second
    day's run duplicates the first day's rows. Set ``replace`` to keep only the latest extract.
    """
    advertising_df = _with_partition_columns(
        advertising_rows(impressions, clicks), run_day
    )
    if replace:
        table.replace_months(advertising_df)
    elif _list_placeholder_markers(table, run_day):
        table.append(advertising_df.limit(0), f"extract-{run_day}")
        table.replace_months(advertising_df)
    else:
        table.append(advertising_df, f"extract-{run_day}")


def refresh(
    impressions: LakeTable, clicks: LakeTable, table: LakeTable, run_day: date
) -> None:
    """Overwrite the run day's month partition with one copy of every advertising row.

    The lake's full event history is joined. Each run ends by saving a digest of its input and
    output file names, and the next run is skipped if that digest is unchanged.
    """
    digest_folder = table.folder / "_refreshes" / f"{run_day:%Y-%m}"
    last_digest_file = latest_version_folder(digest_folder)
    snapshots = (impressions.snapshot(), clicks.snapshot())

    def compute_digest() -> bytes:
        listings = [
            *(snapshot.files() for snapshot in snapshots),
            table.snapshot().files(run_day),
        ]
        return (
            hashlib.sha256(repr([*map(sorted, listings)]).encode()).hexdigest().encode()
        )

    if last_digest_file and last_digest_file.read_bytes() == compute_digest():
        return
    table.replace_months(
        _with_partition_columns(
            advertising_rows(*(snapshot.read() for snapshot in snapshots)), run_day
        )
    )
    digest = compute_digest()
    next_version_folder(digest_folder).write_once(
        lambda path: Folder(digest_folder.spark, path).write_bytes(digest)
    )


def _with_partition_columns(rows: DataFrame, day: date) -> DataFrame:
    return rows.withColumns({"year": lit(day.year), "month": lit(day.month)})


def ensure_placeholder(
    impressions: DataFrame, clicks: DataFrame, table: LakeTable, run_day: date
) -> None:
    """Write a placeholder extract for readers to use until the first real extract replaces it.

    The placeholder is rebuilt when the input size changes. Real extracts are never modified.
    """
    months = table.months()
    marker_name = (
        f"{_PLACEHOLDER_MARKER_PREFIX}-{input_bytes(impressions) + input_bytes(clicks)}"
    )
    day = date(*max(months), 1) if months else run_day
    if not months or any(
        marker.name != marker_name for marker in _list_placeholder_markers(table, day)
    ):
        extract(impressions, clicks, table, day, replace=True)
        if table.partition(day).exists():
            (table.partition(day) / marker_name).write_bytes(b"")


def _list_placeholder_markers(table: LakeTable, day: date) -> list[Folder]:
    return table.partition(day).glob(f"{_PLACEHOLDER_MARKER_PREFIX}-*")


def get_event_month_table(workspace: Workspace) -> LakeTable:
    """Return the table that ``rebuild`` writes, partitioned by impression month."""
    return workspace.lake(EVENT_MONTH_TABLE, like="advertising")


def rebuild(
    impressions: DataFrame,
    clicks: DataFrame,
    workspace: Workspace,
    month: date | None = None,
) -> None:
    """Write each advertising row once, partitioned by impression month.

    If ``month`` is given (as any day in that month), only that partition is overwritten. A full
    rebuild also quarantines rows that can't be partitioned because the impression time is null.
    """
    impression_time = col("occurred_at")

    def overwrite_partitions(impressions_df: DataFrame) -> None:
        valid_df = drop_unparsed_rows(
            advertising_rows(impressions_df, clicks), "impression_at"
        )
        partition_columns = {
            "year": year("impression_at"),
            "month": F.month("impression_at"),
        }
        get_event_month_table(workspace).replace_months(
            valid_df.withColumns(partition_columns)
        )
        workspace.register_lake(EVENT_MONTH_TABLE, like="advertising")

    def quarantine() -> None:
        null_time_df = materialize(
            impressions.filter(impression_time.isNull()).select(
                *JOIN_KEYS, impression_time
            )
        )
        quarantine_df = advertising_rows(
            null_time_df, prefilter(clicks, null_time_df, JOIN_KEYS)
        )
        write_edition(quarantine_df, workspace.quarantine("untimed_advertising"))

    if month:
        overwrite_partitions(
            impressions.filter(
                trunc(impression_time, "month") == month.replace(day=1).isoformat()
            )
        )
    else:
        run_concurrently(
            workspace.spark, lambda: overwrite_partitions(impressions), quarantine
        )


def load_traffic(counts: DataFrame, table: KeyedTable) -> None:
    """Upsert new counts into the serving table, leaving all other keys unchanged.

    The table must exist: creating it here would serve customers a single day as their full history.
    """
    table.require()
    table.upsert(counts)
