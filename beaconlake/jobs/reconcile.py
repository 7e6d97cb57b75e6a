"""Reconciliation check that the lake contains exactly the events in the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from beaconlake.folders import materialize
from beaconlake.operators.events import to_lake_rows
from beaconlake.operators.reconciliation import (
    find_mismatched_rows,
    compute_hourly_checksums,
    reconcile_partitions,
)
from beaconlake.schemas import EventType
from beaconlake.sinks.batches import write_edition
from beaconlake.workspace import Workspace


def reconcile_lake(
    raw_df: DataFrame, lake_df: DataFrame, event_type: EventType, workspace: Workspace
) -> DataFrame:
    """Write mismatched rows with their occurrence counts and return a per-partition summary."""
    expected_df = to_lake_rows(raw_df, event_type)
    checksums = materialize(compute_hourly_checksums(expected_df, lake_df))
    folder = workspace.output(f"{event_type.name}_differences")
    mismatches = write_edition(
        find_mismatched_rows(expected_df, lake_df, checksums), folder
    )
    summary_df = reconcile_partitions(checksums, mismatches)
    return summary_df.select(lit(event_type.name).alias("event_type"), "*")
