"""Reconciliation of warehouse tables against the expected output of their loads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, to_date

from beaconlake.folders import materialize
from beaconlake.jobs.warehouse import WarehouseLoad, get_all_loads
from beaconlake.operators.advertising import advertising_rows
from beaconlake.operators.events import (
    to_warehouse_rows,
    union_by_name,
    with_event_time,
)
from beaconlake.operators.periods import RunDateRange, filter_raw_by_event_date
from beaconlake.operators.reconciliation import (
    find_mismatched_rows,
    compute_hourly_checksums,
    reconcile_partitions,
)
from beaconlake.schemas import EVENT_TYPES_BY_NAME
from beaconlake.session import default_settings
from beaconlake.sinks.batches import write_edition
from beaconlake.workspace import Workspace

_PARTITION_COLUMNS = ("table_name", "event_date")
_COLUMN_RENAMES = {
    "raw_rows": "expected_rows",
    "lake_rows": "stored_rows",
    "raw_copies": "expected_copies",
    "lake_copies": "stored_copies",
}
# The default codec can't compress random IDs.
_ZSTD_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def build_load_sources(
    impressions: DataFrame,
    clicks: DataFrame,
    workspace: Workspace,
    date_range: RunDateRange,
) -> dict[WarehouseLoad, DataFrame]:
    """Build the source of each of the eight loads for ``date_range`` from the two raw tables."""
    extended_range = RunDateRange(date_range.first, date_range.end)
    raw_dfs = {
        "impressions": filter_raw_by_event_date(impressions, extended_range),
        "clicks": filter_raw_by_event_date(clicks, extended_range),
    }
    typed_dfs = {
        name: to_warehouse_rows(df, EVENT_TYPES_BY_NAME[name])
        for name, df in raw_dfs.items()
    }
    advertising_df = advertising_rows(
        with_event_time(raw_dfs["impressions"]), with_event_time(clicks)
    )
    with default_settings(workspace.spark, _ZSTD_CONF):
        typed_dfs["advertising"] = materialize(advertising_df)
    return {
        load: (raw_dfs if load.path.reads_raw else typed_dfs)[load.subject.name]
        for load in get_all_loads(workspace)
    }


def audit_warehouse(
    sources: Mapping[WarehouseLoad, DataFrame],
    workspace: Workspace,
    date_range: RunDateRange,
) -> DataFrame:
    """Compare the rows stored by the runs in ``date_range`` with their sources, as multisets.

    Returns a reconciliation summary per table and event date. Mismatched rows and their occurrence
    counts are written to ``warehouse_differences``. Input tables are not modified.
    """
    expected_df = _union_tables(
        {
            load: load.accepted(source_df, date_range)
            for load, source_df in sources.items()
        }
    )
    stored_df = _union_tables({load: load.stored(date_range) for load in sources})
    checksums_df = materialize(
        compute_hourly_checksums(expected_df, stored_df, _PARTITION_COLUMNS)
    )
    mismatched_df = find_mismatched_rows(
        expected_df, stored_df, checksums_df, _PARTITION_COLUMNS
    )
    output_folder = workspace.output("warehouse_differences")
    with default_settings(workspace.spark, _ZSTD_CONF):
        diff_df = write_edition(
            mismatched_df.withColumnsRenamed(_COLUMN_RENAMES), output_folder
        )
    summary_df = reconcile_partitions(
        checksums_df, diff_df.toDF(*mismatched_df.columns), _PARTITION_COLUMNS
    )
    return summary_df.withColumnsRenamed(_COLUMN_RENAMES)


def _union_tables(tables: Mapping[WarehouseLoad, DataFrame]) -> DataFrame:
    """Union the tables, with common ``table_name``, ``occurred_at`` and ``event_date`` columns."""
    union_df = union_by_name(
        df.select(
            lit(load.name).alias("table_name"), *load.subject.columns
        ).withColumnRenamed(load.subject.times[0], "occurred_at")
        for load, df in tables.items()
    )
    return union_df.withColumn("event_date", to_date("occurred_at"))
