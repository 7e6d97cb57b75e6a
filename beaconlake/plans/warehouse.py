"""Warehouse load plans. A load runs for each day in the range and returns the full target table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from beaconlake.jobs import audit
from beaconlake.jobs.daily import DailyBatch
from beaconlake.jobs.warehouse import WarehouseLoad, read_lake_source
from beaconlake.operators.advertising import advertising_rows
from beaconlake.operators.events import to_warehouse_rows, union_events
from beaconlake.operators.load_paths import (
    EXTERNAL,
    EXTERNAL_RAW,
    STAGED_COPY,
    WAREHOUSE_ENTITIES,
)
from beaconlake.operators.periods import (
    RunDateRange,
    filter_partition,
    filter_raw_by_event_date,
    get_run_day,
)
from beaconlake.operators.reconciliation import load_path_balance
from beaconlake.plans._inputs import (
    FIRST_DAY,
    LAST_DAY,
    RUN_DAY,
    load_advertising,
    load_events,
    read_raw_events,
    read_parsed_events,
)
from beaconlake.schemas import EVENT_TYPES, EVENT_TYPES_BY_NAME
from beaconlake.session import run_concurrently
from beaconlake.sources.tables import read_table, register_table
from beaconlake.workspace import Workspace


def warehouse_copy_impressions(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
    workspace: str | None = None,
) -> DataFrame:
    """Stage each day's impressions as CSV and copy them into their warehouse table."""
    load = WarehouseLoad(
        Workspace.open(spark, workspace), STAGED_COPY, WAREHOUSE_ENTITIES["impressions"]
    )
    return _run_load(load, data_dir, RunDateRange.of(first_day, last_day))


def warehouse_copy_clicks(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
    workspace: str | None = None,
) -> DataFrame:
    """Stage each day's clicks as CSV and copy them into their warehouse table."""
    load = WarehouseLoad(
        Workspace.open(spark, workspace), STAGED_COPY, WAREHOUSE_ENTITIES["clicks"]
    )
    return _run_load(load, data_dir, RunDateRange.of(first_day, last_day))


def warehouse_copy_advertising(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
    workspace: str | None = None,
) -> DataFrame:
    """Stage each day's advertising rows as CSV and copy them into their warehouse table."""
    load = WarehouseLoad(
        Workspace.open(spark, workspace), STAGED_COPY, WAREHOUSE_ENTITIES["advertising"]
    )
    return _run_load(load, data_dir, RunDateRange.of(first_day, last_day))


def external_load_impressions(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
    workspace: str | None = None,
) -> DataFrame:
    """Load each day's impressions directly from the lake, midnight to midnight inclusive."""
    load = WarehouseLoad(
        Workspace.open(spark, workspace), EXTERNAL, WAREHOUSE_ENTITIES["impressions"]
    )
    return _run_load(load, data_dir, RunDateRange.of(first_day, last_day))


def external_load_clicks(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
    workspace: str | None = None,
) -> DataFrame:
    """Load each day's clicks directly from the lake, midnight to midnight inclusive."""
    load = WarehouseLoad(
        Workspace.open(spark, workspace), EXTERNAL, WAREHOUSE_ENTITIES["clicks"]
    )
    return _run_load(load, data_dir, RunDateRange.of(first_day, last_day))


def external_load_advertising(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
    workspace: str | None = None,
) -> DataFrame:
    """Load each day's advertising rows directly from the lake, midnight to midnight inclusive."""
    load = WarehouseLoad(
        Workspace.open(spark, workspace), EXTERNAL, WAREHOUSE_ENTITIES["advertising"]
    )
    return _run_load(load, data_dir, RunDateRange.of(first_day, last_day))


def external_load_raw_impressions(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
    workspace: str | None = None,
) -> DataFrame:
    """Load the impressions that both arrived and occurred on each day from the raw table."""
    load = WarehouseLoad(
        Workspace.open(spark, workspace),
        EXTERNAL_RAW,
        WAREHOUSE_ENTITIES["impressions"],
    )
    return _run_load(load, data_dir, RunDateRange.of(first_day, last_day))


def external_load_raw_clicks(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
    workspace: str | None = None,
) -> DataFrame:
    """Load the clicks that both arrived and occurred on each day from the raw table."""
    load = WarehouseLoad(
        Workspace.open(spark, workspace), EXTERNAL_RAW, WAREHOUSE_ENTITIES["clicks"]
    )
    return _run_load(load, data_dir, RunDateRange.of(first_day, last_day))


def daily_batch_run(
    spark: SparkSession,
    data_dir: str,
    *,
    scheduled_start: str = RUN_DAY,
    workspace: str | None = None,
) -> DataFrame:
    """Run or resume the daily batch and report the rows written to each of its ten targets."""
    ws = Workspace.open(spark, workspace)
    for kind in EVENT_TYPES:
        register_table(spark, data_dir, kind.raw_table, ws.database)
    ws.traffic().create_if_absent(read_table(spark, data_dir, "ad_traffic"))
    batch = DailyBatch(ws, get_run_day(scheduled_start))
    batch.run()
    return batch.rows_written()


def reconcile_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
) -> DataFrame:
    """Reconcile each day's lake rows against the output of the three load paths."""
    days = RunDateRange.of(first_day, last_day)
    reconciliation_tasks = (
        partial(load_path_balance, raw_df, WAREHOUSE_ENTITIES[kind.name], days)
        for kind, raw_df in zip(EVENT_TYPES, read_raw_events(spark, data_dir))
    )
    return union_events(*run_concurrently(spark, *reconciliation_tasks))


def verify_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
    workspace: str | None = None,
) -> DataFrame:
    """Validate the eight warehouse tables row by row against their sources, per table and day.

    If ``workspace`` is given, its tables are only read. Otherwise, the tables are loaded first.
    """
    ws = Workspace.open(spark, workspace)
    days = RunDateRange.of(first_day, last_day)
    sources = audit.build_load_sources(*read_raw_events(spark, data_dir), ws, days)
    if not workspace:
        run_concurrently(
            spark,
            *(partial(load.run, source, days) for load, source in sources.items()),
        )
    return audit.audit_warehouse(sources, ws, days)


def _run_load(load: WarehouseLoad, data_dir: str, days: RunDateRange) -> DataFrame:
    read_source = _build_staging_rows if load.path.stages_csv else _read_catalog_source
    load.run(read_source(load, data_dir, days), days)
    return load.table.read().drop("run_day")


def _build_staging_rows(
    load: WarehouseLoad, data_dir: str, days: RunDateRange
) -> DataFrame:
    """Derive the lake rows for ``days`` from the raw tables without writing to the lake first."""
    spark = load.workspace.spark
    if kind := EVENT_TYPES_BY_NAME.get(load.subject.name):
        raw_df = filter_raw_by_event_date(
            read_table(spark, data_dir, kind.raw_table), days
        )
        return to_warehouse_rows(raw_df, kind)
    return advertising_rows(*read_parsed_events(spark, data_dir, shown_on=days))


def _read_catalog_source(
    load: WarehouseLoad, data_dir: str, days: RunDateRange
) -> DataFrame:
    """Prepare and read the source catalog table for an external load."""
    workspace = load.workspace
    kind = EVENT_TYPES_BY_NAME.get(load.subject.name)
    if kind is None:
        table = load_advertising(workspace, data_dir, str(days.last))
        # Each extract is a full snapshot, so the latest partition contains all rows.
        latest_month = max(
            workspace.lake("advertising").months(),
            default=(days.last.year, days.last.month),
        )
        return filter_partition(table, *latest_month)
    if load.path.reads_raw:
        return workspace.spark.table(
            register_table(
                workspace.spark, data_dir, kind.raw_table, workspace.database
            )
        )
    load_events(workspace, data_dir, kind)
    return read_lake_source(workspace, kind, days)
