"""Daily loads into the warehouse tables, which are bucketed by ad and reject invalid ids."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from beaconlake.folders import Folder, create_empty_df
from beaconlake.operators.events import (
    conform_to_schema,
    to_warehouse_rows,
    filter_overlong_partition_values,
)
from beaconlake.operators.load_paths import (
    EXTERNAL,
    EXTERNAL_RAW,
    STAGED_COPY,
    WAREHOUSE_ENTITIES,
    LoadPath,
    WarehouseEntity,
)
from beaconlake.operators.periods import RunDateRange, filter_raw_by_event_date
from beaconlake.schemas import EventType
from beaconlake.session import run_concurrently
from beaconlake.sinks.buckets import BucketedTable
from beaconlake.sinks.staging import read_staged, stage_csv
from beaconlake.workspace import Workspace


@dataclass(frozen=True)
class WarehouseLoad:
    """Loads one warehouse entity through one load path.

    The table and its quarantine are both partitioned by run date. Rerunning a date overwrites only
    that partition, so retrying a failed run never duplicates rows. A date range of any length is
    loaded in one pass over the source.
    """

    workspace: Workspace
    path: LoadPath
    subject: WarehouseEntity

    @property
    def name(self) -> str:
        return self.path.table(self.subject)

    @property
    def table(self) -> BucketedTable:
        folder = self.workspace.root / "warehouse" / self.name
        return BucketedTable(
            self.workspace.table_name(self.name), folder, ("ad_id",), ("run_day",)
        )

    @property
    def schema(self) -> str:
        return f"{self.subject.schema}, run_day date"

    def accepted(self, source_df: DataFrame, run_dates: RunDateRange) -> DataFrame:
        """Return the valid source rows that should be loaded for the run dates."""
        return conform_to_schema(
            self._selected(source_df, run_dates).filter("fits"), self.schema
        )

    def stored(self, run_dates: RunDateRange) -> DataFrame:
        """Read the rows loaded for the run dates, even if the table is not in the catalog."""
        spark = self.workspace.spark
        folder = self.table.folder
        if not folder.exists():
            return create_empty_df(spark, self.schema)
        df = spark.read.schema(self.schema).parquet(folder.path)
        return df.filter(
            col("run_day").between(str(run_dates.first), str(run_dates.last))
        )

    def run(self, source_df: DataFrame, run_dates: RunDateRange) -> None:
        """Load the run dates, staging through CSV if the load path requires it."""
        if self.path.stages_csv:
            self.stage(source_df, run_dates)
            self.copy(run_dates)
        else:
            self.table.create_if_absent(self.schema, source_df)
            self._insert(self._selected(source_df, run_dates))

    def stage(self, source_df: DataFrame, run_dates: RunDateRange) -> None:
        """Write the rows for the run dates to their staging folder, overwriting it.

        Invalid rows go to separate files so that the copy step parses each file only once.
        """
        stage_csv(
            self._selected(source_df, run_dates).drop("run_day"),
            self._staging(run_dates),
            ["fits"],
        )

    def copy(self, run_dates: RunDateRange) -> None:
        """Load the staged rows for the run dates."""
        staged_df = read_staged(
            self._staging(run_dates), f"{self.subject.schema}, fits boolean"
        )
        self.table.create_if_absent(self.schema, staged_df)
        self._insert(staged_df.withColumn("run_day", to_date(self.subject.times[0])))

    def _selected(self, source_df: DataFrame, run_dates: RunDateRange) -> DataFrame:
        is_valid = self.path.refusal(self.subject).isNull()
        return self.path.select(source_df, self.subject, run_dates).withColumn(
            "fits", is_valid
        )

    def _staging(self, run_dates: RunDateRange) -> Folder:
        return (
            self.workspace.root
            / "staging"
            / self.name
            / f"{run_dates.first}_{run_dates.last}"
        )

    def _insert(self, df: DataFrame) -> None:
        def insert_valid_rows() -> None:
            self.table.insert(conform_to_schema(df.filter("fits"), self.schema))

        def quarantine_invalid_rows() -> None:
            invalid_df = df.filter("NOT fits").drop("fits").hint("rebalance", "run_day")
            quarantine_df = invalid_df.withColumn(
                "reason", self.path.refusal(self.subject)
            )
            writer = quarantine_df.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(
                self.workspace.quarantine(self.name).path, "overwrite", "run_day"
            )

        run_concurrently(
            self.workspace.spark, insert_valid_rows, quarantine_invalid_rows
        )


def get_all_loads(workspace: Workspace) -> list[WarehouseLoad]:
    """Return the eight loads: one per entity and path, except that advertising has no raw table."""
    return [
        WarehouseLoad(workspace, path, entity)
        for path in (STAGED_COPY, EXTERNAL, EXTERNAL_RAW)
        for entity in WAREHOUSE_ENTITIES.values()
        if entity.filed_by_arrival or not path.reads_raw
    ]


def read_lake_source(
    workspace: Workspace, event_type: EventType, run_dates: RunDateRange
) -> DataFrame:
    """Read an event type's lake table from the catalog as the load source for the run dates.

    Rows with an overlong month such as ``00006`` land in the lake's null partition, which loads
    never read. If such a partition exists, those rows are recovered from the raw table.
    """
    lake_df = workspace.table(event_type.name)
    if not any(None in month for month in workspace.lake(event_type.name).months()):
        return lake_df
    raw_df = filter_raw_by_event_date(
        workspace.table(event_type.raw_table),
        RunDateRange(run_dates.first, run_dates.end),
    )
    return lake_df.unionByName(
        to_warehouse_rows(filter_overlong_partition_values(raw_df), event_type)
    )
