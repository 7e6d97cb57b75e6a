"""The daily batch: lake loads, advertising extract, traffic upsert and all warehouse loads."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit

from beaconlake.jobs import advertising, etl
from beaconlake.jobs.steps import Step, run_steps
from beaconlake.jobs.warehouse import WarehouseLoad, get_all_loads, read_lake_source
from beaconlake.operators import periods
from beaconlake.operators.events import union_by_name
from beaconlake.operators.periods import RunDateRange
from beaconlake.operators.traffic import traffic_from_advertising
from beaconlake.schemas import (
    EVENT_TYPES,
    EVENT_TYPES_BY_NAME,
    TRAFFIC_SCHEMA,
    EventType,
)
from beaconlake.sinks.batches import BatchTable
from beaconlake.workspace import Workspace


@dataclass(frozen=True)
class DailyBatch:
    """A single day's run. Requires both raw tables in the catalog and an existing traffic table."""

    workspace: Workspace
    run_day: date

    def run(self) -> None:
        """Run the steps that haven't finished for this day, retrying each once."""
        run_steps(self.steps(), self.workspace.checkpoint("daily") / str(self.run_day))

    def steps(self) -> list[Step]:
        date_range = RunDateRange.of(self.run_day)
        steps = [
            Step(event_type.name, partial(self._load_lake, event_type))
            for event_type in EVENT_TYPES
        ]
        steps.append(Step("advertising", self._extract, ("impressions", "clicks")))
        steps.append(Step("ad_traffic", self._load_traffic, ("advertising",)))
        for load in get_all_loads(self.workspace):
            dependencies = () if load.path.reads_raw else (load.subject.name,)
            if load.path.stages_csv:
                staging_step = f"stage_{load.subject.name}"
                steps.append(
                    Step(staging_step, partial(self._stage, load), dependencies)
                )
                steps.append(
                    Step(load.name, partial(load.copy, date_range), (staging_step,))
                )
            else:
                steps.append(
                    Step(load.name, partial(self._load_directly, load), dependencies)
                )
        return steps

    def rows_written(self) -> DataFrame:
        """Count the rows the completed run wrote to each target by reading the stored data."""
        dfs_by_target = {
            "advertising": self._advertising(),
            "ad_traffic": self._daily_counts().read(str(self.run_day)),
        }
        for load in get_all_loads(self.workspace):
            dfs_by_target[load.name] = load.table.read().filter(
                col("run_day") == str(self.run_day)
            )
        written_df = union_by_name(
            df.select(lit(target).alias("target"), lit(1).alias("row"))
            for target, df in dfs_by_target.items()
        )
        targets_df = self.workspace.spark.range(1).select(
            explode(lit([*dfs_by_target])).alias("target")
        )
        grouped = union_by_name([written_df, targets_df]).groupBy("target")
        return grouped.agg(count("row").alias("rows_written"))

    def _advertising(self) -> DataFrame:
        day = self.run_day
        return periods.filter_partition(
            self.workspace.table("advertising"), day.year, day.month
        )

    def _source(self, load: WarehouseLoad) -> DataFrame:
        event_type = EVENT_TYPES_BY_NAME.get(load.subject.name)
        if event_type is None:
            return self._advertising()
        if load.path.reads_raw:
            return self.workspace.table(event_type.raw_table)
        return read_lake_source(
            self.workspace, event_type, RunDateRange.of(self.run_day)
        )

    def _daily_counts(self) -> BatchTable:
        return BatchTable(self.workspace.output("daily_traffic_loads"), TRAFFIC_SCHEMA)

    def _load_lake(self, event_type: EventType) -> None:
        self.workspace.register_lake(event_type.name)
        etl.load_raw_table(
            self.workspace.spark,
            self.workspace.database,
            event_type.raw_table,
            event_type.name,
        )

    def _extract(self) -> None:
        """Refresh the month's partition so that downstream steps see each row exactly once."""
        event_tables = [
            self.workspace.lake(event_type.name) for event_type in EVENT_TYPES
        ]
        advertising.refresh(
            *event_tables, self.workspace.lake("advertising"), self.run_day
        )
        self.workspace.register_lake("advertising")

    def _load_traffic(self) -> None:
        daily_df = periods.within_day(
            self._advertising(), "impression_at", RunDateRange.of(self.run_day)
        )
        counts_table = self._daily_counts()
        batch_id = str(self.run_day)
        counts_table.append(traffic_from_advertising(daily_df), batch_id)
        advertising.load_traffic(counts_table.read(batch_id), self.workspace.traffic())

    def _stage(self, load: WarehouseLoad) -> None:
        load.stage(self._source(load), RunDateRange.of(self.run_day))

    def _load_directly(self, load: WarehouseLoad) -> None:
        load.run(self._source(load), RunDateRange.of(self.run_day))
