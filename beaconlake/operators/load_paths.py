"""The three warehouse load paths, with their row selection and validation rules."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length

from beaconlake.functions.expressions import first_matching_label
from beaconlake.functions.formats import strict_timestamp
from beaconlake.operators import periods
from beaconlake.operators.periods import RunDateRange
from beaconlake.schemas import string_columns_ddl


@dataclass(frozen=True)
class WarehouseEntity:
    """The columns of a warehouse table. The first timestamp column determines a row's run day."""

    name: str
    ids: tuple[str, ...]
    times: tuple[str, ...]
    filed_by_arrival: bool = True

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.ids, *self.times)

    @property
    def schema(self) -> str:
        return ", ".join(
            [
                string_columns_ddl(*self.ids),
                *(f"{name} timestamp" for name in self.times),
            ]
        )


WAREHOUSE_ENTITIES = {
    entity.name: entity
    for entity in (
        WarehouseEntity("impressions", ("impression_id", "ad_id"), ("occurred_at",)),
        WarehouseEntity(
            "clicks", ("click_id", "impression_id", "ad_id"), ("occurred_at",)
        ),
        WarehouseEntity(
            "advertising",
            ("ad_id",),
            ("impression_at", "click_at"),
            filed_by_arrival=False,
        ),
    )
}


@dataclass(frozen=True)
class LoadPath:
    """A strategy for loading an entity, including the ID column width of its target tables."""

    name: str
    max_id_bytes: int
    stages_csv: bool = False
    includes_next_midnight: bool = False
    reads_raw: bool = False

    def table(self, entity: WarehouseEntity) -> str:
        return f"{self.name}_{entity.name}"

    def select(
        self, source_df: DataFrame, entity: WarehouseEntity, days: RunDateRange
    ) -> DataFrame:
        """Select the entity's columns and ``run_day``, once per run that loads each source row."""
        return self.in_runs(source_df, entity, days).select(*entity.columns, "run_day")

    def in_runs(
        self, source_df: DataFrame, entity: WarehouseEntity, days: RunDateRange
    ) -> DataFrame:
        """Tag source rows with each ``run_day`` that selects them, dropping unselected rows."""
        if self.reads_raw:
            return periods.filter_raw_by_run_day(source_df, days)
        day_filter = (
            periods.through_midnight
            if self.includes_next_midnight
            else periods.within_day
        )
        selected_df = day_filter(source_df, entity.times[0], days)
        return (
            periods.filter_run_month_partition(selected_df, days)
            if entity.filed_by_arrival
            else selected_df
        )

    def refusal(self, entity: WarehouseEntity) -> Column:
        """Return the reason the target table rejects a selected row, or null if it is valid."""
        checks = self._id_faults(entity)
        if self.reads_raw:
            time_col = entity.times[0]
            checks.append(
                (f"{time_col} is unreadable", strict_timestamp(col(time_col)).isNull())
            )
        return first_matching_label(checks)

    def takes_ids(self, entity: WarehouseEntity) -> Column:
        """Return whether a row's IDs are non-null and fit the target table's columns."""
        return first_matching_label(self._id_faults(entity)).isNull()

    def _id_faults(self, entity: WarehouseEntity) -> list[tuple[str, Column]]:
        checks = []
        for name in entity.ids:
            too_long = octet_length(name) > self.max_id_bytes
            checks.append((f"{name} is null", col(name).isNull()))
            checks.append((f"{name} is over {self.max_id_bytes} bytes", too_long))
        return checks


STAGED_COPY = LoadPath("copy", max_id_bytes=64, stages_csv=True)
EXTERNAL = LoadPath("external", max_id_bytes=255, includes_next_midnight=True)
EXTERNAL_RAW = LoadPath("external_raw", max_id_bytes=255, reads_raw=True)
