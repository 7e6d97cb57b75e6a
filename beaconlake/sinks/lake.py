"""Lake tables stored as engine-agnostic ORC files, partitioned by ``year=/month=``.

The ORC timestamp type shifts a few values that clients with unset clocks do send: those within the
last second of 1969, and the days skipped by the 1582 Gregorian calendar reform. For these values
only, an additional ``<name>_exact`` column stores the epoch microseconds.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, timestamp_micros, unix_micros, when
from pyspark.sql.types import StructType, TimestampType

from beaconlake.folders import Folder
from beaconlake.functions.expressions import all_of
from beaconlake.schemas import LAKE_PARTITIONS
from beaconlake.sinks import catalog

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_EXACT_TIME_MARKER = "_exact"
# Most IDs rarely repeat within a stripe, so dictionary encoding is wasted work.
_ORC_OPTIONS = {"orc.dictionary.key.threshold": "0"}


@dataclass(frozen=True)
class Snapshot:
    """A view of a lake table as of one file listing. Later loads are not visible."""

    stored: DataFrame

    def read(self) -> DataFrame:
        return restore_exact_timestamps(self.stored)

    def files(self, day: date | None = None) -> set[str]:
        """Return data file paths relative to the table root, optionally only for ``day``'s month."""
        relative_paths = {
            "/".join(path.split("/")[-3:]) for path in self.stored.inputFiles()
        }
        return {
            path
            for path in relative_paths
            if not day or path.startswith(f"{_partition_path(day)}/")
        }


@dataclass(frozen=True)
class LakeTable:
    """A lake table's location and schema. Writes resolve columns by name, never by position."""

    folder: Folder
    schema: str

    @classmethod
    def from_catalog(cls, spark: SparkSession, name: str) -> LakeTable:
        schema = restore_exact_timestamps(spark.table(name)).schema.toNullable()
        return cls(catalog.get_table_location(spark, name), schema.toDDL())

    def read(self) -> DataFrame:
        return self.snapshot().read()

    def snapshot(self) -> Snapshot:
        self.finish_swaps()
        reader = self.folder.spark.read.schema(self._stored_schema())
        return Snapshot(reader.orc(self.folder.create().path))

    def is_empty(self) -> bool:
        return not self.folder.glob("year=*")

    def partition(self, day: date) -> Folder:
        return self.folder / _partition_path(day)

    def months(self) -> list[tuple[int | None, int | None]]:
        """Return the year and month of every partition."""
        return [
            _parse_partition_path(partition.path)
            for partition in self.folder.glob("year=*/month=*")
        ]

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append ``df`` idempotently under ``load_id``; a retry only completes an interrupted load.

        All files are staged in a hidden folder and then moved into their partitions. The empty
        staging folder is retained as the load's commit marker.
        """
        staging_dir = self.folder / "_loads" / load_id
        staging_dir.write_once(self._writer(df).orc)
        staging_dir.merge_into(self.folder)

    def replace_months(self, df: DataFrame) -> None:
        """Overwrite only the partitions for which ``df`` has data."""
        self.finish_swaps()
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").orc(self.folder.path)

    def swap_in(self, df: DataFrame) -> None:
        """Overwrite partitions like ``replace_months`` when ``df`` reads from this table.

        All new files are staged first. Each partition's old files are then moved to a backup in
        the hidden ``_swaps`` folder, which is retained, and replaced with the new files.
        """
        swap_dir = self.folder / "_swaps" / f"{len(self.folder.glob('_swaps/*')):06d}"
        (swap_dir / "new").write_once(self._writer(df).orc)
        for staged in swap_dir.glob("new/year=*/month=*"):
            partition = f"{staged.parent.name}/{staged.name}"
            (self.folder / partition).move_to(swap_dir / "old" / partition)
            staged.move_to(self.folder / partition)

    def finish_swaps(self) -> None:
        """Complete any partition swap that was interrupted after backing up the old files."""
        for staged in self.folder.glob("_swaps/*/new/year=*/month=*"):
            swap_dir = staged.parent.parent.parent
            partition = f"{staged.parent.name}/{staged.name}"
            if (swap_dir / "old" / partition).exists():
                staged.merge_into(self.folder / partition)

    def register(self, name: str) -> None:
        """Create the catalog table ``name`` if it does not exist, and add missing partitions."""
        self.finish_swaps()
        storage_clause = f"USING orc PARTITIONED BY ({', '.join(LAKE_PARTITIONS)})"
        catalog.create_table(name, self.folder, self._stored_schema(), storage_clause)
        self.folder.spark.catalog.recoverPartitions(name)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a writer that sorts by timestamp, so single-day reads can skip most stripes."""
        ts_cols = self._times()
        typed_df = df.to(StructType.fromDDL(self.schema))
        sorted_df = typed_df.sortWithinPartitions(
            *LAKE_PARTITIONS, *ts_cols[:1]
        ).withColumns(
            {
                name
                + _EXACT_TIME_MARKER: when(
                    _is_shifted_by_orc(col(name)), unix_micros(name)
                )
                for name in ts_cols
            }
        )
        return sorted_df.write.options(**_ORC_OPTIONS).partitionBy(*LAKE_PARTITIONS)

    def _times(self) -> list[str]:
        fields = StructType.fromDDL(self.schema)
        return [field.name for field in fields if field.dataType == TimestampType()]

    def _stored_schema(self) -> str:
        return ", ".join(
            [
                self.schema,
                *(f"`{name}{_EXACT_TIME_MARKER}` bigint" for name in self._times()),
            ]
        )


def restore_exact_timestamps(df: DataFrame) -> DataFrame:
    """Restore the timestamps shifted by ORC and drop the ``_exact`` columns.

    Affected rows are scanned separately, from only the stripes that contain them. This preserves
    timestamp predicate pushdown for all other rows.
    """
    exact_cols = {
        name: name + _EXACT_TIME_MARKER
        for name in df.columns
        if name + _EXACT_TIME_MARKER in df.columns
    }
    if not exact_cols:
        return df
    is_unaffected = all_of(
        col(micros_col).isNull() for micros_col in exact_cols.values()
    )
    restored_df = df.filter(~is_unaffected).withColumns(
        {
            name: coalesce(timestamp_micros(micros_col), name)
            for name, micros_col in exact_cols.items()
        }
    )
    return df.filter(is_unaffected).union(restored_df).drop(*exact_cols.values())


def _is_shifted_by_orc(timestamp: Column) -> Column:
    just_before_epoch = unix_micros(timestamp).between(-999_999, -1)
    return just_before_epoch | timestamp.between("1582-10-04", "1582-10-16")


def _partition_path(day: date) -> str:
    return f"year={day.year}/month={day.month}"


def _parse_partition_path(partition_path: str) -> tuple[int | None, int | None]:
    """Parse the year and month from the last two segments of a path."""
    values = (segment.partition("=")[2] for segment in partition_path.split("/")[-2:])
    return tuple(None if value == NULL_PARTITION else int(value) for value in values)
