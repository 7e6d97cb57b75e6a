"""Plain Parquet tables that support upserts and expose one row per key."""

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit, max_by, unix_seconds
from pyspark.sql.types import StructType

from beaconlake.folders import Folder, create_empty_df
from beaconlake.functions.times import DAY
from beaconlake.sizing import join_by_group

_INITIAL = "whole"
_CHANGES = "changes"
_COMPACTED = "compacted"
# Manifest that maps each compacted period to the version containing its data.
_PERIODS_FILE = "_periods.json"


class MissingTableError(LookupError):
    """Raised when the target table of a load does not exist."""


@dataclass(frozen=True)
class TimePartitioning:
    """Partitions rows by the time in ``column`` into fixed periods of length ``seconds``."""

    column: str
    seconds: int = DAY

    def number(self) -> Column:
        """Return the period index since the Unix epoch, or 0 for a null or invalid timestamp."""
        epoch_seconds = unix_seconds(col(self.column).try_cast("timestamp"))
        return coalesce(floor(epoch_seconds / self.seconds), lit(0))

    def of(self, df: DataFrame) -> set[int]:
        """Return the distinct periods present in ``df``."""
        return {row[0] for row in df.select(self.number()).distinct().collect()}

    def among(self, periods: Collection[int]) -> Column:
        return self.number().isin(sorted(periods))


def expand_periods(periods: Collection[int], before: int, after: int) -> set[int]:
    """Expand each period to include ``before`` preceding and ``after`` following periods."""
    return {
        period + offset for period in periods for offset in range(-before, after + 1)
    }


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of compacted base data plus the change batches upserted since.

    An upsert atomically writes only its own rows, so its cost scales with the batch size and an
    interruption never leaves a partial update. Reads merge only the changed keys, and key filters
    are pushed down to the files. Compaction runs once more than ``compact_after`` batches build up.
    If ``periods`` partitions the table on a key column, only the changed periods are rewritten.

    Each column takes its latest value, unless ``merge`` maps it to an aggregate, such as ``F.sum``,
    that combines the stored and upserted values. Concurrent writers are not supported.
    """

    folder: Folder
    schema: str
    keys: tuple[str, ...]
    merge: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    periods: TimePartitioning | None = None
    compact_after: int = 16

    def exists(self) -> bool:
        return bool(self._versions(last=1))

    def require(self) -> None:
        if not self.exists():
            raise MissingTableError(f"there is no table at {self.folder.path}")

    def create_if_absent(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` if it does not exist. Keys in ``df`` must be unique."""
        if not self.exists():
            self._write(df, _INITIAL)

    def upsert(self, df: DataFrame, batch_id: int | str | None = None) -> None:
        """Upsert ``df``, whose keys must be unique. Idempotent if ``batch_id`` is given."""
        label = _CHANGES if batch_id is None else f"{_CHANGES}-{batch_id}"
        if batch_id is None or not self.folder.glob(f"v*-{label}"):
            self._write(df, label)
        if len(self._state()[1]) > self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Rewrite each changed period into its own partition directory, clustered by key."""
        manifest, change_versions = self._state()
        changed_periods = (
            self.periods.of(self._scan(change_versions)) if self.periods else {0}
        )
        version = self._next_version(_COMPACTED)
        merged_df = self._stamped(self.read(changed_periods), version).withColumn(
            "period", self._period()
        )
        sort_columns = ("period", *self.keys)
        clustered_df = merged_df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )

        def write_compacted(path: str) -> None:
            staging_folder = Folder(self.folder.spark, path)
            clustered_df.write.partitionBy("period").parquet(path)
            for period_folder in staging_folder.glob("period=*"):
                manifest[int(period_folder.name.removeprefix("period="))] = version.name
            (staging_folder / _PERIODS_FILE).write_bytes(json.dumps(manifest).encode())

        version.write_once(write_compacted)

    def superseded(self) -> list[Folder]:
        """Return the version folders that no new reader needs. Their names record applied batches."""
        manifest, change_versions = self._state()
        versions = self._versions()
        last_compaction = [
            version
            for version in versions
            if _parse_version_label(version) == _COMPACTED
        ][-1:]
        active_versions = (*self._initial(manifest), *last_compaction, *change_versions)
        referenced_names = {
            *manifest.values(),
            *(version.name for version in active_versions),
        }
        return [version for version in versions if version.name not in referenced_names]

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to ``periods`` with partition pruning."""
        manifest, change_versions = self._state()
        period_filter = (
            lit(True) if periods is None else self._period().isin(sorted(periods))
        )
        changes_df = self._scan(change_versions).filter(period_filter)
        initial_folders = self._initial(manifest)
        compacted_folders = [
            self.folder / version / f"period={period}"
            for period, version in manifest.items()
            if periods is None or period in periods
        ]
        if not (initial_folders or compacted_folders):
            return self._latest(changes_df, len(change_versions))
        uncompacted_filter = period_filter & ~self._period().isin(sorted(manifest))
        base_df = (
            self._scan(initial_folders)
            .filter(uncompacted_filter)
            .union(self._scan(compacted_folders))
        )
        if not change_versions:
            return base_df.drop("version")
        changed_keys_df = changes_df.select(*self.keys)
        unchanged_df = join_by_group(
            base_df, changed_keys_df, self.keys, "left_anti"
        ).drop("version")
        if not self.merge:
            return unchanged_df.unionByName(
                self._latest(changes_df, len(change_versions))
            )
        matched_df = join_by_group(base_df, changed_keys_df, self.keys, "left_semi")
        return unchanged_df.unionByName(
            self._latest(matched_df.union(changes_df), len(change_versions) + 1)
        )

    def _period(self) -> Column:
        return self.periods.number() if self.periods else lit(0)

    def _scan(self, folders: list[Folder]) -> DataFrame:
        spark = self.folder.spark
        schema = f"{self.schema}, version bigint"
        if not folders:
            return create_empty_df(spark, schema)
        reader = spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(folder.path for folder in folders))

    def _latest(self, df: DataFrame, num_versions: int) -> DataFrame:
        """Merge rows from ``num_versions`` versions into one row per key."""
        columns = df.columns[:-1]
        if num_versions > 1:
            agg_exprs = (
                self._merged(name) for name in columns if name not in self.keys
            )
            df = df.groupBy(*self.keys).agg(*agg_exprs)
        return df.select(*columns)

    def _merged(self, name: str) -> Column:
        agg_expr = (
            self.merge[name](name) if name in self.merge else max_by(name, "version")
        )
        return agg_expr.alias(name)

    def _versions(self, last: int | None = None) -> list[Folder]:
        return self.folder.glob("v*-*", last)

    def _initial(self, manifest: Mapping[int, str]) -> list[Folder]:
        """Return the initial snapshot folder, if any, unless compaction has superseded it."""
        initial_folder = self.folder / f"v{0:010d}-{_INITIAL}"
        return (
            [initial_folder]
            if (self.periods or not manifest) and initial_folder.exists()
            else []
        )

    def _state(self) -> tuple[dict[int, str], list[Folder]]:
        """Return the period-to-version manifest and the change versions since the last compaction.
        Recent versions are searched first, since they normally include the last compaction.
        """
        for limit in (self.compact_after + 2, None):
            versions = self._versions(limit)
            if compaction_indices := [
                i
                for i, version in enumerate(versions)
                if _parse_version_label(version) == _COMPACTED
            ]:
                manifest = json.loads(
                    (versions[compaction_indices[-1]] / _PERIODS_FILE).read_bytes()
                )
                return {
                    int(period): name for period, name in manifest.items()
                }, versions[compaction_indices[-1] + 1 :]
        return {}, [
            version for version in versions if _parse_version_label(version) != _INITIAL
        ]

    def _next_version(self, label: str) -> Folder:
        version_number = (
            max(map(_parse_version_number, self._versions(last=1)), default=-1) + 1
        )
        return self.folder / f"v{version_number:010d}-{label}"

    def _stamped(self, df: DataFrame, version: Folder) -> DataFrame:
        typed_df = df.to(StructType.fromDDL(self.schema))
        return typed_df.withColumn(
            "version", lit(_parse_version_number(version)).cast("bigint")
        )

    def _write(self, df: DataFrame, label: str) -> None:
        version = self._next_version(label)
        sorted_df = self._stamped(df, version).sortWithinPartitions(*self.keys)
        version.write_once(sorted_df.write.parquet)


def _parse_version_number(version: Folder) -> int:
    return int(version.name.partition("-")[0].removeprefix("v"))


def _parse_version_label(version: Folder) -> str:
    return version.name.partition("-")[2]
