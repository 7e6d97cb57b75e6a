"""Append-only Parquet tables written in atomic, named batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from beaconlake.folders import Folder, create_empty_df


@dataclass(frozen=True)
class BatchTable:
    """An append-only table, partitioned by ``batch``, with idempotent batch writes.

    ``append`` can be passed directly to ``foreachBatch`` for exactly-once semantics.
    """

    folder: Folder
    schema: str

    def holds(self, batch_id: int | str) -> bool:
        return self._batch_folder(batch_id).exists()

    def append(self, rows: DataFrame, batch_id: int | str) -> None:
        """Write ``rows`` under ``batch_id``; do nothing if that batch already exists."""
        self._batch_folder(batch_id).write_once(rows.write.parquet)

    def read(self, *batch_ids: int | str) -> DataFrame:
        """Read the given batches, or all batches if none are specified."""
        spark = self.folder.spark
        folders = [*map(self._batch_folder, batch_ids)] or [self.folder]
        paths = [folder.path for folder in folders if folder.exists()]
        if not paths:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*paths).drop("batch")

    def _batch_folder(self, batch_id: int | str) -> Folder:
        return self.folder / f"batch={batch_id}"


def next_version_folder(folder: Folder) -> Folder:
    """Return the folder for the next full snapshot; readers of earlier versions are unaffected."""
    latest_folder = latest_version_folder(folder)
    version_number = (
        int(latest_folder.name.removeprefix("edition_")) + 1 if latest_folder else 0
    )
    return folder / f"edition_{version_number:06d}"


def latest_version_folder(folder: Folder) -> Folder | None:
    version_folders = folder.glob("edition_*", last=1)
    return version_folders[-1] if version_folders else None


def write_edition(
    rows: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as the next version under ``folder`` and read them back."""
    version_folder = next_version_folder(folder)
    version_folder.write_once(
        lambda path: rows.write.parquet(path, partitionBy=list(partition_by))
    )
    return folder.spark.read.schema(rows.schema).parquet(version_folder.path)
