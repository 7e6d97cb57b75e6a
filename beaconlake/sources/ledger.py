"""Tracking of processed files for incremental loads."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    substring_index,
    timestamp_micros,
    unix_micros,
)

from beaconlake.folders import Folder
from beaconlake.sinks import catalog
from beaconlake.sinks.batches import BatchTable
from beaconlake.sizing import broadcast_if_small


class FileLedger:
    """Assigns every raw file to exactly one numbered load.

    A load's manifest is stored before its rows are written. An interrupted run is therefore
    retried with the same files and the same load ID, which the sinks use to keep their writes
    idempotent. Only one job may use a ledger at a time.
    """

    def __init__(self, folder: Folder):
        self._manifests = BatchTable(
            folder / "files", "object_key string, written_at timestamp"
        )
        self._finished = folder / "finished"

    def files(self) -> DataFrame:
        """Return the files that have been assigned to a load."""
        return self._manifests.read()

    def load_new(
        self, listing: DataFrame, df: DataFrame, write: Callable[[DataFrame, int], None]
    ) -> None:
        """Finish any interrupted load, then call ``write`` with the new files' rows and load ID.

        ``listing`` has one row per file, with ``object_key`` and ``written_at``. ``df`` must have
        both columns too, and no row may be older than its file.
        """
        load_id = len(self._finished.glob("load-*"))
        if self._manifests.holds(load_id):
            self._load(load_id, df, write)
            load_id += 1
        new_files = listing.select("object_key", "written_at")
        if load_id:
            new_files = new_files.join(self.files(), "object_key", "left_anti")
        self._manifests.append(new_files, load_id)
        self._load(load_id, df, write)

    def _load(
        self, load_id: int, df: DataFrame, write: Callable[[DataFrame, int], None]
    ) -> None:
        manifest = self._manifests.read(load_id)
        oldest_micros = manifest.agg(unix_micros(F.min("written_at"))).first()[0]
        if oldest_micros is not None:
            # The time filter lets the scan skip old files; the semi-join selects the exact ones.
            recent_df = df.filter(
                col("written_at") >= timestamp_micros(lit(oldest_micros))
            )
            keys_df = broadcast_if_small(manifest.select("object_key"))
            write(recent_df.join(keys_df, "object_key", "left_semi"), load_id)
        (self._finished / f"load-{load_id}").create()


class TableBookmark:
    """Tracks which data files of a catalog table a job has processed.

    This is only an optimization: after an interruption, the job receives the same rows again.
    """

    def __init__(self, folder: Folder):
        self._seen = BatchTable(
            folder, "path string, modificationTime timestamp, length bigint"
        )

    def advance(self, table: str, process: Callable[[DataFrame], None]) -> None:
        """Call ``process`` with all rows from the oldest new or changed file onward, if any."""
        spark = self._seen.folder.spark
        location = catalog.get_table_location(spark, table)
        # List files first, so a file that arrives before the read is reprocessed on the next run.
        listing = location.listing()
        spark.catalog.refreshTable(table)
        df = spark.table(table)
        if (location / "_spark_metadata").exists():
            # A streaming sink's files appear in the folder before its metadata log commits them.
            committed_files = [path.rpartition("/")[2] for path in df.inputFiles()]
            listing = listing.filter(
                substring_index("path", "/", -1).isin(committed_files)
            )
        new_files = listing.join(self._seen.read(), listing.columns, "left_anti")
        oldest_micros = new_files.agg(unix_micros(F.min("modificationTime"))).first()[0]
        if oldest_micros is not None:
            modified_at = col("_metadata.file_modification_time")
            process(df.filter(modified_at >= timestamp_micros(lit(oldest_micros))))
            self._seen.append(new_files, uuid.uuid4().hex)
