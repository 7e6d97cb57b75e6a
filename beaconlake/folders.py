"""Utilities for folders on the cluster's shared file system.

As with Structured Streaming checkpoints, the file system must support atomic renames.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_PARALLEL_MOVES = 32


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop-compatible file system. Deletion is not supported."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rstrip("/").rpartition("/")[0])

    def qualified(self) -> Folder:
        """Return this folder with an absolute path that includes the scheme."""
        file_system, path = self._locate()
        return Folder(self.spark, file_system.makeQualified(path).toString())

    def exists(self) -> bool:
        file_system, path = self._locate()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._locate()
        return file_system.isFile(path)

    def glob(self, pattern: str, last: int | None = None) -> list[Folder]:
        """Return the sorted entries matching ``pattern``, optionally only the ``last`` N."""
        file_system, path = (self / pattern)._locate()
        statuses = file_system.globStatus(path) or ()
        indices = range(len(statuses))[-last:] if last else range(len(statuses))
        return [
            Folder(self.spark, statuses[index].getPath().toString())
            for index in indices
        ]

    def listing(self) -> DataFrame:
        """List data files recursively with their ``path``, ``modificationTime`` and ``length``."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(self.path).drop("content")

    def create(self) -> Folder:
        """Create the folder and its parents if they don't exist."""
        file_system, path = self._locate()
        if not file_system.mkdirs(path):
            raise OSError(f"cannot create {self.path}")
        return self

    def read_bytes(self) -> bytes:
        """Read the file at this path into memory. Intended for small files."""
        file_system, path = self._locate()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file to this path, which must not exist."""
        file_system, path = self._locate()
        stream = file_system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Folder) -> None:
        """Rename this file or folder to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        target.parent.create()
        file_system, path = self._locate()
        if not file_system.rename(path, target._locate()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def merge_into(self, target: Folder) -> None:
        """Move writer output into an identically partitioned ``target`` with minimal renames.

        Part file names are unique, so nothing is overwritten and a retry moves any remaining files.
        """
        pending = [(self, target)]
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            while pending:
                futures = [
                    pool.submit(source._move_or_open, dest) for source, dest in pending
                ]
                pending = [move for future in futures for move in future.result()]

    def _move_or_open(self, target: Folder) -> list[tuple[Folder, Folder]]:
        """Move this entry if ``target`` is absent; otherwise return its children's moves."""
        if not target.exists():
            self.move_to(target)
            return []
        return [(entry, target / entry.name) for entry in self.glob("{part-*,*=*}")]

    def write_once(self, write_fn: Callable[[str], None]) -> None:
        """Create this folder by calling ``write_fn`` with a path, unless it already exists.

        Output is staged in a hidden sibling folder and then renamed, so the write is atomic.
        """
        if not self.exists():
            staging_folder = self.parent / f"_attempt-{uuid.uuid4().hex}"
            write_fn(staging_folder.path)
            staging_folder.move_to(self)

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique scratch folder under the shared ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="beaconlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir) / f"beaconlake-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and persist it to shared storage, where it survives executor loss."""
    spark = df.sparkSession
    path = create_scratch_folder(spark).path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
