"""Raw event files: gzip JSON lines below ``data/raw/ad/<kind>/<yyyy>/<MM>/<dd>/<HH>/``.

They come as a folder tree, or as a table with one row per file (``object_key``, ``written_at``,
``content``). Both give the same two frames: a listing of files and their lines.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    sha2,
    split,
    substring_index,
    when,
)

from beaconlake.folders import Folder
from beaconlake.functions.formats import matches_fully
from beaconlake.schemas import ARRIVAL_PARTITIONS, EVENT_TYPES, EventType
from beaconlake.sinks.batches import BatchTable
from beaconlake.sizing import (
    MEGABYTE,
    broadcast_if_small,
    estimated_bytes,
    repartition_for_parsing,
)

RAW_PREFIX = "data/raw/ad"
FILE_COLUMNS = ("object_key", "written_at")
_HOUR_DIGITS = (4, 2, 2, 2)
_PORTABLE_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9._-]{0,200}\.gz"
_COMPRESSED_BYTES_PER_TASK = 32 * MEGABYTE
_MAX_SCANS_PER_TASK = 4


@dataclass(frozen=True)
class RawFiles:
    """A file ``listing`` and the files' ``lines``, both with object_key and written_at columns."""

    listing: DataFrame
    lines: DataFrame


def is_event_file(*event_types: EventType, named_folders: bool = False) -> Column:
    """Check whether ``object_key`` is in an hourly partition of these event types (default: all)."""
    type_pattern = "|".join(
        event_type.name for event_type in event_types or EVENT_TYPES
    )
    hour_pattern = "/".join(
        (f"(?:{partition}=)?" if named_folders else "") + f"[0-9]{{{digits}}}"
        for partition, digits in zip(ARRIVAL_PARTITIONS, _HOUR_DIGITS)
    )
    return matches_fully(
        col("object_key"), f"{RAW_PREFIX}/(?:{type_pattern})/{hour_pattern}/[^/]+"
    )


def with_path_columns(df: DataFrame) -> DataFrame:
    """Add ``event_type`` and the four arrival partition columns, parsed from ``object_key``."""

    def extract_segment(position: int) -> Column:
        segment = substring_index(substring_index("object_key", "/", position), "/", -1)
        return substring_index(segment, "=", -1)

    path_columns = enumerate(
        ("event_type", *ARRIVAL_PARTITIONS), start=len(RAW_PREFIX.split("/")) + 1
    )
    return df.withColumns(
        {name: extract_segment(position) for position, name in path_columns}
    )


def ensure_event_folder(root: Folder, event_type: EventType) -> Folder:
    """Return an event type's raw folder, creating it if needed so that reads succeed."""
    return (root / RAW_PREFIX / event_type.name).create()


def input_object_key(event_type: EventType) -> Column:
    """Return the ``object_key`` of each row's source file."""
    prefix = f"{RAW_PREFIX}/{event_type.name}/"
    relative_path = substring_index("_metadata.file_path", f"/{prefix}", -1)
    return concat(lit(prefix), relative_path).alias("object_key")


def from_table(files: DataFrame, *event_types: EventType) -> RawFiles:
    """Read the raw files of these event types (default: all) from a table of file contents."""
    event_files = files.filter(is_event_file(*event_types))
    lines = event_files.select(
        *FILE_COLUMNS, explode(split("content", "\n")).alias("line")
    )
    return RawFiles(
        event_files.select(*FILE_COLUMNS),
        repartition_for_parsing(lines, estimated_bytes(files)),
    )


def from_folder(root: Folder, event_type: EventType) -> RawFiles:
    """Read the raw files of one event type under ``root``.

    Hourly partition paths may be plain (``2019/06/06/01``) or Hive-style, as Spark writes them
    (``partition_0=2019/...``). Paths are validated once per file, in the listing, so ``lines``
    also includes lines from files with invalid paths.
    """
    folder = ensure_event_folder(root, event_type)
    file_columns = input_object_key(event_type), col(
        "_metadata.file_modification_time"
    ).alias("written_at")
    # List files first, so a file that arrives between the two reads is left for the next run.
    files = root.spark.read.load(
        folder.path, format="binaryFile", recursiveFileLookup=True
    )
    text_df = root.spark.read.text(folder.path, lineSep="\n", recursiveFileLookup=True)
    listing = files.select(*file_columns).filter(
        is_event_file(event_type, named_folders=True)
    )
    lines = text_df.select(*file_columns, col("value").alias("line"))
    size = estimated_bytes(text_df)
    # Spark assigns about 32 files per task however small they are, and each task writes its own output.
    num_tasks = max(
        size // _COMPRESSED_BYTES_PER_TASK, root.spark.sparkContext.defaultParallelism
    )
    # Coalescing runs all merged scans and their joins in one task, so repartition if there are many.
    if text_df.rdd.getNumPartitions() > _MAX_SCANS_PER_TASK * num_tasks:
        dfs = listing.repartition(num_tasks), lines.repartition(num_tasks)
    else:
        dfs = listing.coalesce(num_tasks), repartition_for_parsing(
            lines.coalesce(num_tasks), size
        )
    return RawFiles(*(_restore_object_keys(df, root) for df in dfs))


def _file_alias_table(root: Folder) -> BatchTable:
    """Return the table mapping files renamed by ``write_raw_files`` to their original keys."""
    return BatchTable(root / "_stand_ins", "object_key string, real_key string")


def _restore_object_keys(df: DataFrame, root: Folder) -> DataFrame:
    if not _file_alias_table(root).folder.exists():
        return df
    joined_df = df.join(
        broadcast_if_small(_file_alias_table(root).read().distinct()),
        "object_key",
        "left",
    )
    return joined_df.withColumn("object_key", coalesce("real_key", "object_key")).drop(
        "real_key"
    )


def write_raw_files(files: DataFrame, root: Folder) -> None:
    """Write a table's event files as gzip files under ``root``, each at its object key.

    Spark's writers choose their own file names, so the tasks write through Arrow's file systems.
    Writes are atomic and existing files are skipped, so tasks can be retried. File names that
    Spark would ignore, misread or not decompress are replaced by their hash, and ``from_folder``
    restores the original. A task that doesn't see the same ``root`` as the driver, as with a
    local path on a cluster, fails instead of writing the files to its local disk.
    """
    marker_file = f"_attempt-{uuid.uuid4().hex}"
    (root / marker_file).write_bytes(b"")
    root_uri = root.qualified().path.replace("s3a://", "s3://", 1).removeprefix("file:")
    file_name = substring_index("object_key", "/", -1)
    hour_folder = regexp_extract("object_key", r"\A(?:[^/]*/)+", 0)
    path = when(
        matches_fully(file_name, _PORTABLE_NAME_PATTERN), col("object_key")
    ).otherwise(concat(hour_folder, sha2(file_name, 256), lit(".gz")))

    def write_files(batches):
        import gzip

        from pyarrow import fs

        file_system, base_path = fs.FileSystem.from_uri(root_uri)
        if (
            file_system.get_file_info(f"{base_path}/{marker_file}").type
            == fs.FileType.NotFound
        ):
            raise OSError(f"{root_uri} is not a folder that all executors share")
        for batch in batches:
            for key, content in zip(batch["path"], batch["content"]):
                target_path = f"{base_path}/{key.as_py()}"
                if file_system.get_file_info(target_path).type != fs.FileType.NotFound:
                    continue
                folder = target_path.rpartition("/")[0]
                temp_path = f"{folder}/_attempt-{uuid.uuid4().hex}"
                file_system.create_dir(folder)
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(
                        gzip.compress(content.as_py(), compresslevel=1, mtime=0)
                    )
                file_system.move(temp_path, target_path)
            yield batch.select(["path"])

    # Spark's line reader strips a file's leading byte order mark; prepend a newline to preserve it.
    content = when(
        col("content").startswith("\N{BYTE ORDER MARK}"), concat(lit("\n"), "content")
    ).otherwise(col("content"))
    valid_files = files.filter(is_event_file() & col("content").isNotNull())
    key_mapping = valid_files.select(
        path.alias("object_key"), col("object_key").alias("real_key")
    )
    aliases = key_mapping.filter(col("object_key") != col("real_key"))
    if not aliases.isEmpty():
        _file_alias_table(root).append(aliases, uuid.uuid4().hex)
    contents = valid_files.select(
        path.alias("path"), content.cast("binary").alias("content")
    )
    written_paths = repartition_for_parsing(
        contents, estimated_bytes(files)
    ).mapInArrow(write_files, "path string")
    written_paths.write.format("noop").mode("append").save()
