"""Ingest beacon requests into raw event files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_format, when
from pyspark.sql.streaming import StreamingQuery

from beaconlake.folders import Folder
from beaconlake.operators import beacons
from beaconlake.schemas import ARRIVAL_PARTITIONS, EventType, string_columns_ddl
from beaconlake.session import default_settings
from beaconlake.sources.raw_files import ensure_event_folder, input_object_key
from beaconlake.sources.tables import UNLIMITED_FILE_AGE_OPTIONS
from beaconlake.streaming.runs import StreamConfig
from beaconlake.workspace import Workspace

# A raw file is closed after this interval or at this size, whichever comes first.
FLUSH_SECONDS = 900
FLUSH_BYTES = 128_000_000
# A valid event has at most three UUIDs and two timestamps, which bounds its line length.
_MAX_LINE_BYTES = 256
_FILE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": FLUSH_BYTES // _MAX_LINE_BYTES,
}
_HOUR_FORMATS = ("yyyy", "MM", "dd", "HH")
# Each hour writes at least one file, so a backlog of low-volume hours needs many tasks.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}


def capture(
    requests: DataFrame,
    event_type: EventType,
    workspace: Workspace,
    config: StreamConfig,
) -> StreamingQuery:
    """Append valid events of one type to gzipped JSON files by arrival hour; quarantine the rest.

    Both are written in one pass, so each body is parsed once. Each batch is fully staged in the
    checkpoint folder and then moved into place; a replayed batch moves only the remaining files.
    """
    if (config.interval_seconds or 0) > FLUSH_SECONDS:
        raise ValueError(
            f"raw files must be flushed at least every {FLUSH_SECONDS} seconds"
        )
    is_valid = col("reason").isNull()
    partition_cols = ("good", *ARRIVAL_PARTITIONS)
    hour_parts = (
        when(is_valid, date_format("received_at", pattern)) for pattern in _HOUR_FORMATS
    )
    df = beacons.split_events_and_rejects(requests, event_type).withColumns(
        dict(zip(partition_cols, (is_valid, *hour_parts)))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Rebalancing merges a low-volume hour into one file and splits a busy one over many tasks.
        writer = batch_df.hint("rebalance", *partition_cols).write.partitionBy(
            *partition_cols
        )
        staging_dir = config.checkpoint / "landing" / str(batch_id)
        staging_dir.write_once(writer.options(**_FILE_OPTIONS).json)
        for valid_dir in staging_dir.glob("good=true"):
            valid_dir.merge_into(ensure_event_folder(workspace.root, event_type))
        for rejected_dir in staging_dir.glob("good=false/*/*/*/*"):
            rejected_dir.merge_into(_quarantine_folder(workspace, event_type))

    with default_settings(workspace.spark, _SMALL_PARTITION_SETTINGS):
        return config.on_updates(df, write_batch)


def read_landed_events(workspace: Workspace, event_type: EventType) -> DataFrame:
    """Read the captured events of one type, including their arrival partition columns."""
    return workspace.spark.read.json(
        ensure_event_folder(workspace.root, event_type).path, event_type.landed_schema
    )


def stream_landed_events(workspace: Workspace, event_type: EventType) -> DataFrame:
    """Stream the captured events of one type, using the schema of their raw table."""
    reader = workspace.spark.readStream.schema(
        f"{event_type.landed_schema}, received_at timestamp"
    )
    return (
        reader.options(**UNLIMITED_FILE_AGE_OPTIONS)
        .json(ensure_event_folder(workspace.root, event_type).path)
        .select(
            *event_type.members,
            *ARRIVAL_PARTITIONS,
            input_object_key(event_type),
            col("received_at").alias("arrived_at"),
        )
    )


def read_rejected_beacons(workspace: Workspace, event_type: EventType) -> DataFrame:
    """Read the rejected request bodies and items of one event type, each with its ``reason``."""
    schema = (
        "request_id bigint, item_no int, received_at timestamp, "
        f"{string_columns_ddl('reason', 'body', *event_type.members)}"
    )
    return workspace.spark.read.json(
        _quarantine_folder(workspace, event_type).path, schema
    )


def _quarantine_folder(workspace: Workspace, event_type: EventType) -> Folder:
    return workspace.quarantine(f"{event_type.name}_beacons").create()
