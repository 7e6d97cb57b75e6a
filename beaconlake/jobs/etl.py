"""Incremental loads from the raw layer into the lake. Each raw file is loaded exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from beaconlake.operators import events
from beaconlake.schemas import EventType
from beaconlake.session import cached
from beaconlake.sinks.batches import BatchTable
from beaconlake.sinks.lake import LakeTable
from beaconlake.sources.ledger import FileLedger, TableBookmark
from beaconlake.sources.raw_files import RawFiles, with_path_columns
from beaconlake.workspace import Workspace


def load_raw_table(
    spark: SparkSession, database: str, raw_table: str, target_table: str
) -> None:
    """Append rows from a raw table's new files to a lake table. Both must be in the catalog.

    Rows are projected and cast to the target's catalog schema. Raw table data files that were
    processed by a previous run are not read again.
    """
    raw_name = f"{database}.{raw_table}"
    target_name = f"{database}.{target_table}"
    target = LakeTable.from_catalog(spark, target_name)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        typed_df = events.conform_to_schema(
            events.with_lake_partitions(batch_df), target.schema
        )
        target.append(typed_df, f"{raw_table}-{batch_id}")

    def load_new_rows(new_df: DataFrame) -> None:
        raw_df = new_df.withColumn("written_at", col("arrived_at"))
        listing = raw_df.groupBy("object_key").agg(
            F.min("written_at").alias("written_at")
        )
        _get_ledger(target, raw_table).load_new(listing, raw_df, write_batch)
        spark.catalog.recoverPartitions(target_name)

    TableBookmark(target.folder / "_bookmarks" / raw_table).advance(
        raw_name, load_new_rows
    )


def load_raw_files(
    files: RawFiles,
    event_type: EventType,
    workspace: Workspace,
    source: str = "captured",
) -> None:
    """Append records from new raw files to the lake and quarantine malformed lines.

    ``source`` identifies the set of files; each source has its own ledger of loaded files.
    """
    target = workspace.lake(event_type.name)

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        parsed_df = events.with_lake_partitions(
            with_path_columns(events.parse_json_lines(lines))
        )
        classified_df = parsed_df.select(
            *events.extract_event_fields(event_type),
            "year",
            "month",
            col("record").isNotNull().alias("is_record"),
            when(events.is_malformed_line(), struct("object_key", "line")).alias("bad"),
        )
        load_id = f"{source}-{batch_id}"
        with cached(classified_df) as df:
            target.append(
                events.conform_to_schema(df.filter("is_record"), target.schema), load_id
            )
            get_bad_lines_table(workspace, event_type).append(
                df.filter("bad IS NOT NULL").select("bad.*"), load_id
            )

    _get_ledger(target, source).load_new(files.listing, files.lines, write_batch)


def get_bad_lines_table(workspace: Workspace, event_type: EventType) -> BatchTable:
    """Return the quarantine table for raw lines that are neither blank nor valid records."""
    return BatchTable(
        workspace.quarantine(f"{event_type.name}_lines"),
        "object_key string, line string",
    )


def _get_ledger(target: LakeTable, source: str) -> FileLedger:
    return FileLedger(target.folder / "_ledgers" / source)
