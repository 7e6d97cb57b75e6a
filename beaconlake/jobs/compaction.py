"""Compaction of the small files that repeated loads leave in a lake table."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    regexp_extract,
    spark_partition_id,
    when,
)

from beaconlake.folders import materialize
from beaconlake.schemas import LAKE_PARTITIONS
from beaconlake.sinks.lake import LakeTable
from beaconlake.sizing import MEGABYTE, join_by_group

TARGET_FILE_BYTES = 128 * MEGABYTE
# Skip partitions whose average file size is at least this fraction of the target.
_MIN_FILL_RATIO = 0.25


def compact(table: LakeTable, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite partitions with too many files and return per-partition file counts before and after.

    Row data and the record of loaded raw files are unchanged. An interrupted compaction is
    completed by the next run. Loads must not run on the table concurrently. Each task writes one
    file from at most ``target_bytes`` of input, regardless of table size.
    """
    table.finish_swaps()
    before_df = materialize(_get_partition_file_stats(table))
    fragmented_df = before_df.filter(
        col("files") > 1 + col("bytes") / (_MIN_FILL_RATIO * target_bytes)
    )
    target_file_counts = {
        (partition.year, partition.month): max(
            math.ceil(partition.bytes / target_bytes), 1
        )
        for partition in fragmented_df.collect()
    }
    if target_file_counts:
        table.swap_in(_repartition_by_file_count(table.read(), target_file_counts))
    after_df = _get_partition_file_stats(table).toDF(
        *LAKE_PARTITIONS, "files_after", "bytes_after"
    )
    files_before_df = before_df.select(
        *LAKE_PARTITIONS, col("files").alias("files_before")
    )
    return join_by_group(files_before_df, materialize(after_df), LAKE_PARTITIONS)


def compact_events(
    table: LakeTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact an event table and report each partition's file stats, row counts and time range."""
    file_stats_df = compact(table, target_bytes)
    events_df = table.read()
    distinct_df = events_df.groupBy(*events_df.columns).count()
    row_stats_df = distinct_df.groupBy(*LAKE_PARTITIONS).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_rows"),
        F.min("occurred_at").alias("first_at"),
        F.max("occurred_at").alias("last_at"),
    )
    report_df = join_by_group(row_stats_df, file_stats_df, LAKE_PARTITIONS)
    return report_df.select(lit(table.folder.name).alias("table_name"), "*")


def _repartition_by_file_count(
    df: DataFrame, file_counts: Mapping[tuple, int]
) -> DataFrame:
    """Distribute each (year, month) in ``file_counts`` evenly over one task per output file."""
    year, month = map(col, LAKE_PARTITIONS)
    predicates = [year.eqNullSafe(y) & month.eqNullSafe(m) for y, m in file_counts]
    num_files = coalesce(*map(when, predicates, file_counts.values()))
    task_offset = coalesce(
        *map(when, predicates, accumulate(file_counts.values(), initial=0))
    )
    file_index = pmod(
        F.hash(*df.columns).cast("bigint") + spark_partition_id(), num_files
    )
    assigned_df = df.filter(num_files.isNotNull()).withColumn(
        "task", (task_offset + file_index).cast("int")
    )
    return assigned_df.repartitionById(sum(file_counts.values()), "task")


def _get_partition_file_stats(table: LakeTable) -> DataFrame:
    """Return each partition's data file count and total size, using only a file listing."""
    path_pattern = "/year=([^/]*)/month=([^/]*)/[^/]*$"
    partition_columns = (
        regexp_extract("path", path_pattern, group).try_cast("int").alias(name)
        for group, name in enumerate(LAKE_PARTITIONS, start=1)
    )
    files_by_partition = table.folder.create().listing().groupBy(*partition_columns)
    return files_by_partition.agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )
