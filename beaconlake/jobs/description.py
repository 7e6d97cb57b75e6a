"""Schema and column statistics of a lake table's files, as an external engine would see them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from beaconlake.folders import Folder, create_empty_df
from beaconlake.schemas import LAKE_PARTITIONS
from beaconlake.sinks.lake import restore_exact_timestamps

_DESCRIPTION_SCHEMA = (
    "table_name string, year int, month int, column_name string, position int, stored_type string,"
    " row_count bigint, null_rows bigint, first_at timestamp, last_at timestamp"
)


def describe_files(folder: Folder) -> DataFrame:
    """Return each column's type, null count and time range per partition, bypassing the catalog."""
    if not folder.glob("year=*/month=*"):
        return create_empty_df(folder.spark, _DESCRIPTION_SCHEMA)
    df = restore_exact_timestamps(folder.spark.read.orc(folder.path))
    data_columns = [column for column in df.dtypes if column[0] not in LAKE_PARTITIONS]
    partition_columns = (col(name).cast("int").alias(name) for name in LAKE_PARTITIONS)
    stats_df = df.groupBy(*partition_columns).agg(
        _describe_columns(data_columns).alias("columns")
    )
    table_name = lit(folder.name).alias("table_name")
    return stats_df.select(table_name, *LAKE_PARTITIONS, inline("columns"))


def _describe_columns(columns: Sequence[tuple[str, str]]) -> Column:
    column_stats = []
    for position, (name, stored_type) in enumerate(columns, start=1):
        timestamp = (
            col(name) if stored_type == "timestamp" else lit(None).cast("timestamp")
        )
        column_stats.append(
            struct(
                lit(name).alias("column_name"),
                lit(position).alias("position"),
                lit(stored_type).alias("stored_type"),
                count("*").alias("row_count"),
                count_if(col(name).isNull()).alias("null_rows"),
                F.min(timestamp).alias("first_at"),
                F.max(timestamp).alias("last_at"),
            )
        )
    return array(*column_stats)
