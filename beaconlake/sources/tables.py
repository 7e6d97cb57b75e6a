"""Input tables, each stored as a ``<name>.parquet`` file or folder under the data directory."""

from pyspark.sql import DataFrame, SparkSession

from beaconlake.folders import Folder
from beaconlake.schemas import INPUT_SCHEMAS
from beaconlake.session import configure_session
from beaconlake.sizing import (
    estimated_bytes,
    repartition_for_parsing,
    scale_shuffle_partitions,
)

# By default, a file stream ignores files over a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    return Folder(configure_session(spark), str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Timezone-naive timestamps are read as UTC."""
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        table_folder(spark, data_dir, name).path
    )
    scale_shuffle_partitions(df)
    return df


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table that costs far more to parse than to shuffle, repartitioning if needed."""
    df = read_table(spark, data_dir, name)
    return repartition_for_parsing(df, estimated_bytes(df))


def stream_files(
    folder: Folder, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read Parquet files as a stream, with about ``batch_bytes`` per micro-batch."""
    reader = folder.spark.readStream.schema(schema)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # A file stream rejects the path of a single file, but accepts a glob pattern that matches it.
    pattern = folder.parent / f"{{{folder.name}}}" if folder.is_file() else folder
    return reader.options(**UNLIMITED_FILE_AGE_OPTIONS).parquet(pattern.path)


def register_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    database: str,
    alias: str | None = None,
) -> str:
    """Register an input table in the catalog as an external table and return its qualified name.

    If a table with that name already exists, refresh it to pick up new files and use it instead.
    """
    table = f"{database}.{alias or name}"
    if spark.catalog.tableExists(table):
        spark.catalog.refreshTable(table)
    else:
        path = table_folder(spark, data_dir, name).qualified().path
        spark.catalog.createTable(
            table, path, "parquet", read_table(spark, data_dir, name).schema
        )
    return table
