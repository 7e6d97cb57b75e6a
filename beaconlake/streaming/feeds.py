"""Streaming readers for input tables. Files may arrive in any order without affecting results."""

from pyspark.sql import DataFrame, SparkSession

from beaconlake.schemas import INPUT_SCHEMAS
from beaconlake.sizing import MEGABYTE, estimated_bytes, repartition_for_parsing
from beaconlake.sources.tables import read_table, stream_files, table_folder

BATCH_BYTES_SETTING = "spark.beaconlake.streamBatchBytes"
_BATCH_BYTES_PER_CORE = 128 * MEGABYTE


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the on-disk input bytes per micro-batch, defaulting to one file split per core."""
    default = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default)))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    folder = table_folder(spark, data_dir, name)
    return stream_files(folder, INPUT_SCHEMAS[name], get_batch_bytes(spark))


def stream_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table that costs far more to parse than to shuffle, repartitioning if needed."""
    stored_bytes = estimated_bytes(read_table(spark, data_dir, name))
    return repartition_for_parsing(stream_table(spark, data_dir, name), stored_bytes)
