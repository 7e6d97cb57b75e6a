"""Helpers for running streaming queries that resume from a checkpoint."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from beaconlake.folders import Folder
from beaconlake.session import default_settings
from beaconlake.sinks.keyed import KeyedTable


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without ``interval_seconds``, the query processes all available data and stops. Restarting it
    resumes from the checkpoint.
    """

    checkpoint: Folder
    interval_seconds: int | None = None

    def append_to(self, df: DataFrame, folder: Folder) -> StreamingQuery:
        """Append finalized rows to a Parquet table with exactly-once semantics."""
        return self.start(df.writeStream.format("parquet").option("path", folder.path))

    def upsert_into(self, df: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Upsert a streaming aggregate into ``table``. Replaying a micro-batch is idempotent."""
        return self.on_updates(df, lambda updates_df, _: table.upsert(updates_df))

    def on_updates(
        self, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each micro-batch's new and updated rows to ``write_batch``, which must be idempotent."""
        writer = df.writeStream.outputMode("update").foreachBatch(write_batch)
        # No-data micro-batches can't emit any rows in update mode.
        no_data_batch_conf = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        with default_settings(self.checkpoint.spark, no_data_batch_conf):
            return self.start(writer)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        spark = self.checkpoint.spark
        if self.interval_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.interval_seconds} seconds")
        # AQE doesn't resize stateful stages, so match shuffle partitions to cluster parallelism.
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        with default_settings(spark, shuffle_conf):
            return writer.option("checkpointLocation", self.checkpoint.path).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
