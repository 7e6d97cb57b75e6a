"""Catalog tables bucketed by key."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from beaconlake.folders import Folder
from beaconlake.functions.packed_ids import pack_ids, get_string_columns, unpack_ids
from beaconlake.sinks import catalog
from beaconlake.sizing import MEGABYTE, input_bytes

BUCKETS_SETTING = "spark.beaconlake.buckets"
_BYTES_PER_BUCKET = 512 * MEGABYTE
_FEWEST_BUCKETS, _MOST_BUCKETS = 4, 65_536


def get_bucket_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the configured bucket count, or a power of two targeting at most 512 MB per bucket."""
    required_buckets = min(
        max(size_bytes / _BYTES_PER_BUCKET, _FEWEST_BUCKETS), _MOST_BUCKETS
    )
    return int(
        spark.conf.get(
            BUCKETS_SETTING, str(2 ** math.ceil(math.log2(required_buckets)))
        )
    )


@dataclass(frozen=True)
class BucketedTable:
    """A bucketed Parquet table. Joins and aggregations on ``bucket_by`` avoid a shuffle."""

    name: str
    folder: Folder
    bucket_by: tuple[str, ...]
    partition_by: tuple[str, ...] = ()

    def create_if_absent(self, schema: str, source_df: DataFrame) -> None:
        """Create the table if absent, basing the bucket count on the input size of ``source_df``.

        Existing files keep their bucket count, even in a new catalog.
        """
        num_buckets = self._buckets() or get_bucket_count(
            self.folder.spark, input_bytes(source_df)
        )
        (self.folder / f"_buckets-{num_buckets}").create()
        table_clauses = "USING parquet OPTIONS (partitionOverwriteMode 'dynamic', compression 'zstd')"
        if self.partition_by:
            table_clauses += f" PARTITIONED BY ({', '.join(self.partition_by)})"
        # Sorted keys compress well even when their cardinality is too high for dictionary encoding.
        keys = ", ".join(self.bucket_by)
        table_clauses += (
            f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {num_buckets} BUCKETS"
        )
        catalog.create_table(self.name, self.folder, schema, table_clauses)
        if self.partition_by and self.folder.glob("*=*"):
            self.folder.spark.catalog.recoverPartitions(self.name)

    def insert(self, rows: DataFrame) -> None:
        """Append ``rows``, or overwrite the matching partitions if the table is partitioned.

        Rebalancing produces one file per bucket, but splits a skewed bucket across several tasks.
        """
        bucket_id = pmod(F.hash(*self.bucket_by), lit(self._buckets()))
        string_columns = [name for name in get_string_columns(rows) if name != "bucket"]
        packed_df = pack_ids(rows.withColumn("bucket", bucket_id), string_columns)
        rebalanced_df = packed_df.hint("rebalance", *self.partition_by, "bucket")
        output_df = unpack_ids(rebalanced_df, string_columns).select(
            *self.read().columns
        )
        output_df.write.insertInto(self.name, overwrite=bool(self.partition_by))

    def read(self) -> DataFrame:
        return self.folder.spark.table(self.name)

    def _buckets(self) -> int | None:
        markers = self.folder.glob("_buckets-*")
        return int(markers[0].name.removeprefix("_buckets-")) if markers else None
