"""Shared DataFrame helpers for materialization and skew-safe lookup joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    md5,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from beaconlake.folders import materialize
from beaconlake.operators.skew import salted_lookup_join
from beaconlake.session import default_settings
from beaconlake.sizing import is_small

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Cap the batch size: Python workers retain their largest batch's memory, and text rows are wide.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def fingerprint(text: Column) -> Column:
    """Return the 16-byte MD5 digest of ``text``, for use as a grouping or join key."""
    return unhex(md5(text))


def uniform_hash(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / float(2**52)


def find_unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def materialize_with_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared folder and let Spark clean up the upstream shuffle files."""
    with default_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df)


def partition_by_range(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Range-partition ``df`` on ``order_by`` and materialize it with partition ids in ``output_col``.

    The source partition id breaks ties, so partitions stay roughly balanced even with duplicate keys.
    """
    tagged_df = df.withColumn(output_col, spark_partition_id())
    return materialize_with_cleanup(
        tagged_df.repartitionByRange(*order_by, output_col).withColumn(
            output_col, spark_partition_id()
        )
    )


def skew_safe_left_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join ``df``, which may have hot keys, to a materialized table with one row per key.

    The lookup table is broadcast if it is small. Otherwise the hot keys are salted.
    """
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), "left")
    return salted_lookup_join(df, lookup_df, join_keys)


def with_lookup_column(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Look up ``key`` in the materialized ``lookup_df(key, fact)`` and add ``fact`` as ``output_col``.

    Unmatched rows get null. All other columns of ``df`` are preserved, regardless of their names.
    """
    nested_df = df.select(key.alias("key"), struct("*").alias("row"))
    temp_col = find_unused_column_name(df, f"{output_col}_fact")
    joined_df = skew_safe_left_join(nested_df, lookup_df, ["key"]).select(
        "row.*", col("fact").alias(temp_col)
    )
    return joined_df.withColumn(output_col, col(temp_col)).drop(temp_col)
