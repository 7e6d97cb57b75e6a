"""Size-based heuristics for joins and partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from beaconlake.functions.expressions import all_of

MEGABYTE = 1024 * 1024
_TINY_BYTES = MEGABYTE // 4
_UNKNOWN_BYTES = 2**63 - 1
_BROADCAST_BYTES = 64 * MEGABYTE
_BROADCAST_ROWS = 1_000_000
_PREFILTER_THRESHOLD_BYTES = 16 * MEGABYTE
_REPARTITION_THRESHOLD_BYTES = 2 * MEGABYTE
_ROW_GROUP_BYTES = 64 * MEGABYTE
_STORED_BYTES_PER_TASK = 32 * MEGABYTE
_MOST_SHUFFLE_TASKS = 100_000
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


def estimated_bytes(df: DataFrame) -> int:
    """Return the ``explain("cost")`` size estimate, based on input files, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the source tables of ``df``, avoiding inflated join estimates."""
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def scale_shuffle_partitions(df: DataFrame) -> None:
    """Increase the initial shuffle partitions to fit this table, unless the user set the count.

    Adaptive query execution coalesces small partitions, but never adds any.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        num_partitions = min(
            estimated_bytes(df) // _STORED_BYTES_PER_TASK, _MOST_SHUFFLE_TASKS
        )
        if num_partitions > get_shuffle_partitions(spark):
            spark.conf.set(_INITIAL_PARTITIONS_SETTING, num_partitions)


def is_small(df: DataFrame) -> bool:
    """Check whether a table is safe to broadcast. Files can compress well, so also count rows."""
    size = estimated_bytes(df)
    return size <= _TINY_BYTES or (
        size <= _BROADCAST_BYTES and df.count() <= _BROADCAST_ROWS
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a stored table if it is small; otherwise fall back to a shuffle join."""
    return broadcast(df) if is_small(df) else df


def join_by_group(
    df: DataFrame, group_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a stored per-group table to ``df`` with null-safe equality, matching GROUP BY."""
    key_aliases = {key: f"group_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    lookup_df = broadcast_if_small(group_df.withColumnsRenamed(key_aliases))
    return df.join(lookup_df, join_condition, how).drop(*key_aliases.values())


def prefilter(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join a large table with a small table's keys to avoid shuffling unmatched rows.

    Spark can't broadcast the outer side of a join itself. Return ``df`` unchanged at other sizes.
    """
    is_much_larger = estimated_bytes(
        df
    ) > _PREFILTER_THRESHOLD_BYTES + 20 * estimated_bytes(keys_df)
    if not (is_much_larger and is_small(keys_df)):
        return df
    return df.join(broadcast(keys_df.select(*keys).distinct()), list(keys), "left_semi")


def repartition_for_parsing(df: DataFrame, stored_bytes: int) -> DataFrame:
    """Repartition rows that are expensive to parse if the table has fewer row groups than cores.

    Larger tables are parsed in their scan tasks, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    leaves_cores_idle = (
        _REPARTITION_THRESHOLD_BYTES < stored_bytes < cores * _ROW_GROUP_BYTES
    )
    return df.repartition(cores) if leaves_cores_idle else df
