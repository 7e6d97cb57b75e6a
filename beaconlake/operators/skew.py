"""Handle data skew by detecting hot keys and salting them across multiple tasks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from beaconlake.folders import materialize
from beaconlake.functions.expressions import all_of, all_not_null
from beaconlake.session import run_concurrently
from beaconlake.sizing import estimated_bytes, join_by_group, get_shuffle_partitions

HOT_KEY_THRESHOLD_SETTING = "spark.beaconlake.hotKeyRows"
_DEFAULT_HOT_KEY_THRESHOLD = 100_000
_SAMPLES_PER_HOT_KEY = 100
# Shards are hash-partitioned across tasks, so balancing the load requires many shards per task.
_SHARDS_PER_TASK = 16
_TYPICAL_ROW_BYTES = 32


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as hot."""
    return int(
        spark.conf.get(HOT_KEY_THRESHOLD_SETTING, str(_DEFAULT_HOT_KEY_THRESHOLD))
    )


@dataclass(frozen=True)
class HotKeys:
    """The hot values of ``keys`` and the number of ``shards`` for each; falsy if there are none.

    Hot keys are estimated from a sample. The estimate affects only partitioning, never results.
    A non-hot key always has salt 0, and a hot key with n shards has salts 1 to n.
    """

    keys: tuple[str, ...]
    table: DataFrame | None

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str], by_share: bool = True) -> HotKeys:
        """Detect hot keys in one scan of the key columns, skipping the scan for small inputs.

        A key is hot if its row count exceeds ``get_hot_key_threshold``. With ``by_share`` it must
        also exceed half of an average shuffle partition, so there are at most two hot keys per
        partition regardless of table size.
        """
        threshold = get_hot_key_threshold(df.sparkSession)
        num_partitions = get_shuffle_partitions(df.sparkSession)
        if estimated_bytes(df) <= threshold * _TYPICAL_ROW_BYTES:
            return cls(tuple(keys), None)
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
        counts_df = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
        partition_share = (
            col("count") * num_partitions / counts_df.agg(F.sum("count")).scalar()
        )
        hot_df = counts_df.filter(col("count") > fraction * threshold).withColumn(
            "fills", partition_share
        )
        if by_share:
            hot_df = hot_df.filter(col("fills") > 0.5)
        num_shards = ceil(col("fills") * _SHARDS_PER_TASK).cast("int").alias("shards")
        shard_counts_df = materialize(hot_df.select(*keys, num_shards))
        return cls(tuple(keys), None if shard_counts_df.isEmpty() else shard_counts_df)

    def __bool__(self) -> bool:
        return self.table is not None

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with non-hot keys and rows with hot keys."""
        if not self:
            return df, df.limit(0)
        return (
            join_by_group(df, self.table, self.keys, "left_anti"),
            join_by_group(df, self.table, self.keys, "left_semi"),
        )

    def scatter(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row one of its key's salt values, stored in the new column ``salt_col``.

        Adding the partition ID to the row hash spreads out duplicate rows. Unlike a random salt,
        it stays the same when a failed task is retried.
        """
        if not self:
            return df.withColumn(salt_col, lit(0))
        salt_hash = F.hash(*df.columns).cast("bigint") + spark_partition_id()
        salt = coalesce(pmod(salt_hash, col("shards")) + 1, lit(0)).cast("int")
        return (
            join_by_group(df, self.table, self.keys)
            .withColumn(salt_col, salt)
            .drop("shards")
        )

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once per salt of its key, stored in the new column ``salt_col``."""
        if not self:
            return df.withColumn(salt_col, lit(0))
        salts = coalesce(sequence(lit(1), col("shards")), array(lit(0)))
        joined_df = join_by_group(df, self.table, self.keys)
        return joined_df.withColumn(salt_col, explode(salts)).drop("shards")


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Left join ``df`` to a lookup table with few rows per key, salting the hot keys of ``df``.

    ``sample_from`` is an optional DataFrame for hot key detection that has the same keys as
    ``df`` but is cheaper to compute.
    """
    hot_keys = HotKeys.find(df if sample_from is None else sample_from, keys)
    key_aliases = {key: f"lookup_{key}" for key in (*keys, "shard")}
    join_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    replicated_df = hot_keys.replicate(lookup_df, "shard").withColumnsRenamed(
        key_aliases
    )
    joined_df = hot_keys.scatter(df, "shard").join(
        replicated_df, all_of(join_conditions), "left"
    )
    return joined_df.drop("shard", *key_aliases.values())


def skew_aware_left_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left outer join, salting hot keys on either side.

    Spark's adaptive skew handling can't split the right side of a left join, because a left row
    with no match in one split would be emitted as unmatched. A key that is hot on the right is
    known to have matches, so those spurious unmatched rows can safely be dropped here.
    """
    right_df = right_df.filter(all_not_null(*keys))
    detection_jobs = (partial(HotKeys.find, df, keys) for df in (left_df, right_df))
    left_hot_keys, right_hot_keys = run_concurrently(
        left_df.sparkSession, *detection_jobs
    )
    left_df = right_hot_keys.replicate(
        left_hot_keys.scatter(left_df, "left_shard"), "right_shard"
    )
    right_df = left_hot_keys.replicate(
        right_hot_keys.scatter(right_df, "right_shard"), "left_shard"
    )
    joined_df = left_df.join(
        right_df.withColumn("matched", lit(True)),
        [*keys, "left_shard", "right_shard"],
        "left",
    )
    filtered_df = joined_df.filter((col("right_shard") == 0) | col("matched"))
    return filtered_df.drop("left_shard", "right_shard", "matched")
