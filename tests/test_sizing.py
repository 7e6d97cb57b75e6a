"""Test size-based optimizations, using spark.range to simulate tables of any size."""

from beaconlake.sizing import (
    broadcast_if_small,
    prefilter,
    get_shuffle_partitions,
    scale_shuffle_partitions,
)
from tests.comparison import assert_same_rows, get_physical_plan


def test_only_small_tables_are_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def get_join_plan(row_count):
        return get_physical_plan(
            spark.range(9).join(broadcast_if_small(spark.range(row_count)), "id")
        )

    assert "Broadcast" in get_join_plan(1000)
    assert "Broadcast" not in get_join_plan(2 * 10**6)
    assert "Broadcast" not in get_join_plan(10**12)


def test_large_table_is_prefiltered_only_by_small_table(spark):
    large_df = spark.range(10**7)
    assert_same_rows(
        prefilter(large_df, spark.range(2).union(spark.range(1)), ["id"]), [(0,), (1,)]
    )
    assert prefilter(large_df, spark.range(10**7), ["id"]) is large_df


def test_shuffle_partitions_scale_up_with_input_unless_set_by_user(spark):
    session = spark.newSession()

    def scale_and_get_partitions(row_count):
        scale_shuffle_partitions(session.range(row_count))
        return get_shuffle_partitions(session)

    session.conf.set("spark.sql.shuffle.partitions", 8)
    assert scale_and_get_partitions(2**32) == 8
    session.conf.unset("spark.sql.shuffle.partitions")
    assert [
        scale_and_get_partitions(row_count) for row_count in (9, 2**32, 9, 2**50)
    ] == [200, 1024, 1024, 100_000]
