"""Reconciliation checks between two stores of the same events.

A row-by-row comparison would shuffle both tables in full. Instead, hourly checksums are compared
first, which only requires a scan, and only the mismatched hours are compared at row level.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    shiftright,
    to_date,
    try_sum,
    when,
    xxhash64,
)

from beaconlake.folders import materialize
from beaconlake.functions.expressions import all_of, total, drop_unparsed_rows
from beaconlake.functions.packed_ids import pack_ids, get_string_columns, unpack_ids
from beaconlake.functions.times import DAY, HOUR, add_minutes, period_start
from beaconlake.operators import periods
from beaconlake.operators.events import (
    union_by_name,
    with_arrival_month,
    with_event_time,
)
from beaconlake.operators.load_paths import (
    EXTERNAL,
    EXTERNAL_RAW,
    STAGED_COPY,
    WarehouseEntity,
)
from beaconlake.operators.periods import RunDateRange
from beaconlake.schemas import ARRIVAL_PARTITIONS, LAKE_PARTITIONS
from beaconlake.sizing import join_by_group

_PATH_COUNTS = {
    "copy_rows": STAGED_COPY,
    "external_rows": EXTERNAL,
    "raw_external_rows": EXTERNAL_RAW,
}


def compute_hourly_checksums(
    raw: DataFrame, lake: DataFrame, partition_cols: Sequence[str] = LAKE_PARTITIONS
) -> DataFrame:
    """Compare counts and checksums of typed raw events and the lake, per partition and event hour.

    ``agrees`` is true if both sides have the same row count and the same sum of 64-bit row hashes.
    """
    is_raw = col("is_raw")
    # xxhash64 skips nulls, so include a null flag for each column.
    row_hash = xxhash64(*raw.columns, *(col(name).isNull() for name in raw.columns))
    hash_halves = shiftright(row_hash, 32), row_hash.bitwiseAND(2**32 - 1)
    deltas = (
        try_sum(when(is_raw, 1).otherwise(-1) * term) for term in (*hash_halves, lit(1))
    )
    return (
        _union_raw_and_lake(raw, lake)
        .groupBy(*partition_cols, "hour_at")
        .agg(
            count_if(is_raw).alias("raw_rows"),
            count_if(~is_raw).alias("lake_rows"),
            all_of(delta.eqNullSafe(0) for delta in deltas).alias("agrees"),
        )
    )


def find_mismatched_rows(
    raw: DataFrame,
    lake: DataFrame,
    checksums_df: DataFrame,
    partition_cols: Sequence[str] = LAKE_PARTITIONS,
) -> DataFrame:
    """Find rows whose occurrence counts differ between the raw events and the lake.

    One aggregation finds both missing and surplus rows, where ``exceptAll`` would need two.
    """
    is_raw = col("is_raw")
    mismatched_hours_df = checksums_df.filter("NOT agrees")
    join_keys = (*partition_cols, "hour_at")
    candidates_df = join_by_group(
        _union_raw_and_lake(raw, lake), mismatched_hours_df, join_keys, "left_semi"
    )
    string_cols = get_string_columns(raw)
    grouped = pack_ids(candidates_df, string_cols).groupBy(*raw.columns)
    counts_df = grouped.agg(
        count_if(is_raw).alias("raw_copies"), count_if(~is_raw).alias("lake_copies")
    )
    return unpack_ids(
        counts_df.filter(col("raw_copies") != col("lake_copies")), string_cols
    )


def reconcile_partitions(
    checksums_df: DataFrame,
    mismatches_df: DataFrame,
    partition_cols: Sequence[str] = LAKE_PARTITIONS,
) -> DataFrame:
    """Report raw and lake row counts, and the lake's missing and surplus rows, per partition."""
    count_diff = col("raw_copies") - col("lake_copies")
    return (
        union_by_name([checksums_df, mismatches_df])
        .groupBy(*partition_cols)
        .agg(
            total("raw_rows").alias("raw_rows"),
            total("lake_rows").alias("lake_rows"),
            total(when(count_diff > 0, count_diff)).alias("missing_rows"),
            total(when(count_diff < 0, -count_diff)).alias("surplus_rows"),
        )
    )


def load_path_balance(
    raw: DataFrame, subject: WarehouseEntity, days: RunDateRange
) -> DataFrame:
    """Compare the lake's row count with each load path's warehouse row count, per event date."""
    lake = with_arrival_month(materialize(_count_equivalent_events(raw, subject, days)))
    raw_format_df = lake.withColumn("occurred_at", col("occurred_at").cast("string"))

    def select_date_and_count(df: DataFrame, count_col: str) -> DataFrame:
        event_date = to_date("occurred_at").alias("event_date")
        return df.select(event_date, col("count").alias(count_col))

    count_dfs = [
        select_date_and_count(
            periods.within_day(lake, "occurred_at", days), "lake_rows"
        )
    ]
    for count_col, path in _PATH_COUNTS.items():
        valid_df = (raw_format_df if path.reads_raw else lake).filter(
            col(f"fits_{path.name}")
        )
        count_dfs.append(
            select_date_and_count(path.in_runs(valid_df, subject, days), count_col)
        )
    aggregates = (
        total(count_col).alias(count_col) for count_col in ("lake_rows", *_PATH_COUNTS)
    )
    daily_df = union_by_name(count_dfs).groupBy("event_date").agg(*aggregates)
    counts_match = all_of(
        col(count_col) == col("lake_rows") for count_col in _PATH_COUNTS
    )
    return daily_df.withColumn("agrees", counts_match)


def _count_equivalent_events(
    raw: DataFrame, subject: WarehouseEntity, days: RunDateRange
) -> DataFrame:
    """Group and count events that every load path treats identically, in one scan.

    Load paths depend only on a timestamp's date and whether it is exactly midnight, so all other
    times are normalized to 00:01.
    """
    parsed_df = drop_unparsed_rows(
        with_event_time(periods.filter_raw_by_event_date(raw, days)), "occurred_at"
    )
    midnight = period_start("occurred_at", DAY)
    normalized_time = add_minutes(midnight, (col("occurred_at") > midnight).cast("int"))
    id_checks = (
        path.takes_ids(subject).alias(f"fits_{path.name}")
        for path in _PATH_COUNTS.values()
    )
    return parsed_df.groupBy(
        *ARRIVAL_PARTITIONS[:3], normalized_time.alias("occurred_at"), *id_checks
    ).count()


def _union_raw_and_lake(raw: DataFrame, lake: DataFrame) -> DataFrame:
    tagged_dfs = raw.withColumn("is_raw", lit(True)), lake.withColumn(
        "is_raw", lit(False)
    )
    return union_by_name(tagged_dfs).withColumn(
        "hour_at", period_start("occurred_at", HOUR)
    )
