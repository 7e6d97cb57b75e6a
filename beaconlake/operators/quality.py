"""Data quality and freshness metrics for incoming events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    month,
    octet_length,
    struct,
    to_date,
    when,
    year,
)

from beaconlake.functions.expressions import total, drop_unparsed_rows
from beaconlake.functions.formats import is_malformed
from beaconlake.functions.times import HOUR, minute_start, period_start, seconds_between
from beaconlake.operators.events import with_lake_partitions
from beaconlake.operators.load_paths import STAGED_COPY
from beaconlake.operators.percentiles import aggregate_with_percentiles
from beaconlake.schemas import EventType

# An event counts as late once it has missed the raw file that was open when it occurred.
LATE_AFTER_SECONDS = 900


def profile(raw: DataFrame, kind: EventType) -> DataFrame:
    """Count values that are null, malformed or too long to load, per arrival date and field.

    All fields are profiled in one aggregation, and only the small result is unpivoted.
    """

    def build_column_stats(name: str) -> Column:
        value = col(name)
        byte_length = octet_length(name)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_rows"),
            count_if(is_malformed(name, value)).alias("malformed_rows"),
            count_if(byte_length > STAGED_COPY.max_id_bytes).alias("over_64_rows"),
            F.max(byte_length).alias("max_bytes"),
        )

    daily_df = raw.groupBy(to_date("arrived_at").alias("arrival_date")).agg(
        array(*map(build_column_stats, kind.members)).alias("fields")
    )
    return daily_df.select(
        lit(kind.name).alias("event_type"), "arrival_date", inline("fields")
    )


def count_misplaced_rows(events_df: DataFrame) -> DataFrame:
    """Count unioned events whose lake partition month differs from their event month."""
    event_date = to_date("occurred_at").alias("event_date")
    path_counts_df = events_df.groupBy(
        "event_type", "partition_0", "partition_1", event_date
    ).agg(
        count("*").alias("row_count"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
    # Parse the path segments after aggregating, so the cast runs per group rather than per event.
    parsed_df = drop_unparsed_rows(
        with_lake_partitions(path_counts_df), "year", "month", "event_date"
    )
    daily_df = parsed_df.groupBy("event_type", "year", "month", "event_date").agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_arrived_at").alias("first_arrived_at"),
        F.max("last_arrived_at").alias("last_arrived_at"),
    )
    return daily_df.filter(
        (year("event_date") != col("year")) | (month("event_date") != col("month"))
    )


def compute_arrival_lag(events_df: DataFrame) -> DataFrame:
    """Compute unioned events' lag from client time to arrival, per event type and arrival hour."""
    lags_df = drop_unparsed_rows(events_df, "occurred_at").select(
        "event_type",
        period_start("arrived_at", HOUR).alias("hour_at"),
        seconds_between("occurred_at", "arrived_at").alias("lag"),
    )
    return aggregate_with_percentiles(
        lags_df,
        ["event_type", "hour_at"],
        "lag",
        {"median_seconds": 0.5, "p95_seconds": 0.95},
        [
            count("*").alias("row_count"),
            count_if(col("lag") < 0).alias("early_rows"),
            count_if(col("lag") > LATE_AFTER_SECONDS).alias("late_rows"),
        ],
    )


def compare_live_and_batch_counts(events_df: DataFrame) -> DataFrame:
    """Reconcile counts by arrival time with counts by event time, per event type and minute."""
    counts_df = events_df.groupBy(
        "event_type",
        minute_start("arrived_at").alias("arrived"),
        minute_start("occurred_at").alias("occurred"),
    ).count()
    distinct_minutes = array_distinct(array_compact(array("arrived", "occurred")))
    is_arrival_minute = col("arrived") == col("minute_at")
    is_event_minute = col("occurred") == col("minute_at")
    conditions = {
        "live_count": is_arrival_minute,
        "batch_count": is_event_minute,
        "moved_in": is_arrival_minute & ~is_event_minute,
        "moved_out": is_event_minute & ~is_arrival_minute,
        "untimed": col("occurred").isNull(),
    }
    return (
        counts_df.withColumn("minute_at", explode(distinct_minutes))
        .groupBy("event_type", "minute_at")
        .agg(
            *(
                total(when(cond, col("count"))).alias(name)
                for name, cond in conditions.items()
            )
        )
    )
