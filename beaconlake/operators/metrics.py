"""Operational views over service metric samples.

Sums and percentiles are computed directly from the samples. Time series analyses first downsample
to at most one row per minute, so their cost does not grow with a series' sampling frequency.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    least,
    lit,
    try_divide,
    when,
)

from beaconlake.folders import materialize
from beaconlake.functions.expressions import is_finite, total
from beaconlake.functions.times import (
    HOUR,
    MINUTE,
    add_minutes,
    minute_start,
    minutes_between,
    period_start,
)
from beaconlake.operators.percentiles import aggregate_with_percentiles
from beaconlake.sizing import broadcast_if_small, join_by_group

SERIES_KEYS = ("namespace", "metric_name", "resource", "scope")

# Maps each panel statistic to its rollup column.
PANEL_STATISTICS = {
    "Sum": "total",
    "Average": "average",
    "Maximum": "maximum",
    "p95": "p95",
}
# Maps each gateway count metric to the output column for its sum.
GATEWAY_COUNTS = {
    "Count": "requests",
    "4XXError": "client_errors",
    "5XXError": "server_errors",
}
# Scales a median absolute deviation to the standard deviation of normally distributed values.
_MAD_SCALE_FACTOR = 1.4826


def filter_finite_samples(samples_df: DataFrame) -> DataFrame:
    return samples_df.filter(is_finite(col("value")))


def rollup(
    samples_df: DataFrame, period_seconds: int, dimensions: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute count, sum, mean, maximum and exact p95, grouped by period and ``dimensions``."""
    bucketed_df = _fill_null_scope(filter_finite_samples(samples_df)).withColumn(
        "period_at", period_start("sampled_at", period_seconds)
    )
    keys = [*dimensions, "period_at"]
    return aggregate_with_percentiles(
        bucketed_df, keys, "value", {"p95": 0.95}, _basic_aggregates()
    )


def build_dashboard_series(samples_df: DataFrame, panels_df: DataFrame) -> DataFrame:
    """Build one time series per panel, resource and scope in a single pass over the samples."""
    statistic = col("statistic")
    panel_scope = col("panel_scope")
    valid_panels_df = panels_df.filter(
        statistic.isin(*PANEL_STATISTICS) & (col("period_seconds") >= 1)
    )
    joined_df = filter_finite_samples(samples_df).join(
        broadcast_if_small(valid_panels_df.withColumnRenamed("scope", "panel_scope")),
        ["namespace", "metric_name"],
    )
    in_scope_df = joined_df.filter(panel_scope.isNull() | (panel_scope == col("scope")))
    bucketed_df = _fill_null_scope(in_scope_df).withColumns(
        {
            "period_at": period_start("sampled_at", col("period_seconds")),
            "ranked_value": when(statistic == "p95", col("value")),
        }
    )
    keys = ["period_at", "panel_id", "resource", "scope", "statistic"]
    points_df = aggregate_with_percentiles(
        bucketed_df, keys, "ranked_value", {"p95": 0.95}, _basic_aggregates()
    )
    value_cases = (
        when(statistic == name, col(column))
        for name, column in PANEL_STATISTICS.items()
    )
    return points_df.select(
        "panel_id",
        "resource",
        "scope",
        "period_at",
        "samples",
        coalesce(*value_cases).alias("value"),
    )


def compute_gateway_health(samples_df: DataFrame, stage: str = "Prod") -> DataFrame:
    """Compute hourly requests, errors and p95 latency for each endpoint in one stage."""
    metric = col("metric_name")
    value = col("value")
    gateway_df = filter_finite_samples(samples_df).filter(
        (col("namespace") == "Gateway")
        & (col("scope") == stage)
        & metric.isin(*GATEWAY_COUNTS, "Latency")
    )
    hourly_df = aggregate_with_percentiles(
        gateway_df.withColumns(
            {
                "hour_at": period_start("sampled_at", HOUR),
                "latency": when(metric == "Latency", value),
            }
        ),
        ["resource", "hour_at"],
        "latency",
        {"latency_p95": 0.95},
        [
            total(when(metric == name, value)).alias(column)
            for name, column in GATEWAY_COUNTS.items()
        ],
    )
    errors = col("client_errors") + col("server_errors")
    return hourly_df.select(
        "resource",
        "hour_at",
        *GATEWAY_COUNTS.values(),
        try_divide(errors, col("requests")).alias("error_rate"),
        "latency_p95",
    )


def find_reporting_gaps(samples_df: DataFrame, min_minutes: int) -> DataFrame:
    """Find gaps of at least ``min_minutes`` empty minutes between consecutive samples of a series.

    Such a gap cannot fit inside a time bucket of that length, so only the first and last sample
    of each bucket need to be compared.
    """
    minute_at = minute_start("sampled_at")
    buckets_df = (
        _fill_null_scope(samples_df)
        .groupBy(
            *SERIES_KEYS,
            period_start("sampled_at", min_minutes * MINUTE).alias("block"),
        )
        .agg(F.min(minute_at).alias("gap_end"), F.max(minute_at).alias("last_minute"))
    )
    prev_last_minute = lag("last_minute").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("block")
    )
    gaps_df = buckets_df.select(
        *SERIES_KEYS, add_minutes(prev_last_minute, 1).alias("gap_start"), "gap_end"
    )
    durations_df = gaps_df.withColumn(
        "minutes", minutes_between("gap_start", "gap_end")
    )
    return durations_df.filter(col("minutes") >= min_minutes)


def detect_anomalies(
    samples_df: DataFrame, max_score: float = 3.5, min_minutes: int = 10
) -> DataFrame:
    """Find minutes whose peak is an outlier in its series, using a MAD-based modified z-score."""
    peaks_df = materialize(
        _fill_null_scope(filter_finite_samples(samples_df))
        .groupBy(*SERIES_KEYS, minute_start("sampled_at").alias("minute_at"))
        .agg(F.max("value").alias("peak"))
    )

    def with_median(
        df: DataFrame, value_col: str, output_col: str, *extra_aggs: Column
    ) -> DataFrame:
        medians_df = aggregate_with_percentiles(
            df, SERIES_KEYS, value_col, {output_col: 0.5}, extra_aggs
        )
        return join_by_group(df, materialize(medians_df), SERIES_KEYS)

    deviation = col("peak") - col("baseline")
    baseline_df = with_median(peaks_df, "peak", "baseline", count("*").alias("minutes"))
    abs_deviation = least(F.abs(deviation), lit(sys.float_info.max))
    scored_df = with_median(
        baseline_df.withColumn("distance", abs_deviation), "distance", "spread"
    ).withColumn("score", try_divide(deviation, _MAD_SCALE_FACTOR * col("spread")))
    anomalies_df = scored_df.filter(
        (col("minutes") >= min_minutes) & (F.abs("score") > max_score)
    )
    return anomalies_df.select(*SERIES_KEYS, "minute_at", "peak", "baseline", "score")


def _fill_null_scope(samples_df: DataFrame) -> DataFrame:
    return samples_df.fillna({"scope": ""})


def _basic_aggregates() -> list[Column]:
    return [
        count("*").alias("samples"),
        F.sum("value").alias("total"),
        avg("value").alias("average"),
        F.max("value").alias("maximum"),
    ]
