"""Low-cost approximate aggregations based on sketches and sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    sequence,
    to_date,
    try_divide,
    when,
    xxhash64,
)

from beaconlake.functions.expressions import all_not_null
from beaconlake.functions.times import format_day
from beaconlake.operators.advertising import JOIN_KEYS, aggregate_by_impression
from beaconlake.operators.events import union_by_name
from beaconlake.operators.metrics import filter_finite_samples
from beaconlake.operators.reports import parse_traffic_dates

LATENCY_METRICS = (
    "Latency",
    "IntegrationLatency",
    "Duration",
    "FirstByteLatency",
    "TotalRequestLatency",
)
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_SAMPLE_RESOLUTION = 1_000_000


def estimate_daily_distinct_counts(impressions: DataFrame) -> DataFrame:
    """Estimate distinct ads and impressions per arrival day, merging the sketches for ``all``."""
    daily = impressions.groupBy(to_date("arrived_at").alias("date")).agg(
        count("*").alias("row_count"),
        _hll_sketch("ad_id").alias("ads"),
        _hll_sketch("impression_id").alias("impressions"),
    )
    periods = daily.withColumn("period", explode(array(format_day("date"), lit("all"))))
    return periods.groupBy("period").agg(
        F.sum("row_count").alias("row_count"),
        _estimate_distinct_count(col("ads")).alias("ads"),
        _estimate_distinct_count(col("impressions")).alias("impressions"),
    )


def estimate_rolling_active_ads(traffic: DataFrame) -> DataFrame:
    """Count daily active ads and estimate distinct ads over rolling 7-day and 28-day windows.

    One sketch is built per day; the rolling windows merge those sketches instead of the raw rows.
    """
    daily = (
        parse_traffic_dates(traffic)
        .groupBy("date")
        .agg(count("*").alias("active"), _hll_sketch("ad_id").alias("ads"))
    )
    age = col("age")
    rolling_counts = (
        daily.withColumn("age", explode(sequence(lit(0), lit(27))))
        .groupBy(format_day(col("date") + age).alias("day"))
        .agg(
            F.max(when(age == 0, col("active"))).alias("ads_1d"),
            _estimate_distinct_count(when(age < 7, col("ads"))).alias("ads_7d"),
            _estimate_distinct_count(col("ads")).alias("ads_28d"),
        )
    )
    return rolling_counts.filter(all_not_null("ads_1d"))


def estimate_latency_p95(samples: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate daily p95 per latency metric, by resource and fleet-wide, within ``rank_error``."""
    latencies = (
        filter_finite_samples(samples)
        .filter(col("metric_name").isin(*LATENCY_METRICS))
        .withColumn("sample_date", to_date("sampled_at"))
    )
    keys = ["namespace", "metric_name", "sample_date"]
    estimates = latencies.groupingSets(
        [[*keys, "resource"], keys], *keys, "resource"
    ).agg(
        when(grouping("resource") == 1, "fleet").otherwise("resource").alias("level"),
        count("*").alias("samples"),
        percentile_approx("value", 0.95, round(1 / rank_error)).alias("p95"),
    )
    return estimates.fillna({"resource": ""}).select(
        "level", "namespace", "metric_name", "resource", "sample_date", "samples", "p95"
    )


def find_heavy_hitter_ads(impressions: DataFrame, min_share: float) -> DataFrame:
    """Return the ads that account for at least ``min_share`` of the impressions.

    Partial aggregation before the shuffle makes exact counts about as cheap as a sketch.
    """
    counts = (
        impressions.filter(all_not_null("ad_id"))
        .groupBy("ad_id")
        .agg(count("*").alias("impressions"))
    )
    with_total = counts.withColumn(
        "total_impressions", counts.agg(F.sum("impressions")).scalar()
    )
    return with_total.filter(col("impressions") / col("total_impressions") >= min_share)


def in_sample(fraction: float) -> Column:
    """Return a predicate that samples by join key hash, keeping impressions with their clicks."""
    bucket = pmod(xxhash64(*JOIN_KEYS), lit(_SAMPLE_RESOLUTION))
    return all_not_null(*JOIN_KEYS) & (bucket < round(fraction * _SAMPLE_RESOLUTION))


def sampled_clickthrough(
    impressions: DataFrame, sampled_clicks: DataFrame, fraction: float
) -> DataFrame:
    """Return distinct impressions, sample size and sample clickthrough by first arrival date."""
    events = union_by_name(
        [
            impressions.select(*JOIN_KEYS, "arrived_at"),
            sampled_clicks.select(*JOIN_KEYS, lit(True).alias("clicked")),
        ]
    )
    by_impression = aggregate_by_impression(
        events,
        to_date(F.min("arrived_at")).alias("arrival_date"),
        F.max("clicked").alias("clicked"),
    )
    sample_size = count_if(in_sample(fraction))
    return (
        by_impression.filter(all_not_null("arrival_date"))
        .groupBy("arrival_date")
        .agg(
            count("*").alias("units"),
            sample_size.alias("sampled"),
            try_divide(count("clicked"), sample_size).alias("clickthrough_rate"),
        )
    )


def _hll_sketch(column: str) -> Column:
    """Build an HLL sketch, hashing values first because the sketch ignores empty strings."""
    return hll_sketch_agg(when(all_not_null(column), xxhash64(column)), _SKETCH_BITS)


def _estimate_distinct_count(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))
