"""Segment ads by time of day, using k-means on their hourly impression shares.

Clusters are initialized from each ad's busiest six-hour block rather than from random centroids.
This makes the result deterministic and never worse than that baseline.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    col,
    count_if,
    desc,
    lit,
    sqrt,
    struct,
    transform,
)

from beaconlake.folders import materialize
from beaconlake.models.profiles import (
    HOURS,
    build_hourly_vectors,
    vector_literal,
    sum_elements,
    squared_distance,
    elementwise_sum,
    with_hour,
)

SEGMENTS = 4
_BLOCK_HOURS = HOURS // SEGMENTS


def cluster_ads(
    impressions: DataFrame, min_impressions: int = 20, tolerance: float = 0.005
) -> DataFrame:
    """Return each ad's ``segment`` and its Euclidean ``distance`` from the segment's centroid.

    Iterates until the fraction of ads that would change segment is at most ``tolerance``.
    """
    counts_df = with_hour(impressions).groupBy("ad_id", "hour_of_day").count()
    profiles_df = build_hourly_vectors(
        counts_df.withColumnRenamed("count", "impressions"), "impressions"
    )
    shares = transform("impressions_by_hour", lambda count: count / col("impressions"))
    ads = materialize(
        profiles_df.filter(col("impressions") >= min_impressions).select(
            "ad_id",
            "impressions",
            shares.alias("shares"),
            _busiest_block().alias("block"),
        )
    )
    segment = col("block")
    means, _ = _compute_segment_means(ads, segment, segment)
    while means:
        centroids = (
            _reseed_empty_segment(ads, means) if len(means) < SEGMENTS else means
        )
        new_segment = _find_nearest_centroid(centroids)["segment"]
        new_means, reassigned_fraction = _compute_segment_means(
            ads, new_segment, segment
        )
        if reassigned_fraction <= tolerance and len(new_means) <= len(means):
            break
        segment, means = new_segment, new_means
    centroid_array = array(
        *(
            vector_literal(means.get(segment_id, np.zeros(HOURS)))
            for segment_id in range(SEGMENTS)
        )
    )
    distance = sqrt(squared_distance(col("shares"), centroid_array[col("segment")]))
    assigned_df = ads.withColumn("segment", segment)
    return assigned_df.select(
        "ad_id", "impressions", "segment", distance.alias("distance")
    )


def _busiest_block() -> Column:
    starts = range(1, HOURS + 1, _BLOCK_HOURS)
    block_totals = array(
        *(sum_elements(F.slice("impressions_by_hour", s, _BLOCK_HOURS)) for s in starts)
    )
    return (array_position(block_totals, array_max(block_totals)) - 1).cast("int")


def _find_nearest_centroid(centroids: dict[int, np.ndarray]) -> Column:
    """Return the nearest centroid's ``segment`` and the squared distance to it, ``gap``."""
    candidates = array(
        *(
            struct(
                lit(segment_id).alias("segment"),
                vector_literal(centroid).alias("centre"),
            )
            for segment_id, centroid in sorted(centroids.items())
        )
    )

    def score_candidate(candidate: Column) -> Column:
        squared_dist = squared_distance(col("shares"), candidate["centre"])
        return struct(squared_dist.alias("gap"), candidate["segment"].alias("segment"))

    return array_min(transform(candidates, score_candidate))


def _compute_segment_means(
    ads: DataFrame, segment: Column, previous_segment: Column
) -> tuple[dict[int, np.ndarray], float]:
    """Return the mean profile of each non-empty segment and the fraction of ads reassigned."""
    assigned_df = ads.select(
        "shares", segment.alias("segment"), previous_segment.alias("previous")
    )
    segment_stats = (
        assigned_df.groupBy("segment")
        .agg(
            F.count("*").alias("ads"),
            count_if(col("segment") != col("previous")).alias("moved"),
            elementwise_sum("shares").alias("shares"),
        )
        .collect()
    )
    # Round away floating-point noise, since summation order may differ between runs.
    means = {
        row.segment: np.round(np.array(row.shares) / row.ads, 12)
        for row in segment_stats
    }
    return means, sum(row.moved for row in segment_stats) / max(
        sum(row.ads for row in segment_stats), 1
    )


def _reseed_empty_segment(
    ads: DataFrame, means: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Seed an empty segment with the ad farthest from any centroid, unless all ads fit exactly."""
    distances_df = ads.withColumn("gap", _find_nearest_centroid(means)["gap"])
    farthest_ad = distances_df.orderBy(desc("gap"), "ad_id").first()
    if farthest_ad.gap < 1e-18:
        return means
    return {
        **means,
        min(set(range(SEGMENTS)) - set(means)): np.array(farthest_ad.shares),
    }
