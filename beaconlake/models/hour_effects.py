"""Adjust each ad's click-through rate for hour-of-day effects.

Click probability is modelled as the ad's rate times an hour factor. The two are fitted alternately
(iterative proportional fitting), starting from factors of 1.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, transform, try_divide

from beaconlake.folders import materialize
from beaconlake.functions.expressions import let
from beaconlake.models.profiles import (
    HOURS,
    build_hourly_vectors,
    vector_literal,
    dot,
    elementwise_sum,
)


def compute_adjusted_rates(counts_df: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each ad's hour-adjusted rate from hourly counts in ``iterations`` fitting steps."""
    ads = materialize(build_hourly_vectors(counts_df, "impressions", "clicked"))
    factors = fit_hour_factors(ads, iterations - 1)
    return ads.select(
        "ad_id",
        "impressions",
        "clicked",
        _adjusted_rate(factors).alias("adjusted_rate"),
    )


def fit_hour_factors(
    ads: DataFrame, iterations: int, prior_clicks: float = 0.0
) -> np.ndarray:
    """Fit the 24 hour factors. ``prior_clicks`` shrinks those of low-volume hours towards 1."""
    factors = np.ones(HOURS)
    for _ in range(iterations):
        expected_col = let(_adjusted_rate(factors), _expected_clicks).alias("expected")
        totals_df = ads.select("clicked_by_hour", expected_col).agg(
            elementwise_sum("clicked_by_hour"), elementwise_sum("expected")
        )
        observed, expected = np.array(totals_df.first()) + prior_clicks
        factors = np.divide(observed, expected, out=np.zeros(HOURS), where=expected > 0)
    return factors


def exposure(factors: np.ndarray) -> Column:
    """Return the sum of an ad's hourly impressions, weighted by the hour factors."""
    return dot(col("impressions_by_hour"), vector_literal(factors))


def _adjusted_rate(factors: np.ndarray) -> Column:
    return coalesce(try_divide(col("clicked"), exposure(factors)), lit(0.0))


def _expected_clicks(rate: Column) -> Column:
    return transform("impressions_by_hour", lambda impressions: impressions * rate)
