"""Predict an impression's click probability by ad and hour of day."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, transform

from beaconlake.folders import Folder, materialize
from beaconlake.functions.expressions import let
from beaconlake.models.hour_effects import exposure, fit_hour_factors
from beaconlake.models.profiles import build_hourly_vectors, vector_literal
from beaconlake.models.smoothing import fit_prior
from beaconlake.operators.skew import salted_lookup_join

MAX_CELL_WEIGHT = 300.0
_HOUR_PRIOR_CLICKS = 30.0
_PRIOR_STRENGTHS = (4.0, 50.0)
_PROBABILITY_EPSILON = 1e-6


@dataclass(frozen=True)
class ClickModel:
    """24 hourly click ``probabilities`` per known ad, plus 24 fallback values for unseen ads."""

    ads: DataFrame
    unseen: np.ndarray

    @classmethod
    def fit(
        cls, counts_df: DataFrame, max_cell_weight: float = MAX_CELL_WEIGHT
    ) -> ClickModel:
        """Fit the model from hourly counts, with three levels of shrinkage.

        Each (ad, hour) cell shrinks towards the ad's rate times the hour factor, each ad's rate
        towards a beta prior fitted to all ads, and each hour factor towards 1.

        A cell contributes at most ``max_cell_weight`` impressions to the pooled estimates, so a
        burst of duplicates can't skew other cells. Above that count, the cell's observed rate
        dominates its own estimate.
        """
        cap_factor = least(lit(1.0), max_cell_weight / col("impressions"))
        capped_df = counts_df.select(
            "ad_id",
            "hour_of_day",
            col("impressions").alias("trials"),
            col("clicked").alias("hits"),
            *(
                (col(name) * cap_factor).alias(name)
                for name in ("impressions", "clicked")
            ),
        )
        ads = materialize(
            build_hourly_vectors(capped_df, "impressions", "clicked", "trials", "hits")
        )
        factors = fit_hour_factors(ads, iterations=2, prior_clicks=_HOUR_PRIOR_CLICKS)
        prior = fit_prior(ads)
        prior_mean = prior.alpha / prior.strength
        prior_strength = np.clip(prior.strength, *_PRIOR_STRENGTHS)
        smoothed_rate = (col("clicked") + float(prior_mean * prior_strength)) / (
            exposure(factors) + float(prior_strength)
        )

        def compute_hourly_probabilities(ad_rate: Column) -> Column:
            def compute_probability(factor: Column, hour: Column) -> Column:
                expected_rate = least(ad_rate * factor, (1 + ad_rate) / 2)
                hits = col("hits_by_hour")[hour]
                trials = col("trials_by_hour")[hour]
                return (hits + max_cell_weight * expected_rate) / (
                    trials + max_cell_weight
                )

            return transform(vector_literal(factors), compute_probability)

        probabilities_df = ads.select(
            "ad_id",
            let(smoothed_rate, compute_hourly_probabilities).alias("probabilities"),
        )
        return cls(
            probabilities_df, np.minimum(prior_mean * factors, (1 + prior_mean) / 2)
        )

    def save(self, folder: Folder) -> None:
        """Write the model as one table; the row for unseen ads has a null ``ad_id``."""
        fallback_df = folder.spark.range(1, numPartitions=1).select(
            lit(None), vector_literal(self.unseen)
        )
        folder.write_once(self.ads.union(fallback_df).write.parquet)

    @classmethod
    def load(cls, folder: Folder) -> ClickModel:
        reader = folder.spark.read.schema("ad_id string, probabilities array<double>")
        df = reader.parquet(folder.path)
        is_known = col("ad_id").isNotNull()
        return cls(
            df.filter(is_known), np.array(df.filter(~is_known).first()["probabilities"])
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a click ``probability`` in (0, 1), looked up by ``ad_id`` and ``hour_of_day``."""
        probability = coalesce("probabilities", vector_literal(self.unseen))[
            col("hour_of_day")
        ]
        clipped = least(
            greatest(probability, lit(_PROBABILITY_EPSILON)),
            lit(1 - _PROBABILITY_EPSILON),
        )
        scored_df = salted_lookup_join(df, self.ads, ["ad_id"]).withColumn(
            "probability", clipped
        )
        return scored_df.drop("probabilities")
