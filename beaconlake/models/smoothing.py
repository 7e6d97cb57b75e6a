"""Empirical Bayes smoothing of per-ad clickthrough rates towards a fitted beta prior."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    log,
    posexplode,
)

from beaconlake.folders import materialize
from beaconlake.operators.advertising import aggregate_by_impression
from beaconlake.operators.events import count_by_event_type, union_events

LOWEST, HIGHEST = 0.01, 1000.0
_BINS_PER_LOG_UNIT = 1000
_log_gamma = np.vectorize(math.lgamma, otypes=[float])


@dataclass(frozen=True)
class BetaPrior:
    alpha: float
    beta: float

    @property
    def strength(self) -> float:
        """The prior's effective sample size: the impressions an ad needs to outweigh it."""
        return self.alpha + self.beta


def compute_smoothed_rates(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return distinct and clicked impression counts, the prior and the posterior mean per ad."""
    counts = aggregate_by_impression(
        union_events(impressions, clicks), *count_by_event_type()
    )
    ads = materialize(
        counts.filter(col("impressions") > 0)
        .groupBy("ad_id")
        .agg(
            count("*").alias("impressions"),
            count_if(col("clicks") > 0).alias("clicked"),
        )
    )
    prior = fit_prior(ads)
    rate = (col("clicked") + prior.alpha) / (col("impressions") + prior.strength)
    return ads.withColumns(
        {"alpha": lit(prior.alpha), "beta": lit(prior.beta), "smoothed_rate": rate}
    )


def fit_prior(ads: DataFrame) -> BetaPrior:
    """Maximize the beta-binomial likelihood of the ads' ``impressions`` and ``clicked``.

    The likelihood separates into terms of the clicked, unclicked and total counts, so Spark
    reduces any number of ads to three histograms. Counts up to 1,000 have a bin each and larger
    ones share bins 0.1% wide, which limits each histogram to about 40,000 bins.
    """
    total = col("impressions")
    clicked = col("clicked")
    counts = ads.select(
        posexplode(array(clicked, total - clicked, total)).alias("term", "n")
    )
    bins = (
        counts.filter(col("n") > 0)
        .groupBy("term", floor(log("n") * _BINS_PER_LOG_UNIT))
        .agg(avg("n").alias("n"), count("*").alias("ads"))
        .collect()
    )
    successes, failures, trials = (
        _LogLikelihoodTerm(
            np.array(
                sorted((row.n, row.ads) for row in bins if row.term == term)
            ).reshape(-1, 2)
        )
        for term in range(3)
    )
    return _maximize_likelihood(successes, failures, trials)


class _LogLikelihoodTerm:
    """The sum over ads of ``lgamma(count + x) - lgamma(x)``, vectorized over x."""

    def __init__(self, histogram: np.ndarray):
        self._counts, self._ads = histogram.T

    def value(self, x: np.ndarray) -> np.ndarray:
        return (
            _log_gamma(x[:, None] + self._counts) - _log_gamma(x)[:, None]
        ) @ self._ads

    def slope(self, x: np.ndarray) -> np.ndarray:
        return (_digamma(x[:, None] + self._counts) - _digamma(x)[:, None]) @ self._ads


def _maximize_likelihood(
    successes: _LogLikelihoodTerm,
    failures: _LogLikelihoodTerm,
    trials: _LogLikelihoodTerm,
) -> BetaPrior:
    """Run a coarse-to-fine grid search over prior strength, solving for alpha by bisection.

    Bisection works because the log-likelihood is concave in alpha at a fixed strength.
    """
    min_strength = 2 * LOWEST
    max_strength = 2 * HIGHEST
    for _ in range(5):
        strength = np.geomspace(min_strength, max_strength, 33)
        low = np.maximum(LOWEST, strength - HIGHEST)
        high = np.minimum(HIGHEST, strength - LOWEST)
        for _ in range(45):
            alpha = (low + high) / 2
            is_increasing = successes.slope(alpha) > failures.slope(strength - alpha)
            low = np.where(is_increasing, alpha, low)
            high = np.where(is_increasing, high, alpha)
        beta = strength - alpha
        best = int(
            np.argmax(
                successes.value(alpha) + failures.value(beta) - trials.value(strength)
            )
        )
        min_strength, max_strength = strength.take([best - 1, best + 1], mode="clip")
    return BetaPrior(*np.clip([alpha[best], beta[best]], LOWEST, HIGHEST).tolist())


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma by its asymptotic series; six recurrence steps make x large enough."""
    correction = sum(1 / (x + step) for step in range(6))
    x = x + 6
    inv_x2 = 1 / (x * x)
    tail = inv_x2 * (1 / 12 - inv_x2 * (1 / 120 - inv_x2 * (1 / 252 - inv_x2 / 240)))
    return np.log(x) - 0.5 / x - tail - correction
