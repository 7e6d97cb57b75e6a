"""Invalid click scoring based on bot and fraud signals.

No labeled data is available, so each signal has a fixed weight: the probability that a click which
triggers it is invalid. Signals are treated as independent, and each click lists those it triggers.
"""

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, greatest, lit, when

from beaconlake.functions.expressions import all_not_null
from beaconlake.functions.formats import is_malformed
from beaconlake.functions.times import DAY, MINUTE, seconds_between
from beaconlake.operators.advertising import JOIN_KEYS, aggregate_by_impression
from beaconlake.operators.skew import salted_lookup_join
from beaconlake.schemas import CLICKS

SIGNAL_WEIGHTS = {
    "burst": 0.9,
    "no_impression": 0.7,
    "before_impression": 0.6,
    "stale_impression": 0.4,
    "repeat_click": 0.35,
    "malformed": 0.3,
    "clock_ahead": 0.2,
}
INVALID_THRESHOLD = 0.5
_BURST_CLICKS = 5
_CLOCK_TOLERANCE_SECONDS = 5 * MINUTE


def score_clicks(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return each click with its signals (``signs``), a 0-1 ``score`` and an ``invalid`` flag."""
    clicks = clicks.select(*CLICKS.members, "arrived_at")
    # Network retries create duplicates, so only distinct clicks count towards a burst.
    click_stats = aggregate_by_impression(
        clicks.select(*CLICKS.members).distinct(),
        count("*").alias("distinct_clicks"),
        F.min("occurred_at").alias("first_click_at"),
    )
    impression_stats = aggregate_by_impression(
        impressions,
        lit(True).alias("shown"),
        F.min("occurred_at").alias("first_shown_at"),
        F.max("occurred_at").alias("last_shown_at"),
    )
    features = click_stats.join(impression_stats, list(JOIN_KEYS), "left")
    signals = _build_signals()
    valid_probs = (
        when(signals[name], 1 - w).otherwise(1.0) for name, w in SIGNAL_WEIGHTS.items()
    )
    scored = salted_lookup_join(clicks, features, JOIN_KEYS).select(
        *clicks.columns,
        concat_ws(",", *(when(signals[name], name) for name in SIGNAL_WEIGHTS)).alias(
            "signs"
        ),
        (1 - reduce(mul, valid_probs)).alias("score"),
    )
    return scored.withColumn("invalid", col("score") >= INVALID_THRESHOLD)


def _build_signals() -> dict[str, Column]:
    event_time = col("occurred_at")
    malformed_ids = (is_malformed(name, col(name)) for name in CLICKS.ids)
    return {
        "burst": col("distinct_clicks") >= _BURST_CLICKS,
        "no_impression": col("shown").isNull(),
        # Most clients send whole seconds, so a click may appear up to one second early.
        "before_impression": seconds_between(event_time, "first_shown_at") >= 1,
        "stale_impression": seconds_between("last_shown_at", event_time) > DAY,
        "repeat_click": event_time > col("first_click_at"),
        "malformed": greatest(~all_not_null(*CLICKS.required_members), *malformed_ids),
        "clock_ahead": seconds_between("arrived_at", event_time)
        > _CLOCK_TOLERANCE_SECONDS,
    }
