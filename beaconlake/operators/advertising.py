"""Click-to-impression joins and attribution.

A click matches every impression with the same ``ad_id`` and ``impression_id``, regardless of event
time; null IDs never match. Inputs are events whose ``occurred_at`` is a timestamp.
Many-to-many joins are used only where the pairs are the output. Other operators first aggregate
one side to a row per join key, so their cost stays linear even if both sides have duplicate keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    make_dt_interval,
    sequence,
    when,
)

from beaconlake.folders import materialize
from beaconlake.functions.expressions import (
    all_not_null,
    first_matching_label,
    total,
    with_column_no_pushdown,
)
from beaconlake.functions.packed_ids import pack_ids, get_string_columns, unpack_ids
from beaconlake.functions.times import (
    HOUR,
    MINUTE,
    add_minutes,
    minute_start,
    period_start,
    seconds_between,
)
from beaconlake.operators.percentiles import aggregate_with_percentiles
from beaconlake.operators.skew import HotKeys, skew_aware_left_join, salted_lookup_join
from beaconlake.sizing import prefilter

# impression_id comes first: sorts compare a prefix of the first key, and many rows share an ad_id.
JOIN_KEYS = ("impression_id", "ad_id")
_SLOT_SECONDS = 4 * HOUR


def advertising_rows(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Left join impressions to their clicks; an unclicked impression has a null ``click_at``."""
    left = impressions.select(*JOIN_KEYS, col("occurred_at").alias("impression_at"))
    right = clicks.select(*JOIN_KEYS, col("occurred_at").alias("click_at"))
    str_cols = [
        name for name in get_string_columns(left) if name in get_string_columns(right)
    ]
    packed = skew_aware_left_join(
        pack_ids(left, str_cols), pack_ids(right, str_cols), JOIN_KEYS
    )
    # Block predicate pushdown, or a filter on ad_id would pack and unpack it again before the join.
    pairs = with_column_no_pushdown(unpack_ids(packed, str_cols), "ad_id", col("ad_id"))
    return pairs.select("ad_id", "impression_at", "click_at")


def attribute_clicks(
    impressions: DataFrame, clicks: DataFrame, window_minutes: int
) -> DataFrame:
    """Left join each impression to its clicks within the next ``window_minutes``.

    Event times are renamed to ``impression_at`` and ``click_at``; other columns are preserved. The
    join key includes a time bucket, so a frequently reused ID is compared only with nearby clicks.
    """
    event_time = col("occurred_at")
    keys = (*JOIN_KEYS, "slot")
    left = impressions.withColumn("slot", period_start(event_time, _SLOT_SECONDS))
    left = left.withColumnRenamed("occurred_at", "impression_at")
    first_slot = period_start(add_minutes(event_time, -window_minutes), _SLOT_SECONDS)
    slots = sequence(first_slot, event_time, make_dt_interval(secs=lit(_SLOT_SECONDS)))
    right = clicks.filter(all_not_null(*JOIN_KEYS)).withColumn("slot", explode(slots))
    right = right.withColumnRenamed("occurred_at", "click_at")

    def in_window(time_col: str) -> Column:
        start = col("impression_at")
        return col(time_col).between(start, add_minutes(start, window_minutes))

    if not HotKeys.find(right, keys):
        return salted_lookup_join(left, right, keys, in_window("click_at")).drop("slot")
    # With a hot key's clicks spread across tasks, no one task can tell an impression is unclicked.
    # Check the first and last click of each window-sized bucket instead: any attribution window
    # that contains a click also contains one of those.
    bounds = right.groupBy(
        *keys, period_start("click_at", window_minutes * MINUTE)
    ).agg(F.min("click_at").alias("first"), F.max("click_at").alias("last"))
    with_bounds = salted_lookup_join(
        left, bounds, keys, in_window("first") | in_window("last")
    )
    unclicked = with_bounds.filter(col("first").isNull()).select(*left.columns)
    pairs = skew_aware_left_join(left, right, keys).filter(in_window("click_at"))
    return pairs.unionByName(unclicked, allowMissingColumns=True).drop("slot")


def aggregate_by_impression(events: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate events by impression ID and ad ID, dropping rows where either is null."""
    return events.filter(all_not_null(*JOIN_KEYS)).groupBy(*JOIN_KEYS).agg(*aggregates)


def with_clicked(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Add a ``clicked`` flag that is true if the impression has a matching click."""
    clicked_keys = aggregate_by_impression(clicks, lit(True).alias("clicked"))
    joined = salted_lookup_join(impressions, clicked_keys, JOIN_KEYS)
    return joined.withColumn("clicked", col("clicked").isNotNull())


def audit_matches(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Count each ad's clicks by impression match outcome.

    ``matched`` clicks occur at or after a matching impression. ``no_earlier_impression`` clicks are
    attributed even though no impression precedes them. ``other_ad`` and ``orphan`` clicks are not
    attributed: their impression ID exists only under another ad, or not at all. ``incomplete``
    clicks have a null impression ID or event time.
    """
    first_impressions = aggregate_by_impression(
        impressions, F.min("occurred_at").alias("shown_at"), lit(True).alias("same_ad")
    )
    ad_clicks = clicks.filter(all_not_null("ad_id")).select(*JOIN_KEYS, "occurred_at")
    outcome = first_matching_label(
        [
            ("incomplete", ~all_not_null("impression_id", "occurred_at")),
            ("matched", col("shown_at") <= col("occurred_at")),
            ("no_earlier_impression", col("same_ad")),
        ]
    )
    # Keep the impression ID only for the few unmatched clicks, which need a second lookup.
    unmatched_id = when(outcome.isNull(), col("impression_id")).alias("impression_id")
    joined = salted_lookup_join(ad_clicks, first_impressions, JOIN_KEYS)
    counts = materialize(
        joined.groupBy("ad_id", outcome.alias("outcome"), unmatched_id).count()
    )
    candidates = prefilter(
        impressions, counts.filter("outcome IS NULL"), ["impression_id"]
    )
    known_ids = candidates.groupBy("impression_id").agg(
        lit("other_ad").alias("elsewhere")
    )
    return (
        salted_lookup_join(counts, known_ids, ["impression_id"])
        .groupBy(
            "ad_id", coalesce("outcome", "elsewhere", lit("orphan")).alias("outcome")
        )
        .agg(F.sum("count").alias("click_rows"))
    )


def compute_click_delays(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Compute each click's delay in ``seconds`` since its latest preceding impression.

    This is an as-of join: impressions and clicks are unioned, and the latest impression time is
    forward-filled within each key. Clicks without a preceding impression are dropped. ``copies``
    is the number of identical clicks that a row represents.
    """
    ts = col("occurred_at")
    impression_rows = impressions.select(
        *JOIN_KEYS, ts, ts.alias("shown_at"), lit(0).alias("copies")
    )
    click_rows = clicks.select(*JOIN_KEYS, ts, lit(1).alias("copies"))
    events = impression_rows.unionByName(click_rows, allowMissingColumns=True).filter(
        all_not_null(*JOIN_KEYS)
    )
    hot_keys = HotKeys.find(events, JOIN_KEYS)
    non_skewed, skewed = hot_keys.split(events.filter(ts.isNotNull()))
    filled = _forward_fill(non_skewed, JOIN_KEYS)
    if hot_keys:
        filled = filled.unionByName(_forward_fill_by_minute(skewed))
    matched = filled.filter((col("copies") > 0) & col("shown_at").isNotNull())
    return matched.select(
        "ad_id", seconds_between("shown_at", ts).alias("seconds"), "copies"
    )


def summarize_delays_by_ad(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return per-ad counts and delay statistics for clicks that follow an impression."""
    delays = materialize(compute_click_delays(impressions, clicks))
    summary = aggregate_with_percentiles(
        delays,
        ["ad_id"],
        "seconds",
        {"median_seconds": 0.5, "p95_seconds": 0.95},
        [
            F.sum("copies").alias("clicks"),
            total(when(col("seconds") <= MINUTE, col("copies"))).alias("within_minute"),
            F.max("seconds").alias("max_seconds"),
        ],
        weight="copies",
    )
    return summary.select(
        "ad_id",
        "clicks",
        "within_minute",
        "median_seconds",
        "p95_seconds",
        "max_seconds",
    )


def _forward_fill(events: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Forward-fill ``shown_at`` per key. On ties, impressions (``copies`` = 0) precede clicks."""
    window = Window.partitionBy(*keys).orderBy("occurred_at", "copies")
    latest = F.max("shown_at").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return events.withColumn("shown_at", latest)


def _forward_fill_by_minute(events: DataFrame) -> DataFrame:
    """Forward-fill hot keys in one-minute partitions, seeded with the latest prior impression."""
    by_timestamp = (
        events.groupBy(*JOIN_KEYS, "occurred_at")
        .agg(F.max("shown_at").alias("shown_at"), F.sum("copies").alias("copies"))
        .withColumn("minute_at", minute_start("occurred_at"))
    )
    minutes = by_timestamp.groupBy(*JOIN_KEYS, "minute_at").agg(
        F.max("shown_at").alias("shown_at")
    )
    window = Window.partitionBy(*JOIN_KEYS).orderBy("minute_at")
    seed_rows = minutes.withColumns(
        {
            "shown_at": F.max("shown_at").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "occurred_at": col("minute_at"),
            "copies": lit(0),
        }
    )
    seeded = by_timestamp.unionByName(seed_rows)
    return _forward_fill(seeded, (*JOIN_KEYS, "minute_at")).drop("minute_at")
