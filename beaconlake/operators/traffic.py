"""Daily traffic aggregations per ad.

This module uses two metric definitions that must not be mixed:

* *Stored traffic* is written by the nightly load. It counts advertising rows: ``impressions``
  counts only rows without a click timestamp, and ``clicks`` counts the rest. An (ad, day) row
  is kept only if both counts are positive.
* *Clickthrough* is defined by the public API: it counts all impressions and the subset that
  were clicked, giving a rate between 0 and 1.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from beaconlake.functions.expressions import (
    all_not_null,
    array_sum,
    first_matching_label,
    drop_unparsed_rows,
)
from beaconlake.functions.times import format_day
from beaconlake.operators.advertising import (
    JOIN_KEYS,
    aggregate_by_impression,
    with_clicked,
)
from beaconlake.operators.periods import RunDateRange
from beaconlake.operators.skew import salted_lookup_join
from beaconlake.schemas import TRAFFIC_KEYS


def count_advertising_rows(advertising: DataFrame) -> DataFrame:
    """Count advertising rows with and without a click timestamp, per ad and day."""
    is_clicked = col("click_at").isNotNull()
    valid_rows = advertising.filter(all_not_null("ad_id", "impression_at"))
    return valid_rows.groupBy("ad_id", to_date("impression_at").alias("day")).agg(
        count_if(~is_clicked).alias("impressions"), count_if(is_clicked).alias("clicks")
    )


def traffic_from_advertising(advertising: DataFrame) -> DataFrame:
    """Compute stored traffic from the advertising table in one scan and one shuffle."""
    return _to_traffic_schema(count_advertising_rows(advertising))


def traffic_from_events(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Compute stored traffic directly from events, without materializing advertising rows."""
    click_counts = aggregate_by_impression(clicks, *_click_count_aggregates())
    joined = _with_event_day(
        salted_lookup_join(
            _select_impressions_with_ad_id(impressions), click_counts, JOIN_KEYS
        )
    )
    aggregates = _row_count_aggregates(
        col("pairs"), col("timed"), "impressions", "clicks"
    )
    return _to_traffic_schema(joined.groupBy("ad_id", "day").agg(*aggregates))


def find_restatements(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return the (ad, day) rows whose end-of-day counts were changed by late-arriving events."""
    clicks_by_arrival_day = (
        clicks.filter(all_not_null(*JOIN_KEYS))
        .groupBy(*JOIN_KEYS, to_date("arrived_at").alias("arrived_on"))
        .agg(*_click_count_aggregates())
    )
    # The array holds one entry per arrival day, regardless of how many clicks an impression has.
    arrivals = collect_list(struct("arrived_on", "pairs", "timed")).alias("arrivals")
    ad_impressions = _select_impressions_with_ad_id(impressions, "arrived_at")
    joined = _with_event_day(
        salted_lookup_join(
            ad_impressions,
            aggregate_by_impression(clicks_by_arrival_day, arrivals),
            JOIN_KEYS,
        )
    )
    is_on_time = to_date("arrived_at") <= col("day")

    def sum_click_counts(entries: Column) -> list[Column]:
        return [array_sum(entries[name]) for name in ("pairs", "timed")]

    on_time_arrivals = F.filter(
        "arrivals", lambda entry: entry["arrived_on"] <= col("day")
    )
    counts = joined.groupBy("ad_id", "day").agg(
        *_row_count_aggregates(
            *sum_click_counts(on_time_arrivals),
            "first_impressions",
            "first_clicks",
            is_on_time,
        ),
        *_row_count_aggregates(
            *sum_click_counts(col("arrivals")), "final_impressions", "final_clicks"
        ),
    )
    changed = counts.filter(
        "first_impressions <> final_impressions OR first_clicks <> final_clicks"
    )
    return changed.withColumn("day", format_day("day"))


def detect_drift(
    stored: DataFrame, recomputed: DataFrame, date_range: RunDateRange
) -> DataFrame:
    """Return the keys in ``date_range`` that are missing, extra or stale in the stored table."""

    def select_counts(traffic: DataFrame, alias: str) -> DataFrame:
        in_range = traffic.filter(
            col("day").between(
                date_range.first.isoformat(), date_range.last.isoformat()
            )
        )
        return in_range.select(
            *TRAFFIC_KEYS, struct("impressions", "clicks").alias(alias)
        )

    joined = select_counts(stored, "stored").join(
        select_counts(recomputed, "fresh"), list(TRAFFIC_KEYS), "full"
    )
    status = first_matching_label(
        [
            ("missing", col("stored").isNull()),
            ("extra", col("fresh").isNull()),
            ("stale", col("stored") != col("fresh")),
        ]
    )
    count_columns = (
        col(side)[metric].alias(f"{side}_{metric}")
        for side in ("stored", "fresh")
        for metric in ("impressions", "clicks")
    )
    return joined.select(*TRAFFIC_KEYS, status.alias("status"), *count_columns).filter(
        all_not_null("status")
    )


def daily_clickthrough(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Compute clickthrough per ad and day. Duplicates count once; rows with no ID all count."""
    ad_impressions = _with_event_day(_select_impressions_with_ad_id(impressions))
    deduplicated = ad_impressions.groupBy(*JOIN_KEYS, "day").agg(
        count("*").alias("copies")
    )
    # No salting needed: a join key has at most one row per day on the left and one on the right.
    joined = deduplicated.join(
        aggregate_by_impression(clicks, lit(1).alias("hit")), list(JOIN_KEYS), "left"
    )
    impression_count = when(col("impression_id").isNull(), col("copies")).otherwise(1)
    counts = joined.groupBy("ad_id", "day").agg(
        F.sum(impression_count).alias("impressions"), count("hit").alias("clicks")
    )
    return counts.withColumns(
        {
            "day": format_day("day"),
            "clickthrough_rate": col("clicks") / col("impressions"),
        }
    )


def rank_top_ads(impressions: DataFrame, clicks: DataFrame, top_n: int) -> DataFrame:
    """Return each day's top ads by clicked impressions, with their share of the daily total.

    The daily total is ranked alongside the ads, at ``place`` 0. This lets Spark keep only the top
    rows of each partition before the shuffle, so no task processes all of a day's ads.
    """
    flagged = _with_event_day(
        with_clicked(_select_impressions_with_ad_id(impressions), clicks)
    )
    counts = flagged.groupingSets([["day", "ad_id"], ["day"]], "day", "ad_id").agg(
        count("*").alias("impressions"), count_if("clicked").alias("clicked")
    )
    day_window = Window.partitionBy("day")
    rank_window = day_window.orderBy(
        col("ad_id").isNotNull(), desc("clicked"), "impressions", "ad_id"
    )
    top_ranked = (
        counts.filter(col("clicked") > 0)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n + 1)
    )
    shares = top_ranked.select(
        col("day").alias("event_date"),
        (col("rank") - 1).alias("place"),
        "ad_id",
        "impressions",
        "clicked",
        (col("clicked") / F.max("clicked").over(day_window)).alias("click_share"),
    )
    return shares.filter(col("place") > 0)


def _select_impressions_with_ad_id(
    impressions: DataFrame, *extra_columns: str
) -> DataFrame:
    return impressions.filter(all_not_null("ad_id")).select(
        *JOIN_KEYS, "occurred_at", *extra_columns
    )


def _with_event_day(impressions: DataFrame) -> DataFrame:
    """Drop rows without a valid event time and add the ``day`` column.

    Apply this after a join so that hot key detection does not have to parse timestamps.
    """
    return drop_unparsed_rows(impressions, "occurred_at").withColumn(
        "day", to_date("occurred_at")
    )


def _click_count_aggregates() -> list[Column]:
    return [count("*").alias("pairs"), count("occurred_at").alias("timed")]


def _row_count_aggregates(
    total_clicks: Column,
    timestamped_clicks: Column,
    unclicked_alias: str,
    clicked_alias: str,
    condition: Column | None = None,
) -> list[Column]:
    """Build aggregates that count unclicked and clicked advertising rows.

    The click counts are per impression. If ``condition`` is given, only matching impressions count.
    A click without a timestamp leaves ``click_at`` null, so its row counts as unclicked.
    """
    weight = lit(1) if condition is None else condition.cast("int")
    return [
        F.sum(
            weight
            * when(total_clicks > 0, total_clicks - timestamped_clicks).otherwise(1)
        ).alias(unclicked_alias),
        F.sum(weight * coalesce(timestamped_clicks, lit(0))).alias(clicked_alias),
    ]


def _to_traffic_schema(counts: DataFrame) -> DataFrame:
    nonzero_counts = counts.filter((col("impressions") > 0) & (col("clicks") > 0))
    return nonzero_counts.withColumn("day", format_day("day"))
