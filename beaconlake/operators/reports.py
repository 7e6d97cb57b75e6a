"""Business reports over the stored traffic table.

The table is keyed by ad and day, so a window partitioned by ad has at most one row per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lag,
    lit,
    struct,
    trunc,
    try_divide,
    unix_date,
)

from beaconlake.functions.formats import strict_date


def parse_traffic_dates(traffic_df: DataFrame) -> DataFrame:
    """Parse ``day`` into a ``date`` column, drop invalid dates and fill null counts with 0."""
    parsed_df = traffic_df.withColumn("date", strict_date(col("day")))
    return parsed_df.filter(col("date").isNotNull()).fillna(
        0, ["impressions", "clicks"]
    )


def stored_clickthrough_rate(impressions: Column, clicks: Column) -> Column:
    """Compute the clickthrough rate from stored counts, whose impressions exclude clicked ones."""
    return try_divide(clicks, impressions + clicks)


def build_period_report(traffic_df: DataFrame) -> DataFrame:
    """Compute traffic totals and counts of active and new ads per day, week and month.

    An ad's previous active date shows both whether it is new and whether it was already counted
    in a period, so all three grains are computed in one pass without a distinct count.
    """
    prev_date = lag("date").over(Window.partitionBy("ad_id").orderBy("date"))
    period_starts = {
        "day": col("date"),
        "week": trunc("date", "week"),
        "month": trunc("date", "month"),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    daily_df = parse_traffic_dates(traffic_df).withColumn("previous", prev_date)
    is_new = col("previous").isNull()
    report_df = (
        daily_df.select("previous", "impressions", "clicks", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            count_if(is_new | (col("previous") < col("period_start"))).alias(
                "active_ads"
            ),
            count_if(is_new).alias("new_ads"),
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
        )
    )
    rate = stored_clickthrough_rate(col("impressions"), col("clicks"))
    return report_df.withColumn("clickthrough_rate", rate)


def compute_rolling_weekly_traffic(traffic_df: DataFrame) -> DataFrame:
    """Compute each ad's rolling 7-day traffic and clickthrough rate, and the prior week's rate."""
    ad_window = Window.partitionBy("ad_id").orderBy("day_no")

    def build_rolling_sums(start_offset: int, end_offset: int) -> list[Column]:
        range_window = ad_window.rangeBetween(start_offset, end_offset)
        return [
            F.sum(count_col).over(range_window)
            for count_col in ("impressions", "clicks")
        ]

    impressions, clicks = build_rolling_sums(-6, 0)
    return (
        parse_traffic_dates(traffic_df)
        .withColumn("day_no", unix_date("date"))
        .select(
            "ad_id",
            "day",
            impressions.alias("impressions_7d"),
            clicks.alias("clicks_7d"),
            stored_clickthrough_rate(impressions, clicks).alias("rate_7d"),
            stored_clickthrough_rate(*build_rolling_sums(-13, -7)).alias(
                "previous_rate_7d"
            ),
        )
    )
