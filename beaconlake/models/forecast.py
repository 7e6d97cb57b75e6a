"""Forecast a week of daily traffic as each ad's recent level times shared weekday seasonality."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lit,
    log1p,
    sequence,
)

from beaconlake.models.profiles import vector_literal
from beaconlake.operators.reports import parse_traffic_dates

_DAYS_PER_WEEK = 7
# Pseudo-observation weight that shrinks each weekday factor towards 1.
_PRIOR_WEIGHT = 50.0


def forecast_traffic(
    traffic: DataFrame,
    start_date: date,
    horizon_days: int = _DAYS_PER_WEEK,
    history_days: int = 4 * _DAYS_PER_WEEK,
    min_rows: int = _DAYS_PER_WEEK,
) -> DataFrame:
    """Forecast daily traffic from ``start_date`` for ads with at least ``min_rows`` history rows.

    Traffic is daily impressions plus clicks; days without a row are treated as missing, not zero.
    ``actual`` is the observed traffic, included for comparison only.
    """
    start = lit(start_date.isoformat()).cast("date")
    date_range = (
        (start - history_days).cast("string"),
        (start + (horizon_days - 1)).cast("string"),
    )
    daily_df = parse_traffic_dates(
        traffic.filter(col("day").between(*date_range))
    ).select(
        "ad_id", "day", "date", (col("impressions") + col("clicks")).alias("actual")
    )
    history_df = daily_df.filter(col("day") < start.cast("string"))
    weekday_factor = vector_literal(_fit_weekday_factors(history_df, min_rows))[
        F.weekday("date")
    ]
    levels_df = (
        history_df.groupBy("ad_id")
        .agg(
            (F.sum("actual") / F.sum(weekday_factor)).alias("level"),
            count("*").alias("rows"),
        )
        .filter(col("rows") >= min_rows)
    )
    horizon_df = levels_df.withColumn(
        "date", explode(sequence(start, start + (horizon_days - 1)))
    )
    forecasts_df = horizon_df.select(
        "ad_id",
        col("date").cast("string").alias("day"),
        greatest(col("level") * weekday_factor, lit(0.0)).alias("forecast"),
    )
    actuals_df = daily_df.filter(col("day") >= start.cast("string"))
    joined_df = forecasts_df.join(actuals_df, ["ad_id", "day"], "left")
    return joined_df.select("ad_id", "day", "actual", "forecast")


def _fit_weekday_factors(history_df: DataFrame, min_rows: int) -> np.ndarray:
    """Estimate each weekday's ratio of traffic to the ad's mean, pooled across ads.

    High-traffic ads are less noisy, but are weighted only by the log of their mean traffic so that
    no single ad dominates.
    """
    ad_window = Window.partitionBy("ad_id")
    eligible_df = history_df.withColumns(
        {"mean": avg("actual").over(ad_window), "rows": count("*").over(ad_window)}
    ).filter((col("rows") >= min_rows) & (col("mean") > 0) & (col("actual") >= 0))
    weight = log1p("mean")
    weighted_sum = F.sum(weight * col("actual") / col("mean"))
    factors_df = eligible_df.groupBy(F.weekday("date")).agg(
        (weighted_sum + _PRIOR_WEIGHT) / (F.sum(weight) + _PRIOR_WEIGHT)
    )
    factors = dict(factors_df.collect())
    return np.array([factors.get(weekday, 1.0) for weekday in range(_DAYS_PER_WEEK)])
