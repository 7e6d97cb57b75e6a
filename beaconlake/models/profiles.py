"""Per-ad hour-of-day feature vectors and vector arithmetic.

Iterative models aggregate the events to one row per ad up front. Each iteration then scans those
rows once and collects only a few vectors to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    map_from_arrays,
    sequence,
    struct,
    transform,
    zip_with,
)

from beaconlake.functions.expressions import all_not_null, let, drop_unparsed_rows
from beaconlake.operators.advertising import JOIN_KEYS, with_clicked

HOURS = 24


def with_hour(impressions: DataFrame) -> DataFrame:
    """Add ``hour_of_day``, dropping impressions with a null ad ID or event time."""
    valid = drop_unparsed_rows(impressions.filter(all_not_null("ad_id")), "occurred_at")
    return valid.withColumn("hour_of_day", F.hour("occurred_at"))


def count_hourly_events(
    impressions: DataFrame, clicks: DataFrame, *keys: str
) -> DataFrame:
    """Count total and clicked impressions by ad, hour of day and any additional ``keys``."""
    projected = impressions.select(*JOIN_KEYS, "occurred_at", *keys)
    return (
        with_hour(with_clicked(projected, clicks))
        .groupBy("ad_id", "hour_of_day", *keys)
        .agg(count("*").alias("impressions"), count_if("clicked").alias("clicked"))
    )


def build_hourly_vectors(counts: DataFrame, *measures: str) -> DataFrame:
    """Aggregate hourly counts by ad into each measure's total and ``<measure>_by_hour`` vector."""

    def fill_missing_hours(by_hour: Column) -> Column:
        hours = sequence(lit(0), lit(HOURS - 1))
        return transform(
            hours, lambda hour: coalesce(by_hour[hour].cast("double"), lit(0.0))
        )

    def to_vector(measure: str) -> Column:
        return let(
            map_from_arrays("hours.hour_of_day", f"hours.{measure}"), fill_missing_hours
        )

    totals = (F.sum(measure).alias(measure) for measure in measures)
    hours = collect_list(struct("hour_of_day", *measures)).alias("hours")
    ads = counts.groupBy("ad_id").agg(*totals, hours)
    return ads.withColumns(
        {f"{name}_by_hour": to_vector(name) for name in measures}
    ).drop("hours")


def vector_literal(vector: np.ndarray) -> Column:
    """Build an array literal from one SQL expression to avoid a JVM call per element."""
    return expr(f"array({', '.join(f'{float(value)!r}D' for value in vector)})")


def sum_elements(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def dot(a: Column, b: Column) -> Column:
    return sum_elements(zip_with(a, b, lambda x, y: x * y))


def squared_distance(a: Column, b: Column) -> Column:
    return sum_elements(zip_with(a, b, lambda x, y: (x - y) * (x - y)))


def elementwise_sum(column: str) -> Column:
    """Return an aggregate expression that sums a vector column element-wise."""
    sums = (f"coalesce(sum({column}[{hour}]), 0D)" for hour in range(HOURS))
    return expr(f"array({', '.join(sums)})")
