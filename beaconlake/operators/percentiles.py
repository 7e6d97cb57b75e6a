"""Exact percentiles for groups of any size.

Spark's ``percentile`` collects every distinct value of a group in one task. However, a percentile
depends only on the two values around its rank, and these are unchanged when all values are
clamped to a range that contains them. For each hot key, narrow bounds are therefore computed
first, from histograms that Spark pre-aggregates, and only values within the bounds remain
distinct. All percentiles of a group share one aggregation buffer.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    percentile,
    signum,
    sort_array,
    struct,
    when,
)

from beaconlake.folders import materialize
from beaconlake.functions.expressions import total
from beaconlake.operators.skew import HotKeys, get_hot_key_threshold
from beaconlake.sizing import join_by_group

_BINS_PER_LOG_UNIT = 256
_BINS_PER_BAND = 4096


def aggregate_with_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    aggregates: Sequence[Column] = (),
    weight: str | None = None,
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates`` and the named ``percentiles`` of ``value_col``.

    Percentiles interpolate linearly between the sorted values, which must be finite or null.
    ``weight`` names an optional column holding each row's frequency.
    """
    frequency = col(weight) if weight else lit(1)
    values_df = df.select(
        *keys, col(value_col).alias("value"), frequency.alias("copies")
    )
    values_df = values_df.filter(col("value").isNotNull())
    value = col(value_col)
    fractions = sorted(set(percentiles.values()))
    if hot_keys := HotKeys.find(values_df, keys, by_share=False):
        sorted_bounds = sort_array(collect_list(struct("low", "high"))).alias("bands")
        bounds_df = (
            _narrow_percentile_bounds(values_df, hot_keys, fractions)
            .groupBy(*keys)
            .agg(sorted_bounds)
        )
        df = join_by_group(df, bounds_df, keys)
        value = _clamp(value, [col("bands")[i] for i in range(len(fractions))])
    percentile_array = percentile(value, fractions, frequency)
    percentile_cols = [
        percentile_array[fractions.index(q)].alias(name)
        for name, q in percentiles.items()
    ]
    return df.groupBy(*keys).agg(*aggregates, *percentile_cols)


def _clamp(value: Column, ranges: Sequence[Column]) -> Column:
    """Clamp values outside the ascending ``ranges`` to a range boundary, preserving sort order.

    Non-hot keys have null ranges, which leave the value unchanged.
    """
    candidates = (
        when(value >= bounds.low, least(value, bounds.high)) for bounds in ranges
    )
    return when(
        value.isNotNull(), coalesce(greatest(ranges[0].low, *candidates), value)
    )


def _narrow_percentile_bounds(
    values_df: DataFrame, hot_keys: HotKeys, fractions: list[float]
) -> DataFrame:
    """Narrow the bounds on each percentile of each hot key until few values lie between them.

    The first pass uses logarithmic bins, which need no known range, are robust to outliers and
    usually suffice. Each further pass splits the remaining range into equal-width bins.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    log_bin = floor(signum(value) * log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    linear_bin = (
        when(value <= low, -1)
        .when(value >= high, _BINS_PER_BAND + 1)
        .otherwise(floor((value - low) / (high - low) * _BINS_PER_BAND))
    )
    _, hot_df = hot_keys.split(values_df)
    binned_df = hot_df.withColumn("bin", log_bin).withColumn(
        "fraction", explode(lit(fractions))
    )
    bounds_df = _bounds_from_bins(binned_df, hot_keys.keys)
    while not bounds_df.filter(
        col("undecided") > get_hot_key_threshold(values_df.sparkSession)
    ).isEmpty():
        joined_df = join_by_group(values_df, bounds_df, hot_keys.keys, "inner")
        clamped = _clamp(value, [struct(low, high)])
        binned_df = joined_df.withColumns({"bin": linear_bin, "value": clamped})
        bounds_df = _bounds_from_bins(binned_df, hot_keys.keys)
    return bounds_df


def _bounds_from_bins(binned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each percentile's bounds from the one or two bins containing its adjacent ranks."""
    window = Window.partitionBy(*keys, "fraction")
    histogram_df = binned_df.groupBy(*keys, "fraction", "bin").agg(
        F.sum("copies").alias("size"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
    )
    ranked_df = histogram_df.withColumns(
        {
            "last_rank": F.sum("size").over(window.orderBy("bin")) - 1,
            "position": (F.sum("size").over(window) - 1) * col("fraction"),
        }
    )
    last_rank = col("last_rank")
    first_rank = col("last_rank") - col("size") + 1
    lower_rank = floor("position")
    upper_rank = ceil("position")
    low = when(last_rank == lower_rank, col("most")).otherwise(col("least"))
    high = when(first_rank == upper_rank, col("least")).otherwise(col("most"))
    target_bins_df = ranked_df.filter(
        (last_rank >= lower_rank) & (first_rank <= upper_rank)
    )
    return materialize(
        target_bins_df.groupBy(*keys, "fraction").agg(
            F.min(low).alias("low"),
            F.max(high).alias("high"),
            total(when(low < high, col("size"))).alias("undecided"),
        )
    )
