"""Threshold alarms: a series is in alarm while at least M of its last N minutes breach a threshold.

A minute without samples is not a breach, but can still be in alarm. To avoid building a dense time
grid, each breach is counted towards every minute whose lookback window includes it.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    row_number,
    sequence,
    size,
    when,
    window,
    window_time,
)

from beaconlake.functions.times import add_minutes
from beaconlake.operators.metrics import filter_finite_samples

ALARM_KEYS = ("resource", "metric_name")


@dataclass(frozen=True)
class AlarmRule:
    """Alarm when the per-minute average exceeds its threshold in ``breaches`` of ``minutes``."""

    namespace: str
    thresholds: Mapping[str, float]
    breaches: int = 3
    minutes: int = 5

    def watched(self, samples: DataFrame) -> DataFrame:
        """Return the finite samples that match this rule's namespace and metrics."""
        matching = filter_finite_samples(samples).filter(
            (col("namespace") == self.namespace)
            & col("metric_name").isin(*self.thresholds)
        )
        return matching.select(*ALARM_KEYS, "sampled_at", "value")

    def is_breach(self) -> Column:
        metric = col("metric_name")
        limits = (
            when(metric == name, float(limit))
            for name, limit in self.thresholds.items()
        )
        return col("average") > coalesce(*limits)


# The throughput limits of a delivery stream: records, requests and bytes.
DELIVERY_ALARMS = AlarmRule(
    "Delivery",
    {
        "IncomingRecords": 4000,
        "PutRecordBatch.Requests": 1600,
        "IncomingBytes": 4194304,
    },
)


def find_alarm_minutes(samples: DataFrame, rule: AlarmRule) -> DataFrame:
    """Return each minute in alarm with its ``average`` and lookback ``breaches`` and ``peak``."""
    averages = _average_by_minute(samples).withColumn("breach", rule.is_breach())
    max_age = when(col("breach"), rule.minutes - 1).otherwise(0)
    exploded = averages.withColumn("age", explode(sequence(lit(0), max_age)))
    minute_at = add_minutes("window.start", col("age")).alias("minute_at")
    minutes = exploded.groupBy(*ALARM_KEYS, minute_at).agg(
        count_if("breach").cast("int").alias("breaches"),
        F.max(when(col("age") == 0, col("average"))).alias("average"),
        F.max("average").alias("peak"),
    )
    return minutes.filter(col("breaches") >= rule.breaches)


def find_alarm_episodes(samples: DataFrame, rule: AlarmRule) -> DataFrame:
    """Group consecutive alarm minutes into episodes, with the peak average including lookback."""
    row_num = row_number().over(Window.partitionBy(*ALARM_KEYS).orderBy("minute_at"))
    # Gaps and islands: the minute minus its row number is constant within a consecutive run.
    runs = find_alarm_minutes(samples, rule).withColumn(
        "run", add_minutes("minute_at", -row_num)
    )
    summary = runs.groupBy(*ALARM_KEYS, "run").agg(
        F.min("minute_at").alias("started_at"),
        add_minutes(F.max("minute_at"), 1).alias("ended_at"),
        count("*").cast("int").alias("minutes"),
        F.max("peak").alias("peak_average"),
    )
    return summary.drop("run")


def find_alarm_transitions(samples: DataFrame, rule: AlarmRule) -> DataFrame:
    """Return the minutes in which an alarm fires or clears.

    A sliding window one minute longer than the rule's covers the lookback of both its last minute
    and the previous one, so each window can detect a state change independently.
    """
    breaches = _average_by_minute(samples).filter(rule.is_breach())
    breach_times = breaches.select(
        *ALARM_KEYS,
        window_time("window").alias("breached_at"),
        col("window.start").alias("breach_minute"),
    )
    windows = breach_times.groupBy(
        *ALARM_KEYS, window("breached_at", f"{rule.minutes + 1} minutes", "1 minute")
    ).agg(collect_list("breach_minute").alias("breach_minutes"))

    def in_alarm_without(minute: Column) -> Column:
        return size(array_remove("breach_minutes", minute)) >= rule.breaches

    minute_at = add_minutes("window.end", -1)
    is_in_alarm = in_alarm_without(col("window.start"))
    was_in_alarm = in_alarm_without(minute_at)
    return windows.filter(is_in_alarm != was_in_alarm).select(
        *ALARM_KEYS,
        minute_at.alias("minute_at"),
        when(is_in_alarm, "ALARM").otherwise("OK").alias("state"),
    )


def _average_by_minute(samples: DataFrame) -> DataFrame:
    return samples.groupBy(*ALARM_KEYS, window("sampled_at", "1 minute")).agg(
        avg("value").alias("average")
    )
