"""Run date ranges and the row filters for daily runs.

The filters cover a whole range of run days in one scan and tag each row with its ``run_day``.
They intentionally differ at day and month boundaries: each implements the rule of one load path,
and reconciliation reports the resulting discrepancies.
"""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    to_date,
    try_make_timestamp_ntz,
    when,
)

from beaconlake.functions.expressions import with_column_no_pushdown
from beaconlake.functions.formats import matches_fully


def get_run_day(scheduled_start: datetime | date | str) -> date:
    """Return the UTC date covered by a run scheduled at this time. Naive datetimes are UTC."""
    if isinstance(scheduled_start, str):
        scheduled_start = datetime.fromisoformat(scheduled_start)
    if not isinstance(scheduled_start, datetime):
        return scheduled_start
    if scheduled_start.tzinfo:
        scheduled_start = scheduled_start.astimezone(timezone.utc)
    return scheduled_start.date()


@dataclass(frozen=True)
class RunDateRange:
    """An inclusive date range from ``first`` to ``last``, with one run per day."""

    first: date
    last: date

    def __post_init__(self):
        if self.last < self.first:
            raise ValueError(
                f"the last run day {self.last} is before the first, {self.first}"
            )

    @classmethod
    def of(
        cls, first: datetime | date | str, last: datetime | date | str | None = None
    ) -> RunDateRange:
        return cls(get_run_day(first), get_run_day(last or first))

    @classmethod
    def of_month(cls, month: str) -> RunDateRange:
        """Create the range covering a month given as ``yyyy-MM``."""
        first = date.fromisoformat(f"{month}-01")
        return cls(first, first.replace(day=monthrange(first.year, first.month)[1]))

    @property
    def end(self) -> date:
        """The exclusive end date, one day after ``last``."""
        return self.last + timedelta(days=1)

    def hold(self, time: Column) -> Column:
        """Return whether a timestamp is in the range, as a predicate that can be pushed down."""
        return (time >= _midnight_literal(self.first)) & (
            time < _midnight_literal(self.end)
        )


def filter_partition(rows: DataFrame, year: int, month: int) -> DataFrame:
    """Filter a lake table to one partition, pruning the others."""
    return rows.filter((col("year") == year) & (col("month") == month))


def within_day(rows: DataFrame, time: str, days: RunDateRange) -> DataFrame:
    """Select rows from each run day's midnight (inclusive) to the next (exclusive)."""
    return rows.filter(days.hold(col(time))).withColumn("run_day", to_date(time))


def through_midnight(rows: DataFrame, time: str, days: RunDateRange) -> DataFrame:
    """Select each run day's rows including the next midnight, so midnight rows are in two runs."""
    timestamp, day = col(time), to_date(time)
    run_days = when(timestamp == day.cast("timestamp"), array(day - 1, day)).otherwise(
        array(day)
    )
    in_range_df = rows.filter(
        timestamp.between(_midnight_literal(days.first), _midnight_literal(days.end))
    )
    exploded_df = in_range_df.withColumn("run_day", explode(run_days))
    return exploded_df.filter(
        col("run_day").between(_date_literal(days.first), _date_literal(days.last))
    )


def filter_run_month_partition(rows: DataFrame, days: RunDateRange) -> DataFrame:
    """Keep the lake rows stored in the month partition of their run day.

    The lake is partitioned by arrival time, so no run loads an event that arrives after its month
    has ended.
    """
    year, month = col("year"), col("month")
    first_month, last_month = (
        12 * day.year + day.month for day in (days.first, days.last)
    )
    pruned_df = rows.filter(
        (12 * year.cast("bigint") + month).between(first_month, last_month)
    )
    return pruned_df.filter((year == F.year("run_day")) & (month == F.month("run_day")))


def filter_raw_by_event_date(raw_df: DataFrame, days: RunDateRange) -> DataFrame:
    """Filter raw rows to the date range by comparing timestamp strings lexicographically.

    This keeps every valid timestamp in the range and, unlike a filter on the parsed timestamp,
    supports predicate pushdown.
    """
    return raw_df.filter(
        col("occurred_at").between(days.first.isoformat(), days.end.isoformat())
    )


def filter_raw_by_run_day(raw_df: DataFrame, days: RunDateRange) -> DataFrame:
    """Select raw rows in a run day's partition whose timestamp sorts from that date to the next.

    The bounds are date-only strings, so any next-day value with a time component sorts after the
    upper bound.
    """
    segments = [col(f"partition_{level}") for level in range(3)]
    year, month, day = (segment.try_cast("smallint") for segment in segments)
    first_date_key, last_date_key = (
        int(f"{bound:%Y%m%d}") for bound in (days.first, days.last)
    )
    pruned_df = raw_df.filter(
        (10_000 * year + 100 * month + day).between(first_date_key, last_date_key)
    )
    zero = lit(0)
    all_digits = matches_fully(concat(*segments), "[0-9]+")
    partition_date = to_date(try_make_timestamp_ntz(year, month, day, zero, zero, zero))
    run_day = col("run_day")
    return with_column_no_pushdown(
        filter_raw_by_event_date(pruned_df, days),
        "run_day",
        when(all_digits, partition_date),
    ).filter(
        col("occurred_at").between(run_day.cast("string"), (run_day + 1).cast("string"))
    )


def _date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def _midnight_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("timestamp")
