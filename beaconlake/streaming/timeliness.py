"""Filter out events that arrive too early or too late.

Each row's event time is compared with its own arrival time. A watermark depends on previously
read rows, so it would drop valid rows whenever a backlog is read out of order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from beaconlake.functions.expressions import drop_unparsed_rows
from beaconlake.functions.times import add_minutes
from beaconlake.operators.events import with_event_time

# An event is on time if it arrives between 5 minutes before and an hour after its event time.
EARLY_MINUTES, LATE_MINUTES = 5, 60


def is_on_time(event_time: Column) -> Column:
    earliest, latest = (
        add_minutes(event_time, offset) for offset in (-EARLY_MINUTES, LATE_MINUTES)
    )
    return col("arrived_at").between(earliest, latest).eqNullSafe(True)


def filter_on_time_events(raw_df: DataFrame) -> DataFrame:
    """Parse event times and return the events that arrived on time."""
    parsed_df = drop_unparsed_rows(with_event_time(raw_df), "occurred_at")
    return parsed_df.filter(is_on_time(col("occurred_at")))
