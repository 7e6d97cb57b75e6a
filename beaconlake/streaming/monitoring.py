"""Streaming metrics jobs: counter record forwarding and alarm notifications."""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from beaconlake.folders import Folder
from beaconlake.functions.times import HOUR, MINUTE, minute_start
from beaconlake.operators import alarms
from beaconlake.operators.counters import (
    count_per_minute,
    decode_counters,
    encode_counter,
)
from beaconlake.operators.events import union_by_name, union_events
from beaconlake.schemas import COUNTER_SCHEMA, EVENT_TYPES, string_columns_ddl
from beaconlake.session import cached
from beaconlake.sinks.batches import BatchTable
from beaconlake.sinks.keyed import KeyedTable, TimePartitioning, expand_periods
from beaconlake.streaming.runs import StreamConfig

_LOG = logging.getLogger(__name__)
_RECORD_KEYS = ("delivery_id", "record_no", "record_id")
_RECORD_SCHEMA = "delivery_id bigint, record_no int, record_id string"
_SERIES_MINUTE_KEYS = (*alarms.ALARM_KEYS, "minute_at")
_SERIES_MINUTE_SCHEMA = f"{string_columns_ddl(*alarms.ALARM_KEYS)}, minute_at timestamp"
_HOURLY_PARTITIONING = TimePartitioning("minute_at", HOUR)


@dataclass(frozen=True)
class MetricRelay:
    """Publishes valid counter records, logs malformed ones, then acknowledges every record.

    Malformed records are also acknowledged as ``Ok``, since a retry would not fix them.
    """

    folder: Folder

    @property
    def published(self) -> BatchTable:
        return BatchTable(
            self.folder / "metrics", f"{_RECORD_SCHEMA}, {COUNTER_SCHEMA}"
        )

    @property
    def dropped(self) -> BatchTable:
        return BatchTable(self.folder / "dropped", f"{_RECORD_SCHEMA}, payload string")

    @property
    def acknowledged(self) -> BatchTable:
        schema = f"{_RECORD_SCHEMA}, result string, published boolean"
        return BatchTable(self.folder / "acknowledgements", schema)

    def start(self, records_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        return config.on_updates(decode_counters(records_df), self.relay_batch)

    def start_with_counters(
        self,
        records_df: DataFrame,
        impressions_df: DataFrame,
        clicks_df: DataFrame,
        config: StreamConfig,
    ) -> StreamingQuery:
        """Relay ``records_df`` along with impression and click counts per arrival minute.

        Each micro-batch's counts form a separate delivery with a negative ``delivery_id``. A minute
        that spans several micro-batches produces several records, which consumers must sum.
        """

        def count_and_relay(batch_df: DataFrame, batch_id: int) -> None:
            event_type_col = col("event_type")
            counts_df = union_by_name(
                count_per_minute(
                    batch_df.filter(event_type_col == event_type.name),
                    event_type,
                    "arrived_at",
                )
                for event_type in EVENT_TYPES
            )
            row_number = F.row_number().over(
                Window.partitionBy("delivery_id").orderBy("at", "name")
            )
            delivery_df = counts_df.withColumn(
                "delivery_id", lit(-1 - batch_id)
            ).select(
                "delivery_id",
                (row_number - 1).alias("record_no"),
                concat_ws("/", "name", "at", lit(batch_id)).alias("record_id"),
                encode_counter().alias("payload"),
            )
            batch_records_df = batch_df.filter(event_type_col.isNull()).select(
                *delivery_df.columns
            )
            with cached(batch_df):
                self.relay_batch(
                    decode_counters(batch_records_df.union(delivery_df)), batch_id
                )

        arrivals_df = union_events(impressions_df, clicks_df).select(
            "event_type", "arrived_at"
        )
        return config.on_updates(
            union_by_name([records_df, arrivals_df]), count_and_relay
        )

    def relay_batch(self, decoded_df: DataFrame, batch_id: int) -> None:
        is_valid = col("counter").isNotNull()
        with cached(decoded_df) as batch_df:
            self.published.append(
                batch_df.filter(is_valid).select(*_RECORD_KEYS, "counter.*"), batch_id
            )
            self.dropped.append(
                batch_df.filter(~is_valid).select(*_RECORD_KEYS, "payload"), batch_id
            )
            acks_df = batch_df.select(
                *_RECORD_KEYS, lit("Ok").alias("result"), is_valid.alias("published")
            )
            self.acknowledged.append(
                acks_df.orderBy("delivery_id", "record_no"), batch_id
            )
        _LOG.info(
            "relayed batch %d; dropped records are in %s",
            batch_id,
            self.dropped.folder.path,
        )

    def acknowledgements(self) -> DataFrame:
        """Return all acknowledgements so far, in delivery order across micro-batches."""
        return self.acknowledged.read().orderBy("delivery_id", "record_no")

    def outcomes(self) -> DataFrame:
        """Return every acknowledgement, left-joined to the metric published for its record."""
        return self.acknowledged.read().join(
            self.published.read(), list(_RECORD_KEYS), "left"
        )


@dataclass(frozen=True)
class AlarmMonitor:
    """Evaluates an alarm rule on a stream of samples that may arrive out of order.

    Samples are merged into stored per-minute totals, and the surrounding hours are re-evaluated.
    A notification is appended once, when event time has advanced ``settle_minutes`` past it;
    producers flush more often than that. If a late sample invalidates it, a retraction is appended.
    """

    folder: Folder
    rule: alarms.AlarmRule
    settle_minutes: int = 16

    def start(self, samples_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        return config.on_updates(self.rule.watched(samples_df), self._add_batch)

    def flush(self) -> None:
        """Publish pending notifications for the latest minutes, treating the input as complete."""
        if (latest_seconds := self._latest_seconds()) is not None:
            self._publish({latest_seconds // HOUR}, math.inf)

    def notices(self) -> DataFrame:
        """Return the minutes in which an alarm fired or cleared, excluding retracted notifications."""
        return self._notices.read().filter(col("state").isNotNull())

    @property
    def _totals(self) -> KeyedTable:
        schema = f"{_SERIES_MINUTE_SCHEMA}, total double, samples bigint"
        merge_aggs = {"total": F.sum, "samples": F.sum}
        return KeyedTable(
            self.folder / "minutes",
            schema,
            _SERIES_MINUTE_KEYS,
            merge_aggs,
            _HOURLY_PARTITIONING,
        )

    @property
    def _notices(self) -> KeyedTable:
        schema = f"{_SERIES_MINUTE_SCHEMA}, state string"
        return KeyedTable(
            self.folder / "notices",
            schema,
            _SERIES_MINUTE_KEYS,
            periods=_HOURLY_PARTITIONING,
        )

    @property
    def _progress(self) -> KeyedTable:
        """Single-row high-water mark: the latest minute of batches with published notifications."""
        return KeyedTable(
            self.folder / "progress", "stream int, seconds bigint", ("stream",)
        )

    def _latest_seconds(self) -> int | None:
        return self._progress.read().agg(F.max("seconds")).first()[0]

    def _add_batch(self, samples_df: DataFrame, batch_id: int) -> None:
        by_minute = samples_df.groupBy(
            *alarms.ALARM_KEYS, minute_start("sampled_at").alias("minute_at")
        )
        agg_exprs = F.sum("value").alias("total"), count("*").alias("samples")
        with cached(by_minute.agg(*agg_exprs)) as totals_df:
            self._totals.upsert(totals_df, batch_id)
            hourly_max_df = totals_df.groupBy(_HOURLY_PARTITIONING.number()).agg(
                unix_seconds(F.max("minute_at"))
            )
            max_timestamps = [seconds for _, seconds in hourly_max_df.collect()]
        if (previous_max := self._latest_seconds()) is not None:
            max_timestamps.append(previous_max)
        if max_timestamps:
            cutoff_seconds = max(max_timestamps) - self.settle_minutes * MINUTE
            self._publish(
                {seconds // HOUR for seconds in max_timestamps}, cutoff_seconds
            )
            progress_df = self.folder.spark.sql(
                "SELECT 0 AS stream, ? AS seconds", [max(max_timestamps)]
            )
            self._progress.upsert(progress_df)

    def _publish(self, updated_hours: set[int], cutoff_seconds: float) -> None:
        """Recompute notifications affected by samples in ``updated_hours`` and upsert the changes."""
        margin_hours = math.ceil(
            max(self.rule.minutes, self.settle_minutes) * MINUTE / HOUR
        )
        hours = expand_periods(updated_hours, margin_hours, margin_hours)
        averages_df = self._totals.read(expand_periods(hours, margin_hours, 0)).select(
            *alarms.ALARM_KEYS,
            col("minute_at").alias("sampled_at"),
            (col("total") / col("samples")).alias("value"),
        )
        transitions_df = alarms.find_alarm_transitions(averages_df, self.rule).filter(
            _HOURLY_PARTITIONING.among(hours)
        )
        published_df = self._notices.read(hours).withColumnRenamed("state", "given")
        joined_df = transitions_df.join(published_df, list(_SERIES_MINUTE_KEYS), "full")
        changed_df = joined_df.filter(~col("state").eqNullSafe(col("given")))
        self._notices.upsert(
            changed_df.filter(unix_seconds("minute_at") <= cutoff_seconds)
        )
