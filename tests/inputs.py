"""Builders for small test input tables. All IDs, timestamps and requests are synthetic."""

import json
import os
import uuid
from datetime import datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq

from beaconlake.schemas import INPUT_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us"),
}


class InputTables:
    """A directory of initially empty tables. Each ``add`` call appends one Parquet file."""

    def __init__(self, folder):
        self.path = str(folder)
        self._folder = folder
        self._file_numbers = count()
        for name in INPUT_SCHEMAS:
            self.add(name)

    def add(self, name, *rows):
        columns = (column.split() for column in INPUT_SCHEMAS[name].split(", "))
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type]) for column, data_type in columns
        )
        table_dir = self._folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        temp_file = table_dir / "_unfinished"
        pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_file)
        temp_file.rename(table_dir / f"part-{next(self._file_numbers)}.parquet")

    def make_unreadable(self, name):
        """Deliberately corrupt a table's files, preserving their sizes and timestamps."""
        for file in (self._folder / f"{name}.parquet").iterdir():
            original_stat = file.stat()
            file.write_bytes(bytes(original_stat.st_size))
            os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def make_timestamp(time_str, **offset):
    """Parse a full timestamp, or a time of day on 2019-06-06, and add ``offset``."""
    timestamp_str = time_str if "-" in time_str else f"2019-06-06 {time_str}"
    return datetime.fromisoformat(timestamp_str) + timedelta(**offset)


def uuid_of(name):
    return str(uuid.uuid5(uuid.NAMESPACE_OID, str(name)))


def make_event(impression_id, ad_id, event_time, arrival_time=None, **overrides):
    """Build a raw impression or click.

    ``event_time`` is a datetime, or any string if ``arrival_time`` is given.
    """
    arrival_time = arrival_time or event_time
    if isinstance(event_time, datetime):
        event_time = event_time.isoformat(
            " ", "milliseconds" if event_time.microsecond else "seconds"
        )
    partition_path = f"{arrival_time:%Y/%m/%d/%H}"
    return {
        "impression_id": impression_id,
        "click_id": "c",
        "ad_id": ad_id,
        "occurred_at": event_time,
        **{
            f"partition_{level}": segment
            for level, segment in enumerate(partition_path.split("/"))
        },
        "object_key": f"{partition_path}/events.gz",
        "arrived_at": arrival_time,
        **overrides,
    }


def make_beacon_item(**overrides):
    """Build a valid beacon impression and apply ``overrides``. Pass ``...`` to omit a field."""
    defaults = {
        "impression_id": uuid_of("i"),
        "ad_id": uuid_of("a"),
        "occurred_at": str(make_timestamp("10:00")),
    }
    return {
        name: value
        for name, value in (defaults | overrides).items()
        if value is not ...
    }


def make_beacon_request(request_id, body, resource="/impressions", received="10:00"):
    """Build a beacon request. A list ``body`` is wrapped in the resource's JSON envelope."""
    if isinstance(body, list):
        body = json.dumps({resource[1:]: body})
    return dict(
        request_id=request_id,
        received_at=make_timestamp(received),
        resource=resource,
        body=body,
    )


def make_raw_file(path, content, write_time="12:00"):
    return {
        "object_key": f"data/raw/ad/{path}",
        "written_at": make_timestamp(write_time),
        "content": content,
    }


def make_traffic_row(ad_id, day, impressions, clicks):
    return {"ad_id": ad_id, "day": day, "impressions": impressions, "clicks": clicks}


def sample(
    sample_time, value, metric_name="IncomingRecords", namespace="Delivery", **overrides
):
    series = {
        "namespace": namespace,
        "metric_name": metric_name,
        "resource": "r",
        "scope": None,
    }
    return {**series, "sampled_at": sample_time, "value": float(value), **overrides}
