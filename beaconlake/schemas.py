"""Event type definitions and schemas for the input and lake tables."""

from dataclasses import dataclass

ARRIVAL_PARTITIONS = ("partition_0", "partition_1", "partition_2", "partition_3")
LAKE_PARTITIONS = ("year", "month")


def string_columns_ddl(*names: str) -> str:
    """Return a DDL fragment that declares ``names`` as string columns."""
    return ", ".join(f"{name} string" for name in names)


@dataclass(frozen=True)
class EventType:
    """The names and ID fields of an event type (impressions or clicks)."""

    name: str
    counter: str
    ids: tuple[str, ...]
    optional_id: str

    @property
    def members(self) -> tuple[str, ...]:
        """The fields allowed in an event of this type."""
        return (*self.ids, "occurred_at")

    @property
    def required_members(self) -> tuple[str, ...]:
        return tuple(name for name in self.members if name != self.optional_id)

    @property
    def resource(self) -> str:
        """The endpoint that receives beacons of this type."""
        return f"/{self.name}"

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def landed_schema(self) -> str:
        """The raw event schema, plus the arrival-hour partition columns from the file path."""
        return string_columns_ddl(*self.members, *ARRIVAL_PARTITIONS)


IMPRESSIONS = EventType(
    "impressions", "Impressions", ("impression_id", "ad_id"), "impression_id"
)
CLICKS = EventType(
    "clicks", "Clicks", ("impression_id", "click_id", "ad_id"), "click_id"
)
EVENT_TYPES = (IMPRESSIONS, CLICKS)
EVENT_TYPES_BY_NAME = {kind.name: kind for kind in EVENT_TYPES}

TRAFFIC_SCHEMA = "ad_id string, day string, impressions bigint, clicks bigint"
TRAFFIC_KEYS = ("ad_id", "day")
COUNTER_SCHEMA = "namespace string, name string, at timestamp, value double"

INPUT_SCHEMAS = {
    "raw_impressions": f"{IMPRESSIONS.landed_schema}, object_key string, arrived_at timestamp",
    "raw_clicks": f"{CLICKS.landed_schema}, object_key string, arrived_at timestamp",
    "beacon_requests": "request_id bigint, received_at timestamp, resource string, body string",
    "raw_files": "object_key string, written_at timestamp, content string",
    "ad_traffic": TRAFFIC_SCHEMA,
    "traffic_requests": (
        "request_id bigint, requested_at timestamp, ad_id string, start_param string, "
        "end_param string, page_param string, limit_param string"
    ),
    "metric_records": (
        "delivery_id bigint, record_no int, record_id string, delivered_at timestamp, "
        "payload string"
    ),
    "service_metrics": (
        "namespace string, metric_name string, resource string, scope string, "
        "sampled_at timestamp, value double"
    ),
    "dashboard_panels": (
        "panel_id bigint, namespace string, metric_name string, scope string, "
        "statistic string, period_seconds int"
    ),
}

LAKE_SCHEMAS = {
    "impressions": f"{string_columns_ddl(*IMPRESSIONS.ids)}, occurred_at timestamp, year int, month int",
    "clicks": f"{string_columns_ddl(*CLICKS.ids)}, occurred_at timestamp, year int, month int",
    "advertising": "ad_id string, impression_at timestamp, click_at timestamp, year int, month int",
}
