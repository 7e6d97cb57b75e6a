"""Data lake loading and maintenance."""

import re
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, to_date, year

from beaconlake.folders import Folder, materialize
from beaconlake.jobs import adhoc, advertising, compaction, crawl, distribution, etl
from beaconlake.jobs.description import describe_files
from beaconlake.jobs.raw_tables import CrawledTable
from beaconlake.operators import events
from beaconlake.operators.deduplication import first_arrivals
from beaconlake.operators.events import union_by_name, union_events, with_event_time
from beaconlake.operators.periods import RunDateRange, get_run_day
from beaconlake.plans._inputs import (
    FIRST_DAY,
    LAST_DAY,
    RUN_DAY,
    load_lake,
    read_parsed_events,
)
from beaconlake.schemas import (
    ARRIVAL_PARTITIONS,
    CLICKS,
    EVENT_TYPES,
    IMPRESSIONS,
    LAKE_PARTITIONS,
    LAKE_SCHEMAS,
    EventType,
)
from beaconlake.session import run_concurrently
from beaconlake.sinks.batches import write_edition
from beaconlake.sources import raw_files
from beaconlake.sources.tables import read_table, register_table
from beaconlake.workspace import Workspace

# Daily event counts at each layer: raw tables, lake tables and served traffic.
LAYER_TOTALS_STATEMENT = """
SELECT day,
       count_if(source = 'raw_impressions') AS arrived_impressions,
       count_if(source = 'raw_clicks') AS arrived_clicks,
       count_if(source = 'impressions') AS lake_impressions,
       count_if(source = 'clicks') AS lake_clicks,
       coalesce(sum(served), 0) AS served_clicks
FROM (
    SELECT 'raw_impressions', to_date(arrived_at), NULL FROM raw_impressions
    UNION ALL SELECT 'raw_clicks', to_date(arrived_at), NULL FROM raw_clicks
    UNION ALL SELECT 'impressions', to_date(occurred_at), NULL FROM impressions
    UNION ALL SELECT 'clicks', to_date(occurred_at), NULL FROM clicks
    UNION ALL SELECT 'ad_traffic', try_to_date(day, 'yyyy-MM-dd'), clicks FROM ad_traffic
) AS events(source, day, served)
WHERE day BETWEEN to_date(:first_day) AND to_date(:last_day)
GROUP BY day
"""
_RUN_REPORT_SQL = """
SELECT ? AS run_no, ? AS event_type, bigint(?) AS records_added, bigint(?) AS lake_rows
"""


def crawl_raw_schema(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Infer each raw table's columns and JSON types, including columns added over time."""
    files = raw_files.from_table(read_table(spark, data_dir, "raw_files"))
    return crawl.crawl_columns(files, Workspace.open(spark, workspace))


def crawl_raw_partitions(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Discover each raw table's hourly partitions, with file, record and malformed line counts."""
    files = raw_files.from_table(read_table(spark, data_dir, "raw_files"))
    return crawl.crawl_partitions(files, Workspace.open(spark, workspace))


def register_raw_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[str | None] = ("2019-06-03", None),
    raw_tree: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Crawl raw gzip files into two catalog tables with a typed column for every JSON field.

    If ``raw_tree`` is set (for example, to a workspace with captured events), crawl it once.
    Otherwise, run one crawl per cutoff over the copied files written before it, or over all files
    if the cutoff is None. Return the tables' columns as of each crawl.
    """
    ws = Workspace.open(spark, workspace)
    raw_root = Folder(spark, raw_tree) if raw_tree else ws.root / "imported"

    def crawl_table(event_type: EventType, crawl_no: int) -> DataFrame:
        table = CrawledTable(ws, event_type)
        table.crawl(raw_root)
        return materialize(
            table.describe().select(lit(crawl_no).alias("crawl_no"), "*")
        )

    reports = []
    for crawl_no, cutoff in enumerate([None] if raw_tree else cutoffs, start=1):
        if not raw_tree:
            files = read_table(spark, data_dir, "raw_files")
            raw_files.write_raw_files(
                files.filter(col("written_at") < cutoff) if cutoff else files, raw_root
            )
        crawl_tasks = (
            partial(crawl_table, event_type, crawl_no) for event_type in EVENT_TYPES
        )
        reports += run_concurrently(spark, *crawl_tasks)
    return union_by_name(reports)


def scan_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query raw files in place, returning fields as strings, including those the lake drops."""
    lines = raw_files.from_table(read_table(spark, data_dir, "raw_files")).lines
    records = events.parse_json_lines(lines).filter(col("record").isNotNull())
    return raw_files.with_path_columns(records).select(
        "event_type",
        *events.extract_event_fields(CLICKS),
        events.other_members().alias("other_members"),
        *ARRIVAL_PARTITIONS,
        "object_key",
    )


def impressions_etl(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    raw_table: str = IMPRESSIONS.raw_table,
    target_table: str = IMPRESSIONS.name,
    workspace: str | None = None,
) -> DataFrame:
    """Load each raw impression file once into the typed lake table and return the table."""
    ws = Workspace.open(spark, workspace, database)
    return _run_etl(ws, data_dir, IMPRESSIONS, raw_table, target_table)


def clicks_etl(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    raw_table: str = CLICKS.raw_table,
    target_table: str = CLICKS.name,
    workspace: str | None = None,
) -> DataFrame:
    """Load each raw click file once into the typed lake table and return the table."""
    ws = Workspace.open(spark, workspace, database)
    return _run_etl(ws, data_dir, CLICKS, raw_table, target_table)


def raw_files_to_lake(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Write the copied raw files to a directory tree as gzip, then load them into the lake."""
    ws = Workspace.open(spark, workspace)
    raw_root = ws.root / "imported"
    raw_files.write_raw_files(read_table(spark, data_dir, "raw_files"), raw_root)

    def load_table(event_type: EventType) -> DataFrame:
        etl.load_raw_files(
            raw_files.from_folder(raw_root, event_type),
            event_type,
            ws,
            source="imported",
        )
        return ws.lake(event_type.name).read()

    lake_events = union_events(
        *run_concurrently(
            spark, *(partial(load_table, event_type) for event_type in EVENT_TYPES)
        )
    )
    return lake_events.select("event_type", *CLICKS.members, *LAKE_PARTITIONS)


def incremental_file_etl(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[str | None] = ("2019-06-03", None, None),
    workspace: str | None = None,
) -> DataFrame:
    """Load raw files incrementally and report how many rows each run added to the lake.

    Each run loads the unprocessed files written before its cutoff, or all of them if it is None.
    """
    ws = Workspace.open(spark, workspace)
    files = read_table(spark, data_dir, "raw_files")

    def load_incrementally(event_type: EventType) -> list[DataFrame]:
        lake_table, reports = ws.lake(event_type.name), []
        count_before = 0 if lake_table.is_empty() else lake_table.read().count()
        for run_no, cutoff in enumerate(cutoffs, start=1):
            eligible_files = (
                files.filter(col("written_at") < cutoff) if cutoff else files
            )
            etl.load_raw_files(
                raw_files.from_table(eligible_files, event_type),
                event_type,
                ws,
                source="imported",
            )
            count_after = lake_table.read().count()
            reports.append(
                spark.sql(
                    _RUN_REPORT_SQL,
                    [run_no, event_type.name, count_after - count_before, count_after],
                )
            )
            count_before = count_after
        return reports

    reports = run_concurrently(
        spark, *(partial(load_incrementally, event_type) for event_type in EVENT_TYPES)
    )
    return write_edition(
        union_by_name(chain(*reports)).coalesce(1), ws.output("load_reports")
    )


def register_lake_partitions(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: str = RUN_DAY,
    database: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Register the three lake tables and summarize their partitions through the catalog."""
    ws = Workspace.open(spark, workspace, database)
    load_lake(ws, data_dir, run_day)
    time_columns = {
        "impressions": "occurred_at",
        "clicks": "occurred_at",
        "advertising": "impression_at",
    }
    lake_rows = union_by_name(
        ws.table(name).select(
            lit(name).alias("table_name"),
            *LAKE_PARTITIONS,
            col(time_column).alias("at"),
        )
        for name, time_column in time_columns.items()
    )
    return lake_rows.groupBy("table_name", *LAKE_PARTITIONS).agg(
        count("*").alias("row_count"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
    )


def publish_open_lake(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: str = RUN_DAY,
    workspace: str | None = None,
) -> DataFrame:
    """Publish the three lake tables and describe the physical schema that query engines see."""
    ws = Workspace.open(spark, workspace)
    load_lake(ws, data_dir, run_day)
    return union_by_name(describe_files(ws.lake(name).folder) for name in LAKE_SCHEMAS)


def compact_event_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    target_file_bytes: int = compaction.TARGET_FILE_BYTES,
    workspace: str | None = None,
) -> DataFrame:
    """Load new raw files, then compact the small files in each lake partition."""
    ws = Workspace.open(spark, workspace)

    def compact_table(event_type: EventType) -> DataFrame:
        load_lake(ws, data_dir, RUN_DAY, [event_type.name])
        report = compaction.compact_events(ws.lake(event_type.name), target_file_bytes)
        ws.register_lake(event_type.name)
        return report

    return union_by_name(
        run_concurrently(
            spark, *(partial(compact_table, event_type) for event_type in EVENT_TYPES)
        )
    )


def extract_advertising(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: str = RUN_DAY,
    replace: bool = False,
    workspace: str | None = None,
) -> DataFrame:
    """Append every impression with its click timestamps to the run month's partition."""
    table = Workspace.open(spark, workspace).lake("advertising")
    advertising.extract(
        *read_parsed_events(spark, data_dir), table, get_run_day(run_day), replace
    )
    return table.read()


def rebuild_advertising_partitions(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str | None = RUN_DAY[:7],
    workspace: str | None = None,
) -> DataFrame:
    """Partition advertising rows by impression month and summarize the table by day.

    The target table, ``advertising_by_month``, is built in full if empty. The partition for
    ``month`` (``yyyy-MM``) is then rebuilt. If no month is given, all partitions are rebuilt.
    """
    ws = Workspace.open(spark, workspace)
    table = advertising.get_event_month_table(ws)
    if not month or table.is_empty():
        advertising.rebuild(*read_parsed_events(spark, data_dir), ws)
    if month:
        date_range = RunDateRange.of_month(month)
        advertising.rebuild(
            *read_parsed_events(spark, data_dir, shown_on=date_range),
            ws,
            date_range.first,
        )
    impression_date = to_date("impression_at").alias("impression_date")
    grouped_by_day = table.read().groupBy(*LAKE_PARTITIONS, impression_date)
    return grouped_by_day.agg(
        count("*").alias("row_count"),
        count("click_at").alias("clicked_rows"),
        count_distinct("ad_id").alias("ads"),
    )


def deduplicate_impressions(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Deduplicate impressions and write the earliest arrival of each with its occurrence count."""
    deduplicated = first_arrivals(
        with_event_time(read_table(spark, data_dir, "raw_impressions"))
    )
    output_df = deduplicated.withColumns(
        {"year": year("arrived_at"), "month": F.month("arrived_at")}
    )
    folder = Workspace.open(spark, workspace).output("unique_impressions")
    return write_edition(output_df, folder, LAKE_PARTITIONS).drop(*LAKE_PARTITIONS)


def distribute_by_ad(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Write impressions and clicks co-bucketed by ad, then summarize each ad from those tables."""
    ws = Workspace.open(spark, workspace)
    return distribution.write_bucketed_events(
        *read_parsed_events(spark, data_dir), ws
    ).ad_summary()


def adhoc_lake_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = LAYER_TOTALS_STATEMENT,
    parameters: Mapping | Sequence | None = None,
    run_day: str = RUN_DAY,
    workspace: str | None = None,
) -> DataFrame:
    """Run a read-only SQL statement with bound parameters over the raw, lake and traffic tables.

    New raw files are first loaded into any referenced event tables. Extracts are not rewritten.
    """
    ws = Workspace.open(spark, workspace)
    if parameters is None:
        parameters = {"first_day": FIRST_DAY, "last_day": LAST_DAY}
    for name in (IMPRESSIONS.raw_table, CLICKS.raw_table, "ad_traffic"):
        register_table(spark, data_dir, name, ws.database)
    tokens = re.findall(r"\w+", f"{statement} {parameters}".lower())
    load_lake(ws, data_dir, run_day, LAKE_SCHEMAS.keys() & tokens)
    return adhoc.run_query(ws, statement, parameters)


def _run_etl(
    ws: Workspace,
    data_dir: str,
    event_type: EventType,
    raw_table: str,
    target_table: str,
) -> DataFrame:
    """Load the raw table in two passes; the second picks up files that landed during the first."""
    ws.register_lake(target_table, like=event_type.name)
    register_table(ws.spark, data_dir, event_type.raw_table, ws.database, raw_table)
    for _ in range(2):
        etl.load_raw_table(ws.spark, ws.database, raw_table, target_table)
    return ws.table(target_table)
