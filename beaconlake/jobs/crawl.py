"""Crawlers that discover the schema and partitions of the raw files.

Crawls are incremental: each parses only new files and merges the results into a metadata table.
Entries are never removed from that table, even if their source files are deleted.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    lit,
    when,
)

from beaconlake.functions import strict_json
from beaconlake.operators.events import (
    is_malformed_line,
    union_by_name,
    parse_json_lines,
)
from beaconlake.schemas import ARRIVAL_PARTITIONS, string_columns_ddl
from beaconlake.sinks.batches import write_edition
from beaconlake.sinks.keyed import KeyedTable
from beaconlake.sources.ledger import FileLedger
from beaconlake.sources.raw_files import RawFiles, with_path_columns
from beaconlake.workspace import Workspace

_LOG = logging.getLogger(__name__)
_JSON_TYPES = ("array", "boolean", "number", "object", "string")


def crawl_columns(files: RawFiles, workspace: Workspace) -> DataFrame:
    """Update and return each raw table's columns and their observed JSON types."""
    type_flags = [f"has_{name}" for name in _JSON_TYPES]
    columns_table = KeyedTable(
        workspace.output("raw_columns"),
        "table_name string, column_name string, records bigint, first_written_at timestamp, "
        + ", ".join(f"{flag} boolean" for flag in type_flags),
        ("table_name", "column_name"),
        {
            "records": F.sum,
            "first_written_at": F.min,
            **dict.fromkeys(type_flags, bool_or),
        },
    )
    _crawl(files.listing, files.lines, _profile_columns_per_file, columns_table)
    json_types = concat_ws(
        ",", *(when(col(f"has_{name}"), name) for name in _JSON_TYPES)
    )
    return columns_table.read().select(
        "table_name",
        "column_name",
        json_types.alias("json_types"),
        "records",
        "first_written_at",
    )


def crawl_partitions(files: RawFiles, workspace: Workspace) -> DataFrame:
    """Update and return each raw table's hourly partitions and their statistics."""
    keys = ("table_name", *ARRIVAL_PARTITIONS)
    partitions_table = KeyedTable(
        workspace.output("raw_partitions"),
        f"{string_columns_ddl(*keys)}, files bigint, records bigint, bad_lines bigint, "
        "last_written_at timestamp",
        keys,
        {
            "files": F.sum,
            "records": F.sum,
            "bad_lines": F.sum,
            "last_written_at": F.max,
        },
    )
    # Union in the listing (one row per file, with a null line) so empty files are counted too.
    _crawl(
        files.listing,
        union_by_name([files.lines, files.listing]),
        _count_lines_per_file,
        partitions_table,
    )
    return partitions_table.read()


def _crawl(
    listing: DataFrame,
    lines: DataFrame,
    profile_fn: Callable[[DataFrame], DataFrame],
    metadata_table: KeyedTable,
) -> None:
    """Profile new files and upsert the results, using one merge rule across files and crawls."""

    def upsert_stats(new_lines: DataFrame, crawl_id: int) -> None:
        file_stats_df = with_path_columns(profile_fn(parse_json_lines(new_lines)))
        labeled_df = file_stats_df.withColumn(
            "table_name", concat(lit("raw_"), "event_type")
        )
        agg_exprs = (
            agg_fn(name).alias(name) for name, agg_fn in metadata_table.merge.items()
        )
        metadata_table.upsert(
            labeled_df.groupBy(*metadata_table.keys).agg(*agg_exprs), crawl_id
        )

    ledger = FileLedger(metadata_table.folder / "_ledger")
    if metadata_table.exists():
        missing_files_df = ledger.files().join(listing, "object_key", "left_anti")
        log_folder = metadata_table.folder / "_vanished"
        if count := write_edition(missing_files_df, log_folder).count():
            _LOG.warning(
                "%d crawled files have vanished; they are listed in %s",
                count,
                log_folder.path,
            )
    ledger.load_new(listing, lines, upsert_stats)


def _profile_columns_per_file(lines: DataFrame) -> DataFrame:
    fields_df = lines.select("*", explode("record").alias("name", "value")).withColumns(
        {
            "column_name": strict_json.string(col("name")),
            "json_type": strict_json.kind(col("value")),
        }
    )
    return fields_df.groupBy("object_key", "column_name").agg(
        F.count("*").alias("records"),
        F.min("written_at").alias("first_written_at"),
        *(
            bool_or(col("json_type") == name).alias(f"has_{name}")
            for name in _JSON_TYPES
        ),
    )


def _count_lines_per_file(lines: DataFrame) -> DataFrame:
    return lines.groupBy("object_key").agg(
        lit(1).alias("files"),
        F.count("record").alias("records"),
        count_if(is_malformed_line()).alias("bad_lines"),
        F.max("written_at").alias("last_written_at"),
    )
