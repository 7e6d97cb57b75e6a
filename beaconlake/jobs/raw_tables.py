"""Register raw files in the catalog, inferring a typed column for every JSON member.

A crawl parses each new file once and stores its records. The catalog entry is a view over those
records, so schema evolution (a new member or a widened type) only replaces the view. Older records
return null for new columns.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    create_map,
    inline,
    lit,
    map_entries,
    struct,
    transform,
    when,
)

from beaconlake.folders import Folder
from beaconlake.functions import strict_json
from beaconlake.functions.formats import strict_integer
from beaconlake.operators.events import parse_json_lines
from beaconlake.schemas import ARRIVAL_PARTITIONS, EventType, string_columns_ddl
from beaconlake.sinks import catalog
from beaconlake.sinks.batches import BatchTable
from beaconlake.sinks.keyed import KeyedTable
from beaconlake.sources import raw_files
from beaconlake.sources.ledger import FileLedger
from beaconlake.workspace import Workspace

# A column gets the Spark type of the first JSON type listed here that fits all of its values.
_JSON_TO_SPARK_TYPES = {
    "boolean": "boolean",
    "integer": "bigint",
    "number": "double",
    "array": "array<string>",
    "object": "map<string,string>",
    "string": "string",
}
_MEMBERS_SCHEMA = "members array<struct<name: string, kind: string, text: string>>"


@dataclass(frozen=True)
class CrawledTable:
    """The raw table for one event type, in a separate database alongside the workspace's."""

    workspace: Workspace
    kind: EventType

    @property
    def name(self) -> str:
        return f"{self._database}.{self.kind.raw_table}"

    def crawl(self, raw_root: Folder) -> None:
        """Ingest the new files under ``raw_root``, such as the capture landing folder."""
        files = raw_files.from_folder(raw_root, self.kind)
        FileLedger(self._folder / "_ledger").load_new(
            files.listing, files.lines, self._store
        )
        self._name_new_members()
        self._register()

    def describe(self) -> DataFrame:
        """Profile the catalog table: each member's column name, JSON type and non-null counts."""
        df = self.workspace.spark.table(self.name)
        spark_to_json = {
            dtype: json_type for json_type, dtype in _JSON_TO_SPARK_TYPES.items()
        }
        dtypes = dict(df.dtypes)
        column_stats = [
            struct(
                lit(member).alias("member_name"),
                lit(column).alias("column_name"),
                lit(spark_to_json[dtypes[column]]).alias("column_kind"),
                F.count(column).alias("filled"),
            )
            for member, column in self._members.read()
            .select("name", "column_name")
            .collect()
        ]
        stats_schema = f"{string_columns_ddl('member_name', 'column_name', 'column_kind')}, filled bigint"
        hourly_stats = df.groupBy(*ARRIVAL_PARTITIONS).agg(
            F.count("*").alias("rows"),
            array(*column_stats)
            .cast(f"array<struct<{stats_schema}>>")
            .alias("columns"),
        )
        table_name = lit(self.kind.raw_table).alias("table_name")
        return (
            hourly_stats.select(table_name, "rows", inline("columns"))
            .groupBy("table_name", "member_name", "column_name", "column_kind")
            .agg(
                F.sum("rows").alias("table_rows"),
                F.sum("filled").alias("filled_rows"),
                count_if(col("filled") > 0).alias("filled_hours"),
            )
        )

    @property
    def _database(self) -> str:
        return f"{self.workspace.database_name}_crawled"

    @property
    def _folder(self) -> Folder:
        return self.workspace.output(f"crawled_{self.kind.name}")

    @property
    def _records(self) -> BatchTable:
        schema = f"{_MEMBERS_SCHEMA}, {string_columns_ddl(*ARRIVAL_PARTITIONS)}"
        return BatchTable(self._folder / "records", schema)

    @property
    def _members(self) -> KeyedTable:
        """The table that tracks each member's column name and observed JSON types."""
        type_flags = [f"has_{json_type}" for json_type in _JSON_TO_SPARK_TYPES]
        schema = "name string, column_name string, " + ", ".join(
            f"{f} boolean" for f in type_flags
        )
        merge_functions = {"column_name": F.max, **dict.fromkeys(type_flags, bool_or)}
        return KeyedTable(self._folder / "members", schema, ("name",), merge_functions)

    def _store(self, lines: DataFrame, batch_id: int) -> None:
        records = parse_json_lines(lines).filter(col("record").isNotNull())
        members = transform(map_entries("record"), _decode_member).alias("members")
        batch_df = raw_files.with_path_columns(records).select(
            members, *ARRIVAL_PARTITIONS
        )
        self._records.append(
            batch_df.sortWithinPartitions(*ARRIVAL_PARTITIONS), batch_id
        )
        type_flags = (
            bool_or(col("kind") == json_type).alias(f"has_{json_type}")
            for json_type in _JSON_TO_SPARK_TYPES
        )
        observed_types = (
            self._records.read(batch_id)
            .select(inline("members"))
            .groupBy("name")
            .agg(*type_flags)
        )
        self._members.upsert(
            observed_types.withColumn("column_name", lit(None)), batch_id
        )

    def _name_new_members(self) -> None:
        """Assign permanent column names to new members. Already normalized names take priority."""
        members_df = self._members.read()
        members = members_df.collect()
        used_names = {*ARRIVAL_PARTITIONS, *(member.column_name for member in members)}
        map_args = []
        for member in sorted(
            members,
            key=lambda row: (row.name != _normalize_column_name(row.name), row.name),
        ):
            if member.column_name is None:
                column = _find_unused_name(
                    _normalize_column_name(member.name), used_names
                )
                used_names.add(column)
                map_args += [lit(member.name), lit(column)]
        if map_args:
            updates_df = members_df.withColumn(
                "column_name", create_map(*map_args)[col("name")]
            )
            self._members.upsert(updates_df.filter(col("column_name").isNotNull()))

    def _register(self) -> None:
        spark = self.workspace.spark
        records_table = f"{self.name}_records"
        catalog.create_database(self._database, self.workspace.root / "crawled_catalog")
        using_clause = "USING parquet OPTIONS (recursiveFileLookup 'true')"
        catalog.create_table(
            records_table, self._records.folder, self._records.schema, using_clause
        )
        spark.catalog.refreshTable(records_table)
        members = sorted(
            self._members.read().collect(), key=lambda member: member.column_name
        )
        columns = ", ".join([*map(_build_column_sql, members), *ARRIVAL_PARTITIONS])
        view = catalog.quote_identifier(self.name)
        source = catalog.quote_identifier(records_table)
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {source}")


def _decode_member(entry: Column) -> Column:
    value = entry["value"]
    json_type = when(strict_integer(value).isNotNull(), "integer").otherwise(
        strict_json.kind(value)
    )
    return struct(
        strict_json.string(entry["key"]).alias("name"),
        json_type.alias("kind"),
        strict_json.as_text(value).alias("text"),
    )


def _normalize_column_name(member: str) -> str:
    return re.sub("[^a-z0-9]", "_", member.lower()) or "_"


def _find_unused_name(base_name: str, used_names: Collection[str]) -> str:
    candidates = (
        f"{base_name}_{suffix}" if suffix > 1 else base_name for suffix in count(1)
    )
    return next(name for name in candidates if name not in used_names)


def _build_column_sql(member: Row) -> str:
    observed_types = {
        json_type for json_type in _JSON_TO_SPARK_TYPES if member[f"has_{json_type}"]
    }
    if "number" in observed_types:
        observed_types.discard("integer")
    json_type = observed_types.pop() if len(observed_types) == 1 else "string"
    # Member names come from the input files, so hex-encode them to prevent SQL injection.
    name_sql = f"string(X'{member.name.encode().hex()}')"
    value_sql = f"get(members.text, int(array_position(members.name, {name_sql})) - 1)"
    if json_type in ("array", "object"):
        return f"from_json({value_sql}, '{_JSON_TO_SPARK_TYPES[json_type]}') AS `{member.column_name}`"
    if json_type == "number":
        value_sql = f"""replace({value_sql}, '"')"""
    return f"try_cast({value_sql} AS {_JSON_TO_SPARK_TYPES[json_type]}) AS `{member.column_name}`"
