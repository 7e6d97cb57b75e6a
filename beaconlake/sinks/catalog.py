"""Catalog DDL helpers. All tables are external, so dropping one does not delete its files."""

from pyspark.sql import SparkSession

from beaconlake.folders import Folder


def quote_identifier(name: str) -> str:
    """Quote and escape each part of a qualified database or table name for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def location_clause(folder: Folder) -> str:
    path = folder.qualified().path.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{path}'"


def create_database(name: str, folder: Folder) -> None:
    folder.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} {location_clause(folder)}"
    )


def create_table(name: str, folder: Folder, schema: str, table_clauses: str) -> None:
    """Create a table at ``folder`` if absent; ``table_clauses`` holds USING and later clauses."""
    folder.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_identifier(name)} ({schema}) {table_clauses} "
        + location_clause(folder.create())
    )


def get_table_location(spark: SparkSession, name: str) -> Folder:
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_identifier(name)}")
    return Folder(
        spark, {row.col_name: row.data_type for row in details.collect()}["Location"]
    )
