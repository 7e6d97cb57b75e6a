"""Storage layout for job tables, quarantined records and checkpoints."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from beaconlake.folders import Folder, create_scratch_folder
from beaconlake.schemas import LAKE_SCHEMAS, TRAFFIC_KEYS, TRAFFIC_SCHEMA
from beaconlake.session import configure_session
from beaconlake.sinks import catalog
from beaconlake.sinks.keyed import KeyedTable, TimePartitioning
from beaconlake.sinks.lake import LakeTable, restore_exact_timestamps


@dataclass(frozen=True)
class Workspace:
    """The directory tree and catalog database for one deployment.

    Jobs restarted with the same workspace resume where they left off.
    """

    root: Folder
    database_name: str

    @classmethod
    def open(
        cls, spark: SparkSession, path: str | None = None, database: str | None = None
    ) -> Workspace:
        """Open the workspace at ``path`` or, by default, a new one in the shared folder."""
        root = (
            Folder(spark, str(path)) if path else create_scratch_folder(spark)
        ).qualified()
        configure_session(spark)
        digest = hashlib.sha256(root.path.encode()).hexdigest()[:16]
        return cls(root, database or f"beaconlake_{digest}")

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    @cached_property
    def database(self) -> str:
        """The database name. The database is created on first access."""
        catalog.create_database(self.database_name, self.root / "catalog")
        return self.database_name

    def table_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def table(self, name: str) -> DataFrame:
        """Read a table in this workspace's database through the catalog."""
        return restore_exact_timestamps(self.spark.table(self.table_name(name)))

    def lake(self, name: str, like: str | None = None) -> LakeTable:
        """Return the ``impressions``, ``clicks`` or ``advertising`` lake table.

        For any other table name, ``like`` selects which of those schemas to use.
        """
        return LakeTable(self.root / "lake" / name, LAKE_SCHEMAS[like or name])

    def register_lake(self, name: str, like: str | None = None) -> None:
        """Create or refresh a lake table's catalog entry."""
        self.lake(name, like).register(self.table_name(name))

    def traffic(self) -> KeyedTable:
        """Return the customer-facing serving table of daily traffic per ad."""
        folder = self.output("ad_traffic")
        return KeyedTable(
            folder, TRAFFIC_SCHEMA, TRAFFIC_KEYS, periods=TimePartitioning("day")
        )

    def output(self, name: str) -> Folder:
        return self.root / "tables" / name

    def quarantine(self, name: str) -> Folder:
        return self.root / "quarantine" / name

    def checkpoint(self, name: str) -> Folder:
        return self.root / "checkpoints" / name
