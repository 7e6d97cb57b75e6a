"""Ad hoc SQL queries over a workspace's tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from beaconlake.session import clone_session
from beaconlake.workspace import Workspace


def run_query(
    workspace: Workspace, statement: str, parameters: Mapping | Sequence | None = None
) -> DataFrame:
    """Run a read-only query that references the workspace's tables by unqualified name.

    ``parameters`` are bound to ``:name`` or ``?`` markers, never interpolated into the SQL. Spark
    executes commands eagerly, so the statement is first validated as a subquery: anything that
    would modify data or the catalog fails with a parse error before it can run.

    Each query uses an isolated session, so analysts can query several workspaces concurrently and
    the caller's temporary views cannot shadow a table.
    """
    spark = clone_session(workspace.spark)
    query = statement.strip().removesuffix(";")
    spark.catalog.setCurrentDatabase(workspace.database)
    spark.sql(f"SELECT 1 FROM (\n{query}\n)", parameters)
    return spark.sql(query, parameters)
