"""DuckDB reference queries for the plans, written for clarity rather than performance.

The tests compare each plan against the SQL file of the same name. Each query expects the input
tables as views and may use the CTEs defined in ``_shared.sql``.
"""

from importlib.resources import files


def get_plan_sql(plan_name: str) -> str:
    """Return a plan's reference query, including the shared CTEs."""
    return with_shared_ctes(_read_sql_file(plan_name))


def with_shared_ctes(query: str) -> str:
    return f"{_read_sql_file('_shared')}\nSELECT * FROM (\n{query}\n)"


def list_sql_plans() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        n.removesuffix(".sql") for n in filenames if n.endswith(".sql") and n[0] != "_"
    )


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
