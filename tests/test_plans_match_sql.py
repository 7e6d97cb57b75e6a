"""Test that every plan with a deterministic result matches its reference SQL in DuckDB."""

import math
import shutil

import pytest

from beaconlake.cli import get_all_plans
from beaconlake.plans import sql
from beaconlake.schemas import INPUT_SCHEMAS
from tests.comparison import assert_matches_sql
from tests.inputs import InputTables
from tests.odd_rows import add_edge_case_rows

PLANS = get_all_plans()
ALWAYS_REPORTED = {"daily_batch_run": 10, "incremental_file_etl": 6}


@pytest.fixture(scope="module")
def odd_data(small_data, tmp_path_factory):
    """Return the path to a copy of the small dataset with edge-case rows added."""
    tables = InputTables(tmp_path_factory.mktemp("odd"))
    for name in INPUT_SCHEMAS:
        shutil.copy(f"{small_data}/{name}.parquet", f"{tables.path}/{name}.parquet")
    add_edge_case_rows(tables)
    return tables.path


@pytest.mark.parametrize("name", sql.list_sql_plans())
def test_plan_matches_reference_sql(spark, odd_data, name):
    assert_matches_sql(PLANS[name](spark, odd_data), sql.get_plan_sql(name), odd_data)


@pytest.mark.parametrize("name", sorted(set(PLANS) - set(sql.list_sql_plans())))
def test_plan_without_reference_sql_handles_edge_case_rows(spark, odd_data, name):
    rows = PLANS[name](spark, odd_data).toArrow().to_pylist()
    float_values = [
        value for row in rows for value in row.values() if isinstance(value, float)
    ]
    assert rows and all(map(math.isfinite, float_values))


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_tables(spark, tables, name):
    assert len(PLANS[name](spark, tables.path).collect()) == ALWAYS_REPORTED.get(
        name, 0
    )
