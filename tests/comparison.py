"""Helpers for comparing Spark results with expected rows and DuckDB results."""

import io
import math
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb

from beaconlake.plans.sql import with_shared_ctes
from beaconlake.schemas import INPUT_SCHEMAS


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            parquet_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{parquet_glob}')"
            )
    return connection


def query_duckdb(data_dir, query):
    """Run a DuckDB query over the input tables and shared CTEs, and return its rows."""
    return connect_duckdb(data_dir).sql(with_shared_ctes(query)).fetchall()


def evaluate_column_function(spark, column_fn, texts):
    """Apply a column function to each text and return a dict mapping inputs to results."""
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(df.text)).collect())


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_matches_sql(result_df, query, data_dir):
    expected = connect_duckdb(data_dir).sql(query)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert that rows match, counting duplicates but ignoring order. Either may be a DataFrame."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


def _sort_rows(rows):
    # Unlike collect(), Arrow can convert timestamps on 0001-01-01.
    rows = rows.toArrow().to_pylist() if hasattr(rows, "toArrow") else rows
    return sorted(map(_normalize_value, rows), key=_sort_key)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _is_close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return type(a) is type(b) and a == b
