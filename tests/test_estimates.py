"""Tests that compare sketch- and sample-based estimates with exact results."""

import math

from beaconlake.operators.estimates import LATENCY_METRICS
from beaconlake.plans import estimates
from beaconlake.sinks.batches import latest_version_folder
from beaconlake.sources.tables import read_table
from tests.comparison import assert_same_rows, query_duckdb
from tests.inputs import make_timestamp, make_event


def assert_estimates_close(actual, expected):
    """Assert each row's first count is exact and the rest are within the larger of 5% and 2."""
    actual = {key: counts for key, *counts in actual.collect()}
    assert set(actual) == {row[0] for row in expected}
    for key, row_count, *distinct_counts in expected:
        assert actual[key][0] == row_count
        for estimate, exact_count in zip(actual[key][1:], distinct_counts, strict=True):
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_daily_distincts(spark, medium_data):
    query = """
        SELECT coalesce(day, 'all'), count(*), count(DISTINCT ad_id), count(DISTINCT impression_id)
        FROM (SELECT *, arrived_at::DATE::VARCHAR AS day FROM raw_impressions) GROUP BY ROLLUP (day)
    """
    assert_estimates_close(
        estimates.approx_daily_distincts(spark, medium_data),
        query_duckdb(medium_data, query),
    )


def test_distinct_counts_include_empty_ids_and_exclude_nulls(spark, tables):
    tables.add("raw_impressions", make_event(None, "", make_timestamp("10:00")))
    distinct_counts_df = estimates.approx_daily_distincts(spark, tables.path)
    assert_same_rows(distinct_counts_df, [("2019-06-06", 1, 1, 0), ("all", 1, 1, 0)])


def test_rolling_active_ads(spark, medium_data):
    query = """
        SELECT today::VARCHAR, count(*) FILTER (on_date = today),
               count(DISTINCT ad_id) FILTER (on_date > today - 7), count(DISTINCT ad_id)
        FROM (SELECT DISTINCT on_date AS today FROM dated_traffic)
        JOIN dated_traffic ON on_date BETWEEN today - 27 AND today GROUP BY today
    """
    assert_estimates_close(
        estimates.approx_rolling_active_ads(spark, medium_data),
        query_duckdb(medium_data, query),
    )


def test_p95_latencies_are_within_rank_error(spark, medium_data):
    query = f"""
        SELECT namespace, metric_name, coalesce(resource, ''), sampled_at::DATE AS day,
               list(value ORDER BY value)
        FROM finite_samples WHERE metric_name IN {LATENCY_METRICS}
        GROUP BY namespace, metric_name, day, ROLLUP (resource)
    """
    values_by_group = {
        tuple(key): values for *key, values in query_duckdb(medium_data, query)
    }
    rows = estimates.approx_latency_p95(spark, medium_data).collect()
    assert len(rows) == len(values_by_group)
    for level, *key, sample_count, p95 in rows:
        values = values_by_group[tuple(key)]
        assert (level, sample_count) == ("resource" if key[2] else "fleet", len(values))
        min_rank = max(1, math.floor(0.94 * sample_count))
        max_rank = min(sample_count, math.ceil(0.96 * sample_count) + 1)
        assert values[min_rank - 1] <= p95 <= values[max_rank - 1]


def test_sample_is_unbiased_and_retains_clicks_of_sampled_impressions(
    spark, medium_data, workspace
):
    query = """
        SELECT day, count(*), avg(((ad_id, impression_id) IN (
                   SELECT (ad_id, impression_id) FROM raw_clicks) IS TRUE)::INTEGER)
        FROM (SELECT ad_id, impression_id, min(arrived_at)::DATE AS day FROM raw_impressions
              WHERE ad_id IS NOT NULL AND impression_id IS NOT NULL GROUP BY ALL)
        GROUP BY day
    """
    result_df = estimates.sampled_clickthrough(
        spark, medium_data, workspace=workspace.root.path
    )
    row_pairs = zip(
        sorted(result_df.collect()),
        sorted(query_duckdb(medium_data, query)),
        strict=True,
    )
    for row, (day, population_size, exact_rate) in row_pairs:
        assert (row.arrival_date, row.units) == (day, population_size)
        assert (
            abs(row.sampled - population_size / 10)
            <= 2 * math.sqrt(population_size) + 2
        )
        assert abs(row.clickthrough_rate - exact_rate) <= 2.5 / math.sqrt(row.sampled)

    def read_output(name):
        return spark.read.parquet(latest_version_folder(workspace.output(name)).path)

    def filter_to_sample(clicks_df):
        return clicks_df.join(
            read_output("sampled_impressions"), ["ad_id", "impression_id"], "left_semi"
        )

    all_clicks_df = read_table(spark, medium_data, "raw_clicks")
    assert_same_rows(
        filter_to_sample(read_output("sampled_clicks")), filter_to_sample(all_clicks_df)
    )
