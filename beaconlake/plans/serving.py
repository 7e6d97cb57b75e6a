"""Batch serving of customer traffic requests.

Given a ``workspace``, a plan reads the table written there by the nightly loads. Otherwise it
falls back to the ``ad_traffic`` input table.
"""

from pyspark.sql import DataFrame, SparkSession

from beaconlake.operators import serving
from beaconlake.plans._inputs import RUN_DAY, read_served_traffic
from beaconlake.plans.traffic import load_ad_traffic
from beaconlake.sources.tables import read_documents


def serve_ad_traffic(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Return a page of daily ad traffic and the next page token for each request, or reject it."""
    requests = read_documents(spark, data_dir, "traffic_requests")
    return serving.serve_requests(
        requests, read_served_traffic(spark, data_dir, workspace)
    )


def serve_nightly_traffic(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: str = RUN_DAY,
    workspace: str | None = None,
) -> DataFrame:
    """Load one day's traffic, then serve every request from the resulting table."""
    stored_traffic = load_ad_traffic(
        spark, data_dir, run_day=run_day, workspace=workspace
    )
    responses = serving.serve_requests(
        read_documents(spark, data_dir, "traffic_requests"), stored_traffic
    )
    return responses.select("request_id", "status", "days", "next_page")


def traffic_response_bodies(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Build the JSON response body for each request, as specified by the public API."""
    return serving.build_response_bodies(
        serve_ad_traffic(spark, data_dir, workspace=workspace)
    )


def validate_traffic_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requests per the API spec; report the first invalid parameter or apply defaults."""
    return serving.validate_requests(
        read_documents(spark, data_dir, "traffic_requests")
    )


def ad_traffic_range_totals(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Compute served traffic totals and clickthrough rate for each request's ad and date range."""
    requests = read_documents(spark, data_dir, "traffic_requests")
    return serving.compute_range_totals(
        requests, read_served_traffic(spark, data_dir, workspace)
    )


def ad_traffic_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    page_size: int = serving.PAGE_SIZE,
    workspace: str | None = None,
) -> DataFrame:
    """Export each ad's traffic history, paginated as a client would receive it."""
    return serving.export_pages(
        read_served_traffic(spark, data_dir, workspace), page_size
    )
