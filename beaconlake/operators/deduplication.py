"""Deduplication of events repeated by retries and reloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from beaconlake.functions.expressions import all_not_null
from beaconlake.operators.advertising import JOIN_KEYS, aggregate_by_impression


def first_arrivals(impressions: DataFrame) -> DataFrame:
    """Deduplicate impressions, keeping the first arrival and the row count in ``copies``.

    Ties are broken by earliest event time. Rows with a null ID can't be deduplicated, so they are
    kept and bypass the shuffle. The rest are aggregated, which combines duplicates map-side.
    """
    sort_key = struct("arrived_at", col("occurred_at").isNull(), "occurred_at")
    earliest = aggregate_by_impression(
        impressions, F.min(sort_key).alias("first"), count("*").alias("copies")
    )
    deduplicated = earliest.select(
        *JOIN_KEYS, "first.occurred_at", "first.arrived_at", "copies"
    )
    null_key_rows = impressions.filter(~all_not_null(*JOIN_KEYS)).withColumn(
        "copies", lit(1)
    )
    return deduplicated.unionByName(null_key_rows.select(*deduplicated.columns))
