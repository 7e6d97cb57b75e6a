"""Serve customer requests for an ad's stored traffic.

The traffic table is keyed by ad and day, so even the busiest ad has one row per calendar day and
its history is safe to sort in one task. Requests per ad are unbounded, so their join is salted.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    get,
    lead,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    to_date,
    to_json,
    transform,
    when,
)

from beaconlake.functions.expressions import (
    array_sum,
    first_matching_label,
    total,
    drop_unparsed_rows,
    with_column_no_pushdown,
)
from beaconlake.functions.formats import canonical_uuid, strict_date, strict_integer
from beaconlake.functions.page_tokens import encode_token, token_day
from beaconlake.operators.reports import stored_clickthrough_rate
from beaconlake.operators.skew import salted_lookup_join
from beaconlake.sizing import prefilter

# The API's documented default and maximum page size, and its HTTP status codes.
PAGE_SIZE = 100
OK, BAD_REQUEST = 200, 400

_UNLIMITED = 2**31 - 2


def query_ad_traffic(
    traffic_df: DataFrame,
    ad_id: str,
    start: date | str,
    end: date | str,
    after_day: str | None = None,
    limit: int = 0,
) -> DataFrame:
    """Return one ad's rows from ``start`` to ``end`` inclusive, ordered by day.

    The filters are pushed down to the scan. ``after_day`` is an exclusive pagination cursor, and
    a positive ``limit`` caps the page size.
    """
    day = col("day")
    filtered_df = traffic_df.filter(
        (col("ad_id") == ad_id.lower()) & day.between(str(start), str(end))
    )
    if after_day is not None:
        filtered_df = filtered_df.filter(day > after_day)
    sorted_df = (
        filtered_df.select("day", "impressions", "clicks").fillna(0).orderBy("day")
    )
    return sorted_df.limit(limit) if limit > 0 else sorted_df


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Validate requests against the API spec: report the first bad parameter or apply defaults."""
    limit = col("page_limit")
    error = first_matching_label(
        [*_parameter_error_conditions(), ("limit", ~limit.between(1, PAGE_SIZE))]
    )
    validated_df = _parse_parameters(requests_df).withColumns(
        {"error": error, "page_limit": coalesce(limit.try_cast("int"), lit(PAGE_SIZE))}
    )
    param_cols = ("ad_id", "start_day", "end_day", "after_day", "page_limit")
    is_valid = col("error").isNull()
    return validated_df.select(
        "request_id",
        "error",
        *(when(is_valid, col(name)).alias(name) for name in param_cols),
    )


def serve_requests(requests_df: DataFrame, traffic_df: DataFrame) -> DataFrame:
    """Build one response per request: a page of days with the next page token, or a 400 status.

    The service is more lenient than the API spec: it accepts any integer limit, and returns the
    whole range if the limit is missing or not positive.
    """
    is_valid = col("valid")
    limit = col("page_limit")
    # Null the start day of invalid requests so they match no traffic but still get a response.
    lookups_df = (
        _parse_parameters(requests_df)
        .withColumn(
            "valid", first_matching_label(_parameter_error_conditions()).isNull()
        )
        .withColumn("start_day", when(is_valid, col("start_day")))
        .select(
            "request_id",
            "valid",
            "ad_id",
            *_range_as_strings(),
            coalesce("after_day", lit("")).alias("after_day"),
            least(when(limit > 0, limit), lit(_UNLIMITED))
            .cast("int")
            .alias("page_limit"),
        )
    )
    # Fetch one row beyond the limit to detect whether there is a next page.
    page_slice = struct(
        "page_no",
        F.slice("days", 1, _capped_array_size("days", limit + 1)).alias("days"),
    )
    page_slices = sort_array(collect_list(when(col("days").isNotNull(), page_slice)))
    results_df = (
        _join_requested_days(lookups_df, requests_df, traffic_df)
        .groupBy("request_id", "valid", "ad_id", "page_limit")
        .agg(flatten(page_slices["days"]).alias("found"))
    )
    day_count = _capped_array_size("found", limit)
    token = encode_token(col("ad_id"), get("found", limit - 1)["day"])
    return results_df.select(
        "request_id",
        when(is_valid, OK).otherwise(BAD_REQUEST).alias("status"),
        when(is_valid, day_count).alias("day_count"),
        when(is_valid, F.slice("found", 1, day_count)).alias("days"),
        when(is_valid, when(size("found") > limit, token).otherwise("")).alias(
            "next_page"
        ),
    )


def build_response_bodies(responses_df: DataFrame) -> DataFrame:
    """Serialize responses to JSON bodies, adding the clickthrough rate to each day."""

    def with_clickthrough_rate(row: Column) -> Column:
        rate = coalesce(
            stored_clickthrough_rate(row["impressions"], row["clicks"]), lit(0.0)
        )
        return row.withField("clickthrough_rate", rate)

    page = struct(
        col("day_count").alias("count"),
        col("next_page").alias("next"),
        transform("days", with_clickthrough_rate).alias("days"),
    )
    body = when(col("status") == OK, to_json(page)).otherwise(
        '{"message":"Bad Request"}'
    )
    return responses_df.select("request_id", "status", body.alias("body"))


def compute_range_totals(requests_df: DataFrame, traffic_df: DataFrame) -> DataFrame:
    """Sum stored traffic over the date range of each request with a valid ad ID and dates."""
    valid_df = drop_unparsed_rows(
        _parse_range(requests_df), "ad_id", "start_day", "end_day"
    )
    lookups_df = valid_df.select(
        "request_id", "ad_id", *_range_as_strings(), lit("").alias("after_day")
    )
    days = col("days")
    totals_df = (
        _join_requested_days(lookups_df, requests_df, traffic_df)
        .groupBy("request_id")
        .agg(
            total(array_size(days)).alias("day_count"),
            *(
                total(array_sum(days[field])).alias(field)
                for field in ("impressions", "clicks")
            ),
        )
    )
    rate = stored_clickthrough_rate(col("impressions"), col("clicks"))
    return totals_df.withColumn("clickthrough_rate", rate)


def export_pages(traffic_df: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return every ad's history as the pages a client would get by following the page tokens."""
    token = encode_token(col("ad_id"), col("last_day"))
    return _paginate(traffic_df, page_size).select(
        "ad_id",
        "page_no",
        size("days").alias("day_count"),
        "days",
        when(col("is_last"), "").otherwise(token).alias("next_page"),
    )


def _paginate(traffic_df: DataFrame, page_size: int) -> DataFrame:
    ad_window = Window.partitionBy("ad_id").orderBy("day")
    numbered_df = traffic_df.fillna(0, ["impressions", "clicks"]).withColumns(
        {
            "page_no": ceil(row_number().over(ad_window) / page_size).cast("int"),
            "is_last": lead("day").over(ad_window).isNull(),
        }
    )
    pages_df = numbered_df.groupBy("ad_id", "page_no").agg(
        sort_array(collect_list(struct("day", "impressions", "clicks"))).alias("days"),
        bool_or("is_last").alias("is_last"),
    )
    bound_indexes = {"first_day": 1, "last_day": -1}
    return pages_df.withColumns(
        {name: element_at("days", i)["day"] for name, i in bound_indexes.items()}
    )


def _join_requested_days(
    lookups_df: DataFrame, requests_df: DataFrame, traffic_df: DataFrame
) -> DataFrame:
    """Join each lookup to the pages overlapping its range, keeping only the requested ``days``.

    Joining pages rather than days limits the fan-out to about four rows per requested year.
    """

    def overlaps_request(first_day: Column, last_day: Column) -> Column:
        meets_lower_bound = (last_day >= col("start_day")) & (
            last_day > col("after_day")
        )
        return meets_lower_bound & (first_day <= col("end_day"))

    ad_ids_df = _parse_range(requests_df).select("ad_id")
    pages_df = _paginate(prefilter(traffic_df, ad_ids_df, ["ad_id"]), PAGE_SIZE).drop(
        "is_last"
    )
    join_condition = overlaps_request(col("first_day"), col("last_day"))
    joined_df = salted_lookup_join(
        lookups_df, pages_df, ["ad_id"], join_condition, sample_from=ad_ids_df
    )
    return joined_df.withColumn(
        "days", F.filter("days", lambda row: overlaps_request(row["day"], row["day"]))
    )


def _parse_range(requests_df: DataFrame) -> DataFrame:
    def parse_date(param_col: str) -> Column:
        text = col(param_col)
        return when(text.isNull(), to_date("requested_at")).otherwise(strict_date(text))

    ad_id = canonical_uuid(col("ad_id"))
    return requests_df.withColumns(
        {
            "ad_id": ad_id,
            "start_day": parse_date("start_param"),
            "end_day": parse_date("end_param"),
        }
    )


def _parse_parameters(requests_df: DataFrame) -> DataFrame:
    """Parse the request parameters into columns. Malformed values become null."""
    parsed_df = _parse_range(requests_df).withColumn(
        "page_limit", strict_integer(col("limit_param"))
    )
    return with_column_no_pushdown(parsed_df, "after_day", token_day(col("page_param")))


def _parameter_error_conditions() -> list[tuple[str, Column]]:
    return [
        ("ad_id", col("ad_id").isNull()),
        ("start", col("start_day").isNull()),
        ("end", col("end_day").isNull()),
        ("page", col("page_param").isNotNull() & col("after_day").isNull()),
        ("limit", col("limit_param").isNotNull() & col("page_limit").isNull()),
    ]


def _range_as_strings() -> list[Column]:
    return [col(name).cast("string").alias(name) for name in ("start_day", "end_day")]


def _capped_array_size(array_col: str, limit: Column) -> Column:
    return least(array_size(array_col), limit)
