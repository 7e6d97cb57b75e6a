"""Tests for the strict parsers. The malformed inputs are synthetic."""

import base64
from datetime import date, datetime

from pyspark.sql.functions import lit

from beaconlake.functions import formats, page_tokens
from beaconlake.functions.times import period_start
from tests.comparison import evaluate_column_function
from tests.inputs import uuid_of


def assert_parse_results(spark, parser, valid_cases, invalid_inputs):
    expected = valid_cases | dict.fromkeys([*invalid_inputs, "", None])
    assert evaluate_column_function(spark, parser, expected) == expected


def test_timestamps(spark):
    valid_cases = {
        "2019-06-06 00:00:00": datetime(2019, 6, 6),
        "2020-02-29 23:59:59.999": datetime(2020, 2, 29, 23, 59, 59, 999000),
        "1969-12-31 23:59:59.001": datetime(1969, 12, 31, 23, 59, 59, 1000),
    }
    invalid_inputs = [
        "2019-02-29 10:00:00",
        "2019-06-06 24:00:00",
        "2019-06-06 23:59:60",
        "0000-01-01 00:00:00",
        "2019-06-06T10:00:00",
        "2019-06-06 10:00:00Z",
        "2019-06-06 10:00:00.1",
        "2019-06-06 10:00:00.123456",
        "2019-06-06 10:00:00\n",
        " 2019-06-06 10:00:00",
        "2019-6-6 10:00:00",
        "２０１９-06-06 10:00:00",
        "2019-06-06",
    ]
    assert_parse_results(spark, formats.strict_timestamp, valid_cases, invalid_inputs)


def test_dates(spark):
    invalid_inputs = [
        "2019-06-31",
        "2019-6-06",
        "2019-06-06 ",
        "2019-06-06 00:00:00",
        "20190606",
    ]
    assert_parse_results(
        spark, formats.strict_date, {"2019-06-30": date(2019, 6, 30)}, invalid_inputs
    )


def test_integers(spark):
    valid_cases = {
        "+7": 7,
        "007": 7,
        "-1": -1,
        str(2**63 - 1): 2**63 - 1,
        "0" * 30 + "1": 1,
    }
    assert_parse_results(
        spark,
        formats.strict_integer,
        valid_cases,
        [str(2**63), "1.0", "1e2", " 1", "+", "٣"],
    )


def test_partition_numbers(spark):
    assert_parse_results(
        spark,
        formats.partition_number,
        {"06": 6, "6": 6, "2019": 2019},
        ["02019", "+6", "6 "],
    )


def test_uuids(spark):
    uuid = uuid_of("a")
    invalid_inputs = [
        uuid[:-1],
        f"{uuid}\n",
        f"{{{uuid}}}",
        uuid.replace("-", ""),
        f"g{uuid[1:]}",
    ]
    assert_parse_results(
        spark, formats.canonical_uuid, {uuid: uuid, uuid.upper(): uuid}, invalid_inputs
    )


def test_page_tokens(spark):
    def make_token(text):
        return base64.b64encode(text.encode()).decode()

    valid_payload = '{"day":{"S":"2019-06-06"}}'
    valid_cases = {
        make_token(valid_payload): "2019-06-06",
        make_token('{"day": {"S": ""}}\n'): "",
    }
    invalid_inputs = [
        make_token(valid_payload).rstrip("="),
        make_token(valid_payload) + "\n",
        make_token(valid_payload + "x"),
        make_token('{"day":{"S":20190606}}'),
        make_token('{"day":"{\\"S\\":\\"2019-06-06\\"}"}'),
        make_token('{"Day":{"S":"2019-06-06"}}'),
        "not base64!",
        "A===",
    ]
    assert_parse_results(spark, page_tokens.token_day, valid_cases, invalid_inputs)


def test_long_token_round_trips_without_line_breaks(spark):
    ad_id = uuid_of("a")
    token = evaluate_column_function(
        spark, lambda day: page_tokens.encode_token(lit(ad_id), day), ["d"]
    )["d"]
    payload = base64.b64decode(token, validate=True).decode()
    assert payload == f'{{"ad_id":{{"S":"{ad_id}"}},"day":{{"S":"d"}}}}'
    assert evaluate_column_function(spark, page_tokens.token_day, [token]) == {
        token: "d"
    }


def test_period_start_rounds_down_pre_epoch_timestamps(spark):
    expected = {"1969-12-31 23:59:30": datetime(1969, 12, 31, 23, 59)}
    assert (
        evaluate_column_function(
            spark, lambda col: period_start(col.cast("timestamp"), 60), expected
        )
        == expected
    )
