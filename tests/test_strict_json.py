"""Compare strict_json with Python's JSON parser on synthetic, deliberately corrupted input."""

import json
import random

import pytest
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    transform,
    transform_keys,
    transform_values,
)

from beaconlake.functions import strict_json
from tests.comparison import evaluate_column_function

INVALID = object()
JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}
DOCUMENTS = [
    {"a": "x", "b": 12, "c": [True, None], "d": {"e": -1.5e3}},
    {"a": 'say " "', "b": "back\\", "c": '\\"', "": " ", " a": "é\n😀"},
    {"a": [{"b": "1"}, {"b": 1}, {}], "c": []},
    {"a": [{"b": "{}"}, 5, "{}", [{"b": "c"}], None], "end": "[]"},
]
EDGE_CASES = [
    "",
    "null",
    '"{}"',
    "[{}]",
    "{} {}",
    "{},{}",
    "{}]}",
    '{},{"end":[]}',
    '{},{"end":[]}]}',
    '{}],"values":[{}',
    '1,"{\\"end\\":[]}"',
    "{'a': 'b'}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": 1,}',
    '{"a": "\t"}',
    '{"a": "\\x"}',
    '{"a": 1} // note',
    ' \t\r\n{"a": 1}\r\n',
    "\N{BYTE ORDER MARK}{}",
]


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return INVALID


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    samples = [*EDGE_CASES, *map(json.dumps, DOCUMENTS)]
    for _ in range(3000):
        text = json.dumps(rng.choice(DOCUMENTS), ensure_ascii=False)
        position = rng.randrange(len(text))
        noise = rng.choice([*'"\\{}[],: 0', ""])
        samples.append(text[:position] + noise + text[position + rng.randrange(2) :])
    return samples


@pytest.fixture(autouse=True)
def repeated_names_as_in_python(configure):
    configure("spark.sql.mapKeyDedupPolicy", "LAST_WIN")


def map_json_values(json_object, value_fn):
    members = transform_keys(json_object, lambda key, _: strict_json.string(key))
    return transform_values(members, lambda _, value: value_fn(value))


def test_is_json_matches_python_parser(spark, texts):
    expected = {text: parse_strict_json(text) is not INVALID for text in texts}
    assert evaluate_column_function(spark, strict_json.is_json, texts) == expected


def test_parse_object_preserves_keys_types_and_strings(spark, texts):
    def parse(text):
        return map_json_values(
            strict_json.parse_object(text),
            lambda value: array(strict_json.kind(value), strict_json.string(value)),
        )

    def build_expected(document):
        if not isinstance(document, dict):
            return None
        return {
            key: [
                JSON_TYPE_NAMES.get(type(value)),
                value if isinstance(value, str) else None,
            ]
            for key, value in document.items()
        }

    assert evaluate_column_function(spark, parse, texts) == {
        text: build_expected(parse_strict_json(text)) for text in texts
    }


def test_parse_batches_only_parses_arrays_of_objects(spark, texts):
    def parse(text):
        return map_json_values(
            strict_json.parse_batches(text),
            lambda batch: transform(
                batch, lambda item: map_json_values(item, strict_json.string)
            ),
        )

    def build_expected(value, nested_types=(dict, list, dict, str)):
        if not isinstance(value, nested_types[0]):
            return None
        if isinstance(value, dict):
            return {
                key: build_expected(member, nested_types[1:])
                for key, member in value.items()
            }
        return (
            [build_expected(item, nested_types[1:]) for item in value]
            if isinstance(value, list)
            else value
        )

    assert evaluate_column_function(spark, parse, texts) == {
        text: build_expected(parse_strict_json(text)) for text in texts
    }


@pytest.mark.parametrize(
    "reader, expected",
    [
        (
            strict_json.string_or_integer,
            {"-12": "-12", "9" * 40: "9" * 40, '"1.0"': "1.0"}
            | dict.fromkeys(["1.0", "1e2", "{}"]),
        ),
        (
            strict_json.number,
            {"3": 3.0, "0.1": 0.1, "-2E-7": -2e-7, "1e999": float("inf")}
            | dict.fromkeys(['"3"', "true"]),
        ),
        (
            strict_json.as_text,
            {
                '" a"': " a",
                "null": None,
                '{"b": [1, " c\\" d"]}': '{"b":[1," c\\" d"]}',
            },
        ),
    ],
)
def test_scalar_readers(spark, reader, expected):
    def parse(value):
        document = strict_json.parse_object(concat(lit('{"a":'), value, lit("}")))
        return reader(strict_json.get_member(document, "a"))

    assert evaluate_column_function(spark, parse, expected) == expected
