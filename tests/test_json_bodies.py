"""Tests for strict JSON body parsing. The malformed bodies are synthetic."""

import pytest

from permitloom.sources.json_bodies import parse_json_body
from tests.helpers import records


def documents(spark, bodies):
    df = spark.createDataFrame([(body,) for body in bodies], "body string")
    parsed_df = parse_json_body(df, "struct<data: array<struct<id: string>>>")
    return [row["document"] for row in records(parsed_df)]


def test_malformed_or_non_object_json_parses_to_null(spark):
    bodies = [
        None,
        "",
        "<html>",
        "null",
        "7",
        '"{}"',
        "[{}]",
        '{"data":[',
        "{'data':[]}",
    ]
    bodies += [
        "{} x",
        "{}{}",
        "{},{}",
        "{},1",
        "{}]",
        "{}}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
    ]
    bodies += [
        '{"id":01}',
        '{"id":1.}',
        '{"id":1e}',
        '{"a":"' + "x" * 21_000_000 + '",}',
    ]
    assert documents(spark, bodies) == [None] * len(bodies)


@pytest.mark.parametrize(
    "value",
    [
        '"' + "x" * 21_000_000 + '"',
        "1" * 1001,
        "[" * 1000 + "]" * 1000,
        '{"' + "k" * 60_000 + '":1}',
    ],
    ids=["text", "number", "nesting", "name"],
)
def test_valid_json_exceeding_parser_limits_raises(spark, value):
    with pytest.raises(Exception, match="beyond the limits of Spark's parser"):
        documents(spark, ['{"data":[],"more":' + value + "}"])


def test_missing_or_mismatched_field_is_null_in_valid_document(spark):
    bodies = [
        "{}",
        ' {"data": null}\n',
        '{"data":"[{}]"}',
        '{"data":{"id":"1"}}',
        '{"Data":[{}]}',
    ]
    assert documents(spark, bodies) == [{"data": None}] * len(bodies)


def test_unexpected_array_elements_do_not_affect_other_elements(spark):
    elements = {
        '{"id":"a\\u00e9\\n"}': "aé\n",
        '{"id":12345678901234567890}': "12345678901234567890",
        '{"id":9876543210.0}': "9876543210.0",
        '{"id" : 1e3 }': "1e3",
        '{"id":' + "1" * 2000 + "}": "1" * 2000,
        '{"id":"\\"id\\":1.0}"}': '"id":1.0}',
        '{"id":true}': "true",
        '{"id":{"a":[1]}}': '{"a":[1]}',
        '{"id":null}': None,
        '{"ID":"x"}': None,
        '"{\\"id\\":\\"x\\"}"': None,
        "3": None,
        '{"id":"first","id":"last"}': "last",
    }
    [document] = documents(spark, ['{"data":[' + ",".join(elements) + "]}"])
    assert [element and element["id"] for element in document["data"]] == list(
        elements.values()
    )
