"""Test strict parsing of exports and model replies against Python's JSON parser.

All lines and replies, including the corrupted ones, are synthetic.
"""

import json
import random

from pyspark.sql import functions as F

from convolytics.functions.parsing import is_valid_json, parse_timestamp
from convolytics.operators.exports import validate_lines
from convolytics.schemas import CHAT_LOG, TEXT, schema_of
from tests.building import time_at, make_df, make_message
from tests.comparing import assert_same_rows, collect_rows


def make_text_column_df(spark, column_name, texts):
    return make_df(spark, [(text,) for text in texts], schema_of(**{column_name: TEXT}))


def is_strictly_parseable(text):
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


def test_is_valid_json_matches_python_on_fuzzed_documents(spark):
    rng = random.Random(5)
    seeds = [
        '{"a": [1, -2.5e3, null], "b": {"c": "x\\n\\u00e9"}}',
        "true",
        '"s"',
        "0",
        "[]",
    ]
    texts = {
        "",
        " ",
        "NaN",
        "{'a': 1}",
        "1,2",
        '1,"x"]',
        "{} {}",
        "{}]",
        '{"a":1,"a":2}',
        *seeds,
    }
    while len(texts) < 1500:
        text = rng.choice(seeds)
        position = rng.randrange(len(text) + 1)
        noise = rng.choice(["", *'{}[]",:\\ 0e.-\n/x'])
        texts.add(text[:position] + noise + text[position + rng.randrange(2) :])
    result_df = make_text_column_df(spark, "text", texts).withColumn(
        "valid", is_valid_json(F.col("text"))
    )
    assert_same_rows(result_df, [(text, is_strictly_parseable(text)) for text in texts])


def test_parse_timestamp_accepts_only_valid_times_in_expected_format(spark):
    valid = {
        "2024-01-01 01:00:00": time_at(1),
        "2024-01-01T01:00:00.5": time_at(1, seconds=0.5),
    }
    invalid = [
        *(
            "2024-01-01",
            "2024-1-1 01:00:00",
            "2023-02-29 01:00:00",
            "2024-01-01 24:00:00",
        ),
        *("2024-01-01 01:00:60", "2024-01-01 01:00:00Z", "2024-01-01 01:00:00\n"),
        *(
            " 2024-01-01 01:00:00",
            "2024-01-01 01:00:00.1234567",
            "0000-01-01 00:00:00",
            None,
        ),
    ]
    parsed_df = make_text_column_df(spark, "text", [*valid, *invalid]).withColumn(
        "time", parse_timestamp(F.col("text"))
    )
    assert dict(collect_rows(parsed_df)) == valid | dict.fromkeys(invalid)


def test_validate_lines_assigns_first_matching_verdict(spark):
    record = dict(zip(CHAT_LOG.names, make_message(1, time="2024-01-01 01:00:00")))
    line = json.dumps(record)
    expected = {
        line: "accepted",
        '{"msg_id": "first", ' + line[1:]: "accepted",
        json.dumps(
            record | {"msg_id": -(2**63), "price": 1e30, "purchased": 0}
        ): "accepted",
        line + line: "malformed",
        line.replace("0.0", "NaN"): "malformed",
        '{"datetime": "soon", "msg_id": "x"}': "missing_column",
        json.dumps(record | {"datetime": None, "msg_id": "x"}): "bad_time",
        json.dumps(record | {"msg_id": 1.5}): "bad_value",
        json.dumps(record | {"revenue": True}): "bad_value",
        json.dumps(record | {"fan_id": 7}): "bad_value",
    }
    validated_df = validate_lines(make_text_column_df(spark, "line", expected))
    assert dict(collect_rows(validated_df.select("line", "verdict"))) == expected
