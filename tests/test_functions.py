"""Test column expressions against Python's standard library. The malformed inputs are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql.functions import col, unix_micros

from tallyweir.functions.json import parse_object
from tallyweir.functions.text import strip
from tallyweir.functions.times import (
    floor_time,
    format_iso,
    from_epoch,
    to_micros,
    parse_iso,
)
from tallyweir.operators.attributes import filter_by_attribute
from tests.rows import event, make_dataframe, collect_sorted_tuples

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def make_single_column_df(spark, values, sql_type="string"):
    return spark.createDataFrame([(value,) for value in values], f"value {sql_type}")


def evaluate(df, expression):
    return [row[0] for row in df.select(expression).collect()]


def test_strip_matches_python_on_unicode_characters(spark):
    texts = [
        f"{chr(code)}a{chr(code)}b{chr(code)}"
        for code in (*range(0x3100), 0xFEFF, 0x1F331)
    ]
    assert evaluate(make_single_column_df(spark, texts), strip(col("value"))) == [
        text.strip() for text in texts
    ]


def test_iso_timestamps_round_trip(spark):
    rng = random.Random(1)
    timestamps = [
        EPOCH
        + timedelta(
            seconds=rng.randint(-6 * 10**10, 25 * 10**10),
            microseconds=rng.choice([0, 1, 999_000]),
        )
        for _ in range(500)
    ]
    zones = (timezone(timedelta(minutes=rng.randint(-1439, 1439))) for _ in timestamps)
    df = make_single_column_df(
        spark,
        [
            ts.astimezone(zone).isoformat()
            for ts, zone in zip(timestamps, zones, strict=True)
        ],
    )
    assert evaluate(df, unix_micros(parse_iso(col("value")))) == [
        to_micros(ts - EPOCH) for ts in timestamps
    ]
    assert evaluate(df, format_iso(parse_iso(col("value")))) == [
        ts.isoformat() for ts in timestamps
    ]


def test_parse_iso_handles_timestamp_range_boundaries(spark):
    expected = {
        "0001-01-01T00:00:00Z": "0001-01-01T00:00:00+00:00",
        "9999-12-31T23:59:59." + "9" * 30: "9999-12-31T23:59:59.999999+00:00",
        "0001-01-01T00:00:00+00:01": None,
        "9999-12-31T23:59:59-00:01": None,
        "2024": None,
        "12:00:00": None,
    }
    assert evaluate(
        make_single_column_df(spark, expected), format_iso(parse_iso(col("value")))
    ) == list(expected.values())


def test_epoch_values_above_2e10_are_parsed_as_milliseconds(spark):
    expected = {
        "20000000000": "2603-10-11T11:33:20+00:00",
        "20000000001": "1970-08-20T11:33:20.001000+00:00",
        "1743300000.9999999": "2025-03-30T02:00:00.999999+00:00",
        "-0.5": "1969-12-31T23:59:59.500000+00:00",
        "253402300799999": "9999-12-31T23:59:59.999000+00:00",
        "253402300800000": None,
        "-62135596801": None,
    }
    df = make_single_column_df(spark, map(Decimal, expected), "decimal(30,15)")
    assert evaluate(df, format_iso(from_epoch(col("value")))) == list(expected.values())


def test_floor_time_rounds_down_before_epoch(spark):
    df = make_single_column_df(spark, [datetime(1969, 12, 31, 23, 59, 59)], "timestamp")
    assert evaluate(df, floor_time(col("value"), timedelta(hours=6))) == [
        datetime(1969, 12, 31, 18)
    ]


def test_parse_object_accepts_only_strict_json_objects(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\r\n', '{"a": 1, "a": 2}']
    invalid = [None, "", "[]", "null", "{} x", "{}{}", "{},0", "{}]", "{},0]", "[1] }"]
    invalid += ["{'a': 1}", '{"a": NaN}', '{"a": 1,}', '{"a": 01}']
    df, document = parse_object(make_single_column_df(spark, valid + invalid), "value")
    assert evaluate(df, document.is_object()) == [True] * len(valid) + [False] * len(
        invalid
    )


def test_typed_accessors_do_not_coerce_values(spark):
    values = ["1", "", 1, 1.5, 1e300, 10**30, True, None, [1], {"k": 1}]
    df, document = parse_object(
        make_single_column_df(
            spark, [*(json.dumps({"k": value}) for value in values), "{}"]
        ),
        "value",
    )
    assert evaluate(df, document["k"].string()) == ["1", "", *[None] * 9]
    assert evaluate(df, document["k"].number()) == [
        None,
        None,
        1.0,
        1.5,
        1e300,
        1e30,
        *[None] * 5,
    ]
    assert evaluate(df, document["k"].is_present()) == [True] * 10 + [False]
    expected_types = [
        *["string"] * 2,
        *["number"] * 4,
        "boolean",
        "null",
        "array",
        "object",
        None,
    ]
    assert evaluate(df, document["k"].json_type()) == expected_types


def test_duplicate_json_key_uses_last_value(spark):
    df, document = parse_object(
        make_single_column_df(spark, ['{"k": "first", "k": "last"}']), "value"
    )
    assert evaluate(df, document["k"].string()) == ["last"]


def test_attribute_keys_support_special_characters(spark):
    key, value = 'a.b["c"]?', 'say "é"'
    documents = [{key: value}, {"a": {"b": value}}, {key: 1}]
    events = [
        event(event_id, attributes=document)
        for event_id, document in enumerate(documents, start=1)
    ]
    assert collect_sorted_tuples(
        filter_by_attribute(make_dataframe(spark, "events_raw", events), key, value),
        "id",
    ) == [(1,)]
