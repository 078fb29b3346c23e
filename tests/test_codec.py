"""Tests for JSON message parsing and serialization. The malformed payloads are synthetic."""

import json
import math
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.types import IntegerType, StructType

from tests.support import (
    START,
    assert_same,
    at,
    column,
    drain_stream,
    messages,
    payload,
    readings,
    collect_tuples,
)
from tidemark import SENSOR_PAYLOAD, Payload
from tidemark.operators import codec
from tidemark.sources.tables import read_table, stream_table


def collect_by_offset(df, col_name):
    return [value for _, value in collect_tuples(df, "msg_offset", col_name)]


def parse(spark, values, payload_spec=SENSOR_PAYLOAD):
    return codec.parse(
        messages(spark, *((n, 0, value) for n, value in enumerate(values))),
        payload_spec,
    )


def test_parse_assigns_first_matching_rejection_reason(spark):
    expected_reasons = {
        None: "empty",
        "": "empty",
        " \t\r\n": "empty",
        "\f": "not_object",
        b"\xff": "not_object",
        "17": "not_object",
        f"[{payload(1, 0)}]": "not_object",
        payload(1, 0)[:-1]: "not_object",
        payload(1, 0).replace('"', "'"): "not_object",
        payload(1, 0, ',"humidity":"wet",'): "not_object",
        payload(1, 0, ',"humidity":{"cut":1'): "not_object",
        payload(1, 0, ',"other":"\\x"'): "not_object",
        payload(1, 0, ',"other":01'): "not_object",
        '{"sensor_id":1,"timestamp":{"cut":1}': "not_object",
        '{"sensor_id":1,"timestamp":"\\x"}': "not_object",
        "{}": "bad_sensor_id",
        '{"SENSOR_ID":1,"timestamp":5}': "bad_sensor_id",
        '{"sensor_id":"1","timestamp":"never","humidity":[]}': "bad_sensor_id",
        '{"sensor_id":1e0,"timestamp":5}': "bad_sensor_id",
        '{"sensor_id":2147483648,"timestamp":5}': "bad_sensor_id",
        '{"sensor_id":1,"humidity":[]}': "bad_timestamp",
        '{"sensor_id":1,"timestamp":"5"}': "bad_timestamp",
        '{"sensor_id":1,"timestamp":"2025"}': "bad_timestamp",
        '{"sensor_id":1,"timestamp":"T12:30:00"}': "bad_timestamp",
        '{"sensor_id":1,"timestamp":"2025-03-03T12:30:5.25"}': "bad_timestamp",
        '{"sensor_id":1,"timestamp":"2025-03-03T24:00:00"}': "bad_timestamp",
        '{"sensor_id":1,"timestamp":"2025-03-03T23:59:60"}': "bad_timestamp",
        '{"sensor_id":1,"timestamp":"0000-12-31T00:00:00"}': "bad_timestamp",
        '{"sensor_id":1,"timestamp":253402300800}': "bad_timestamp",
        '{"sensor_id":1,"timestamp":99999999999999999999}': "bad_timestamp",
        payload(1, 0, ',"temperature":"21.5"'): "bad_measurement",
        payload(1, 0, ',"humidity":"nan"'): "bad_measurement",
        payload(1, 0, ',"temperature":"NaN","humidity":null'): None,
        payload(1, 0, ',"_unreadable":"x","relay":{"sensor_id":"x"}'): None,
        '{"sensor_id":-2147483648,"timestamp":253402300799}': None,
    }
    assert (
        dict(
            zip(
                expected_reasons,
                collect_by_offset(parse(spark, expected_reasons), "reason"),
            )
        )
        == expected_reasons
    )


def test_parses_supported_timestamp_formats(spark):
    expected_times = {
        '"2025-03-03T00:00:01"': at(1),
        '"2025-03-03T00:00:01Z"': at(1),
        '"2025-03-03T05:30:01.5+05:30"': at(1.5),
        '"2025-03-02T16:00:01.000001-08:00"': at(1.000001),
        f"{int(START.timestamp()) + 1}": at(1),
        '"2025-03-09T02:30:00"': datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc),
        "-62135596800": datetime(1, 1, 1, tzinfo=timezone.utc),
    }
    parsed_df = parse(
        spark,
        [f'{{"sensor_id":1,"timestamp":{timestamp}}}' for timestamp in expected_times],
    )
    assert collect_by_offset(parsed_df, "event_time") == list(expected_times.values())


def test_parses_humidity_as_float32_and_encodes_millisecond_timestamps(spark):
    parsed_df = parse(
        spark, [payload(1, 1.123999, ',"temperature":21.5,"humidity":45.67')]
    )
    expected_json = (
        '{"sensor_id":1,"temperature":21.5,"humidity":45.66999816894531,'
        '"timestamp":"2025-03-03T00:00:01.123Z"}'
    )
    assert collect_tuples(codec.encode(parsed_df, SENSOR_PAYLOAD)) == [
        ("1", expected_json)
    ]


def test_added_field_does_not_affect_message_validity(spark):
    extra_fields = [
        ',"battery":80',
        ',"battery":"80"',
        ',"battery":{"a":[1]},"temperature":3',
        "",
    ]
    values = [
        payload(1, 0, extra)
        for extra in [*extra_fields, ',"battery":1.5,"humidity":"wet"']
    ]
    parsed_df = parse(
        spark, values, SENSOR_PAYLOAD.with_field("battery", IntegerType())
    )
    assert collect_by_offset(parsed_df, "battery") == [80, None, None, None, None]
    assert collect_by_offset(parsed_df, "temperature") == [None, None, 3.0, None, None]
    assert collect_by_offset(parsed_df, "reason") == [
        None,
        None,
        None,
        None,
        "bad_measurement",
    ]


def test_supports_custom_payload_schema(spark):
    schema = StructType.fromDDL(
        "site string, unit int, seen timestamp, tags array<int> not null"
    )
    payload_spec = Payload(schema, keys=("site", "unit"), time="seen")
    values = [
        '{"site":"a","unit":2,"seen":60,"tags":[1]}',
        '{"site":"a","unit":2,"seen":60}',
    ]
    parsed_df = parse(spark, values, payload_spec)
    assert collect_by_offset(parsed_df, "reason") == [None, "bad_tags"]
    assert collect_tuples(
        codec.encode(codec.select_valid(parsed_df, payload_spec), payload_spec)
    ) == [("a/2", '{"site":"a","unit":2,"seen":"1970-01-01T00:01:00.000Z","tags":[1]}')]


def test_encodes_numbers_with_shortest_representation(spark):
    expected_literals = {
        21.0: "21.0",
        -0.0: "-0.0",
        0.001: "0.001",
        1e-4: "1.0E-4",
        9999999.0: "9999999.0",
        1.5e7: "1.5E7",
        2e23: "2.0E23",
        -1.9e22: "-1.9E22",
        2.0**-24: "5.960464477539063E-8",
        2.0**57: "1.4411518807585587E17",
        1e100: "1.0E100",
        1.7976931348623157e308: "1.7976931348623157E308",
        math.nan: '"NaN"',
        -math.inf: '"-Infinity"',
    }
    readings_df = readings(
        spark, *((n, 1, 0, 0, value, None) for n, value in enumerate(expected_literals))
    )
    encoded_rows = collect_tuples(
        codec.encode(readings_df, SENSOR_PAYLOAD, keep=["reading_id"])
    )
    assert [value for _, _, value in encoded_rows] == [
        f'{{"sensor_id":1,"temperature":{literal},"timestamp":"2025-03-03T00:00:00.000Z"}}'
        for literal in expected_literals.values()
    ]


def test_encoded_digits_match_python_repr_across_magnitudes(spark):
    numbers = [
        float(f"{mantissa}e{exponent}")
        for mantissa in range(1, 60)
        for exponent in range(-30, 40)
    ]
    readings_df = readings(spark, *((0, 1, 0, 0, number) for number in numbers))
    values = column(codec.encode(readings_df, SENSOR_PAYLOAD), "msg_value")
    encoded_numbers = [
        json.loads(value, parse_float=Decimal)["temperature"] for value in values
    ]
    assert sorted(encoded_numbers) == sorted(
        Decimal(repr(number)) for number in numbers
    )


def test_repair_unquotes_numbers_and_falls_back_to_message_key(spark):
    rejected_df = messages(
        spark,
        (
            0,
            0,
            '{"sensor_id":"007","timestamp":5,"temperature":"-1.5","humidity":"wet"}',
            b"9",
        ),
        (1, 0, '{"timestamp":5,"temperature":2}', b"009"),
        (2, 0, '{"timestamp":5}', b" 9"),
        (3, 0, '{"sensor_id":7.5,"timestamp":5}', b"9"),
        (4, 0, '{"sensor_id":"7","timestamp":"5"}', b"9"),
        (5, 0, '{"sensor_id":7,"timestamp":5,}', b"9"),
    )
    result_df = codec.repair(rejected_df, SENSOR_PAYLOAD)
    valid_df = codec.select_valid(result_df, SENSOR_PAYLOAD)
    assert collect_tuples(
        valid_df, "msg_offset", "sensor_id", "temperature", "humidity"
    ) == [
        (0, 7, -1.5, None),
        (1, 9, 2.0, None),
    ]
    assert column(codec.select_rejected(result_df), "msg_offset") == [2, 3, 4, 5]


def test_deserialize_records_raises_on_malformed_record(spark):
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        codec.deserialize_records(
            messages(spark, (0, 0, '{"n":"x"}')), "n int"
        ).collect()


def test_streaming_decode_matches_batch(spark, awkward_dir, tmp_path):
    stream_df = codec.decode(
        stream_table(spark, awkward_dir, "sensor_messages"), SENSOR_PAYLOAD
    )
    batch_df = codec.decode(
        read_table(spark, awkward_dir, "sensor_messages"), SENSOR_PAYLOAD
    )
    assert_same(drain_stream(stream_df, tmp_path), batch_df)
