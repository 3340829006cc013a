"""Tests for decoding, parsing, and formatting individual messages. The malformed payloads are synthetic."""

import json
from datetime import date, datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorloom.functions import clock
from sensorloom.functions.sql import literal
from sensorloom.operators import messages as steps
from sensorloom.operators.readings import union_readings
from sensorloom.operators.report import format_report
from sensorloom.sources.json_export import export_json
from sensorloom.storage import create_small_table
from tests.support import (
    BASE_TIME,
    assert_same_rows,
    time_at,
    message,
    payload,
    collect_rows,
    table,
)

INVALID_UTF8_SEQUENCES = [
    b"\x80",
    b"\xc0",
    b"\xc3",
    b"\xe2\x82",
    b"\xed\xa0",
    b"\xf0\x9f",
    b"\xef\xbf",
    b"\xbd",
    b"\xf4\x90",
    b"\xff",
]
BYTE_FRAGMENTS = INVALID_UTF8_SEQUENCES + [
    char.encode() for char in "a~01é😀\N{REPLACEMENT CHARACTER}"
]


def decoded(spark, *bodies, **options):
    rows = [message(offset, body, **options) for offset, body in enumerate(bodies)]
    return steps.decode_text(table(spark, "topic_messages", rows))


@settings(max_examples=8, deadline=None, database=None)
@given(
    bodies=st.lists(
        st.lists(st.sampled_from(BYTE_FRAGMENTS)).map(b"".join),
        min_size=60,
        max_size=60,
    )
)
def test_lenient_decoding_drops_only_invalid_bytes(spark, bodies):
    assert collect_rows(decoded(spark, *bodies), "payload") == [
        (body.decode(errors="ignore"),) for body in bodies
    ]


def test_decoding_supports_strict_mode_and_dropping_blank_payloads(spark):
    df = table(
        spark,
        "topic_messages",
        [message(0, b"a\xffb"), message(1, None), message(2, " \t")],
    )
    assert collect_rows(steps.decode_text(df, drop_blank=True), "payload") == [("ab",)]
    with pytest.raises(Exception, match="INVALID_UTF8_STRING"):
        steps.decode_text(df, strict=True).collect()


def test_sanitize_json_preserves_only_strictly_valid_json(spark):
    valid = ["42", "null", '"x"', "[1,2]", ' {\n"a": 1}\r\n', '{"a":1,"a":2}']
    nonstandard = [
        "{'a':'x'}",
        '{"a":NaN}',
        '{"a":1,}',
        "017",
        '{"a":"\\q"}',
        '{"a":"x\ty"}',
    ]
    invalid = [
        "",
        " ",
        "not json",
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1}{"a":2}',
        "1,2",
        '{"a":"cut',
        *nonstandard,
    ]
    result = collect_rows(
        steps.sanitize_json(decoded(spark, *valid, *invalid)),
        "is_valid",
        "payload",
        "damaged_text",
    )
    assert result == [(True, body, None) for body in valid] + [
        (False, "{}", body) for body in invalid
    ]


def test_invalid_field_does_not_affect_other_fields(spark):
    bodies = [
        payload(BASE_TIME, measure)
        for measure in (23, "23.5", True, [1], {"a": 1}, None, "NaN")
    ]
    result = collect_rows(
        steps.parse_payloads(decoded(spark, *bodies)),
        "measure",
        "reading_time",
        "device_type",
    )
    assert result == [(23.0, BASE_TIME, "probe")] + [(None, BASE_TIME, "probe")] * 6


def test_malformed_object_parses_to_all_null_fields(spark):
    valid = payload(BASE_TIME, 1)
    malformed = [valid[:end] for end in range(len(valid))] + [
        valid.replace("lab", "l\tab"),
        f"[{valid}]",
        valid + "x",
    ]
    result = collect_rows(
        steps.parse_payloads(decoded(spark, *malformed)),
        "is_object",
        *steps.READING_COLUMNS,
    )
    assert set(result) == {(False, None, None, None, None, None)}


def test_rejects_injection_into_json_wrapper(spark):
    valid = payload(BASE_TIME, 5)
    crafted = [
        '{"a":1},"b":2',
        f'1,"body":{valid}',
        f'{valid},"body":{valid}',
        f'{valid},"b":null',
        valid + ',"b":{}',
    ]
    df = decoded(spark, *crafted, valid + ',"is_whole":true}', valid + ',"end":null}')
    assert set(collect_rows(steps.parse_payloads(df), "is_object", "measure")) == {
        (False, None)
    }
    assert set(collect_rows(steps.sanitize_json(df), "is_valid")) == {(False,)}
    assert set(collect_rows(steps.parse_members(df), "members IS NULL")) == {(True,)}
    assert set(collect_rows(steps.tag_source_topic(df), "doc")) == {(None,)}


def object_without_repeated_keys(text):
    try:
        pairs = json.loads(text, object_pairs_hook=tuple)
    except ValueError:
        return None
    return (
        json.loads(text)
        if isinstance(pairs, tuple) and len(dict(pairs)) == len(pairs)
        else None
    )


JSON_FRAGMENTS = [
    "{",
    "}",
    "[",
    "]",
    ",",
    '"',
    "1",
    "null",
    " ",
    '"a":',
    ',"b":',
    ',"body":',
    '{"a":1}',
    "{}",
    '{"a":',
]


@settings(max_examples=8, deadline=None, database=None)
@given(
    bodies=st.lists(
        st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=7).map("".join),
        min_size=100,
        max_size=100,
    )
)
def test_tagged_documents_are_valid_json_and_match_payloads(spark, bodies):
    objects = map(object_without_repeated_keys, bodies)
    expected = [
        None if obj is None else obj | {"source_topic": "temperature"}
        for obj in objects
    ]
    docs = collect_rows(steps.tag_source_topic(decoded(spark, *bodies)), "doc")
    assert [doc and json.loads(doc) for (doc,) in docs] == expected


def test_json_validation_matches_strict_parser_on_all_short_fragment_sequences(spark):
    bodies = [
        "{" + "".join(fragments) + "}"
        for size in range(5)
        for fragments in product(JSON_FRAGMENTS, repeat=size)
    ]
    valid_df = steps.tag_source_topic(decoded(spark, *bodies).repartition(4)).filter(
        "doc IS NOT NULL"
    )
    assert {body for (body,) in collect_rows(valid_df, "payload")} == {
        body for body in bodies if object_without_repeated_keys(body) is not None
    }


def test_sensor_id_must_be_json_string(spark):
    ids = ["17", 17, "true", True, "[1]", [1], "", -1.5e-9]
    result = collect_rows(
        steps.parse_payloads(
            decoded(spark, *(payload(BASE_TIME, 1, sensor) for sensor in ids))
        ),
        "sensor_id",
    )
    assert result == [(sensor if isinstance(sensor, str) else None,) for sensor in ids]


@pytest.mark.parametrize("zone", ["-05:00", "America/Lima"])
def test_event_time_corrects_mislabelled_timezone(spark, zone):
    malformed_iso = [
        "2025-02-30T00:00:00Z",
        "2025-07-24T24:00:00Z",
        "2025-07-24T19:30:00Z\n",
    ]
    invalid_times = ["junk", "1753403400", -1, 5e9, *malformed_iso]
    bodies = [
        json.dumps({"timestamp": time})
        for time in ["2025-07-24T19:30:00Z", 1753403400.2504, *invalid_times]
    ]
    parsed_df = steps.parse_event_time(
        steps.parse_payloads(decoded(spark, *bodies)), zone
    )
    assert collect_rows(parsed_df, "reading_time", "event_time_utc") == [
        (time_at(hours=19.5), time_at(hours=24.5)),
        (time_at(hours=19.5, seconds=0.25), time_at(hours=24.5, seconds=0.25)),
        *[(None, None)] * len(invalid_times),
    ]


def test_late_reading_is_bucketed_by_arrival_or_event_time(spark):
    late_df = decoded(
        spark,
        payload(time_at(hours=23, minutes=59), 1),
        "junk",
        arrival=time_at(hours=29, minutes=1),
    )
    by_arrival = (date(2025, 7, 25), 0, "arrival")
    by_event = (date(2025, 7, 24), 23, "event")
    columns = ("dt", "hr", "time_basis")
    assert collect_rows(steps.assign_hour_bucket(late_df), *columns) == [
        by_arrival,
        by_arrival,
    ]
    assert collect_rows(
        steps.assign_hour_bucket(late_df, time_basis="event"), *columns
    ) == [by_event, by_arrival]


def test_tagging_overwrites_source_topic_and_preserves_other_fields(spark):
    document = {
        "source_topic": 5,
        "a": None,
        "b": [1, "2", {"c": None}],
        "é\n": 1.25,
        "big": 2**62,
    }
    docs = collect_rows(
        steps.tag_source_topic(
            decoded(spark, json.dumps(document), "{}", "[1]", "null", "{")
        ),
        "doc",
    )
    tag = {"source_topic": "temperature"}
    assert [doc and json.loads(doc) for (doc,) in docs] == [
        document | tag,
        tag,
        None,
        None,
        None,
    ]


def test_log_format_and_parse_round_trip(spark):
    lines = steps.format_log(
        decoded(
            spark,
            "a | b | c",
            "",
            " x\r\ny ",
            arrival=time_at(hours=5, microseconds=40),
        )
    )
    assert collect_rows(steps.parse_log(lines), "log_time", "topic", "payload") == [
        ("2025-07-24T00:00:00.000040", "temperature", body)
        for body in ("a | b | c", "", " x  y ")
    ]
    assert "payload" not in steps.parse_log(lines, keep_payload=False).columns


def test_timestamp_arithmetic_ignores_dst_in_session_timezone(spark):
    dst_gap_time = clock.time_literal("2025-03-30 02:30:00.5")
    df = spark.range(1).selectExpr(
        clock.floor_time(dst_gap_time, clock.HOUR),
        clock.format_wire_time(dst_gap_time),
        clock.seconds_between(clock.time_literal("2025-03-30"), dst_gap_time),
    )
    assert collect_rows(df) == [
        (datetime(2025, 3, 30, 2), "2025-03-30T02:30:00Z", 9000.5)
    ]


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "${spark.app.name}", "' OR '1'='1", "100%_\n"]
)
def test_sql_literal_preserves_special_characters(spark, text):
    assert collect_rows(spark.range(1), literal(text)) == [(text,)]


def test_report_formats_values_and_headers(spark):
    levels = [0.0, 1234.5, 1.005, -2.675, -0.001, None, float("nan")]
    df = create_small_table(
        spark,
        [(None, level) for level in levels],
        "sensor_id string, sound_level double",
    )
    report = format_report(df)
    assert report.columns == ["Sensor Id", "Sound Level"]
    assert collect_rows(report) == [
        ("", cell) for cell in ("0.00", "1234.50", "1.01", "-2.68", "0.00", "", "")
    ]


def test_json_export_omits_null_fields(spark, folder):
    df = create_small_table(spark, [(None, None), ("", 1.5)], "a string, b double")
    assert_same_rows(export_json(df, f"{folder}/out"), [("{}",), ('{"a":"","b":1.5}',)])


def test_union_preserves_duplicates_and_accepts_empty_input(spark):
    df = create_small_table(spark, [(1, "x")], "n int, name string")
    assert (
        collect_rows(union_readings(spark, [df, df], "name string, n int"))
        == [("x", 1)] * 2
    )
    assert union_readings(spark, [], "name string, n int").dtypes == [
        ("name", "string"),
        ("n", "int"),
    ]
