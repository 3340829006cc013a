"""Tests for shift requests, hourly folders and the archive. The corrupt files are synthetic."""

import os
from pathlib import Path

import pytest

from sensorloom.model import SHIFT_HOURS, BadRequest, ShiftRequest
from sensorloom.operators.shifts import validate_requests
from sensorloom.session import setting
from sensorloom.sources import archive, hour_folders
from sensorloom.sources.replay import ReplaySource
from sensorloom.sources.tables import read_table
from sensorloom.streaming.consumers import archive_topics
from tests.support import (
    BASE_TIME,
    assert_same_rows,
    time_at,
    message,
    payload,
    get_physical_plan,
    collect_rows,
    table,
    tiny_limits,
)


def write_files(root, files):
    for name, data in files.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data.encode() if isinstance(data, str) else data)


def sound(level):
    return payload(BASE_TIME, level, topic="sound")


def get_expected_status(sensor, day, shift):
    try:
        ShiftRequest.parse(sensor, day, shift)
    except BadRequest as error:
        return error.status
    return "ok"


def test_request_parsing_reports_first_validation_error():
    assert get_expected_status("x", "", "x") == "missing_parameter"
    assert get_expected_status("x", "x", "x") == "bad_shift"
    assert get_expected_status("../sound", "x", "noche") == "bad_sensor"
    assert {
        get_expected_status("sound", day, "noche")
        for day in ("2025-13-01", "20250724", "2025-07-*")
    } == {"bad_date"}
    assert ShiftRequest.parse("gas", "2025-07-24", "mañana") == ShiftRequest.parse(
        "pressure", "2025-07-24", "manana"
    )


def test_batch_validation_matches_single_request_validation(spark, awkward_dir):
    requests_df = read_table(spark, awkward_dir, "shift_requests")
    expected = [
        (row[0], get_expected_status(*row[2:])) for row in collect_rows(requests_df)
    ]
    assert_same_rows(
        validate_requests(requests_df).select("request_id", "status"), expected
    )


def test_shifts_cover_each_hour_exactly_once():
    assert [hour for hours in SHIFT_HOURS.values() for hour in hours] == list(range(24))


def test_shift_query_reads_all_files_in_matching_hour_folders(spark, folder):
    root = f"{folder}/with space"
    write_files(
        root,
        {
            "sound/2025-07-24--18/part": f"{sound(1)}\r\n\n \t\n{sound(1)}",
            "sound/2025-07-24--19/.part.inprogress": sound(2)
            .encode()
            .replace(b"s1", b"s\xff1")
            + b'\n{"cut',
            "sound/2025-07-24--23/_copy of part": sound(3),
            "sound/2025-07-24--23/empty": "",
            "sound/2025-07-24--23/old/part": sound(4),
            "sound/2025-07-24--22": sound(5),
            "sound/2025-07-24--17/part": sound(6),
            "light/2025-07-24--18/part": sound(7),
        },
    )
    os.symlink(f"{root}/nowhere", f"{root}/sound/2025-07-24--18/dangling")
    result_df = hour_folders.query_shift(spark, root, "sound", "2025-07-24", "noche")
    expected = [("s1", 1.0), ("s1", 1.0), ("s1", 2.0), ("s1", 3.0), (None, None)]
    assert_same_rows(result_df.select("sensor_id", "sound_level"), expected)
    assert (
        hour_folders.query_shift(
            spark, root, "sound", "2025-07-24", "noche", drop_invalid=True
        ).count()
        == 4
    )
    assert (
        hour_folders.extract_payloads(
            hour_folders.read_files(spark, root, include_hidden=False)
        ).count()
        == 4
    )


@pytest.mark.parametrize("source", [hour_folders, archive])
def test_missing_data_returns_empty_result_with_all_columns(spark, folder, source):
    result_df = source.query_shift(
        spark, f"{folder}/missing", "gas", "2025-07-24", "tarde"
    )
    assert result_df.columns == [
        "reading_time",
        "sensor_id",
        "location",
        "device_type",
        "gas_status",
    ]
    assert result_df.isEmpty()


@pytest.mark.parametrize("piece_bytes", [1, 4, 9])
def test_file_splits_yield_each_line_once_in_order(spark, folder, piece_bytes):
    lines = ["abc", "é" * 12, "x", "abc", "last"]
    write_files(folder, {"light/2025-07-24--00/part": "\n".join(lines)})
    splits_df = hour_folders.read_files(spark, folder, piece_bytes=piece_bytes)
    actual = collect_rows(
        hour_folders.extract_payloads(splits_df), "first_byte", "line_no", "payload"
    )
    assert [line for *_, line in sorted(actual)] == lines


def test_restore_files_prevents_path_traversal(spark, tmp_path):
    paths = [
        "../escaped",
        "sound/../../escaped",
        "/absolute",
        "sound//double",
        "sound/x/kept",
    ]
    hour_folders.restore_files(
        table(spark, "hour_files", [(path, BASE_TIME, b"1") for path in paths]),
        f"{tmp_path}/root",
    )
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [
        tmp_path / "root/sound/x/kept"
    ]


@pytest.mark.parametrize("fmt", ["parquet", "text"])
def test_archive_query_prunes_partitions_by_shift(spark, folder, fmt):
    shift_boundaries = [
        0,
        12 * 3600 - 1,
        12 * 3600,
        18 * 3600 - 1,
        18 * 3600,
        24 * 3600 - 1,
    ]
    rows = [
        message(n, sound(n), "sound", time_at(hours=5, seconds=boundary))
        for n, boundary in enumerate(shift_boundaries)
    ]
    messages_df = table(spark, "topic_messages", rows)
    source = ReplaySource(f"{folder}/inbox", messages_df)
    source.deliver(messages_df)
    archive_topics(
        source.stream, f"{folder}/archive", f"{folder}/checkpoint", fmt=fmt
    ).awaitTermination()

    def query_archive(shift, **options):
        return archive.query_shift(
            spark, f"{folder}/archive", "sound", "2025-07-24", shift, fmt=fmt, **options
        )

    levels = [
        collect_rows(query_archive(shift, ordered=True), "sound_level")
        for shift in SHIFT_HOURS
    ]
    assert levels == [[(0,), (1,)], [(2,), (3,)], [(4,), (5,)]]
    assert (
        collect_rows(query_archive("noche", zone="America/Lima"), "event_time_utc")
        == [(time_at(hours=5),)] * 2
    )
    plan = get_physical_plan(query_archive("noche"))
    partition_filters = next(
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    )
    assert all(
        predicate in partition_filters
        for predicate in ("= sound", "= 2025-07-24", ">= 18")
    )
    assert "Exchange" not in plan


@pytest.mark.parametrize("fmt", ["parquet", "text"])
def test_large_commit_log_is_filtered_to_committed_files_for_shift(spark, folder, fmt):
    root = f"{folder}/old archive"
    arrival_times = [time_at(hours=5 + hour) for hour in (1, 18, 18, 23)]
    batches = [
        table(spark, "topic_messages", [message(n, sound(n), "sound", time)])
        for n, time in enumerate(arrival_times)
    ]
    source = ReplaySource(f"{folder}/inbox", batches[0])
    with setting(spark, "spark.sql.streaming.fileSink.log.compactInterval", "3"):
        for batch_df in batches:
            source.deliver(batch_df)
            archive_topics(
                source.stream, root, f"{folder}/checkpoint", fmt=fmt
            ).awaitTermination()
    committed_file = next(Path(root).glob("*/*/hr=23/part-*"))
    committed_file.with_stem("part-of-a-failed-batch").write_bytes(
        committed_file.read_bytes()
    )

    def get_levels_and_file_count(shift):
        result_df = archive.query_shift(
            spark, root, "sound", "2025-07-24", shift, fmt=fmt
        )
        return sorted(
            level for (level,) in collect_rows(result_df, "sound_level")
        ), len(result_df.inputFiles())

    assert get_levels_and_file_count("noche") == ([1, 2, 3], 4)
    with tiny_limits(spark):
        assert [get_levels_and_file_count(shift) for shift in SHIFT_HOURS] == [
            ([0], 1),
            ([], 0),
            ([1, 2, 3], 3),
        ]
