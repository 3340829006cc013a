"""Tests for idempotency, failure recovery, and persisted output of jobs that modify stored data."""

import json
import math
import zlib
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import pytest

from sensorloom import storage
from sensorloom.maintenance import folders
from sensorloom.maintenance.cleaning import Quarantine
from sensorloom.maintenance.consumer_groups import ConsumerGroups
from sensorloom.maintenance.increments import HourlyRollup, LoggedReadings
from sensorloom.maintenance.reconcile import RepairableArchive
from sensorloom.maintenance.registry import StoredRegistry
from sensorloom.maintenance.retention import TieredReadings
from sensorloom.model import MEASURE_FIELDS
from sensorloom.operators.messages import ENVELOPE_COLUMNS, MESSAGE_ID_COLUMNS
from sensorloom.plans import archive as archive_jobs
from sensorloom.plans import warehouse as warehouse_jobs
from sensorloom.plans.catalog import load_result_sql
from sensorloom.sources import warehouse
from sensorloom.sources.logs import restore_logs
from sensorloom.sources.tables import read_table
from tests.awkward_fleet import write_table
from tests.support import (
    BASE_TIME,
    assert_matches_sql,
    assert_same_rows,
    time_at,
    connect_duckdb,
    message,
    payload,
    make_reading,
    collect_rows,
    table,
)


def get_data_file_mtimes(root, pattern="**/part-*"):
    return {path: path.stat().st_mtime_ns for path in Path(root).glob(pattern)}


def make_readings_df(spark, *times, first_id=0):
    return table(
        spark,
        "sensor_readings",
        [make_reading(n, time, 10.0) for n, time in enumerate(times, first_id)],
    )


def test_rollup_load_is_idempotent_and_rewrites_only_affected_partitions(spark, folder):
    rollup = HourlyRollup(spark, folder)
    rollup.load(make_readings_df(spark, BASE_TIME, time_at(days=1)), 1)
    unaffected_mtimes = get_data_file_mtimes(folder, "current/day=2025-07-25/part-*")
    for load_number in (2, 2, 1):
        rollup.load(make_readings_df(spark, BASE_TIME, first_id=2), load_number)
    assert_same_rows(
        rollup.read().select("n_readings", "first_load", "last_load"),
        [(2, 1, 2), (1, 1, 1)],
    )
    assert unaffected_mtimes and unaffected_mtimes == get_data_file_mtimes(
        folder, "current/day=2025-07-25/part-*"
    )


def test_retry_completes_partial_load_without_double_counting(
    spark, folder, monkeypatch
):
    rollup = HourlyRollup(spark, folder)
    two_day_batch = make_readings_df(spark, BASE_TIME, time_at(days=1))
    rollup.load(make_readings_df(spark, BASE_TIME, time_at(days=1), first_id=2), 1)
    replace_partitions = storage.replace_partitions

    def replace_one_partition_and_fail(df, *args):
        replace_partitions(df.filter("day = '2025-07-24'"), *args)
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "replace_partitions", replace_one_partition_and_fail)
        rollup.load(two_day_batch, 2)
    rollup.load(two_day_batch, 2)
    assert collect_rows(rollup.read(), "n_readings") == [(2,), (2,)]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (warehouse_jobs.refresh_hourly_rollup, "sensor_readings"),
        (warehouse_jobs.merge_warehouse_increments, "log_lines"),
    ],
)
def test_incremental_load_matches_full_load(spark, tmp_path, awkward_dir, job, name):
    write_table(tmp_path, name, collect_rows(read_table(spark, awkward_dir, name))[::2])
    job(spark, str(tmp_path), f"{tmp_path}/kept")
    assert_matches_sql(
        job(spark, awkward_dir, f"{tmp_path}/kept"), load_result_sql(job), awkward_dir
    )


def test_every_log_line_is_loaded_or_quarantined_once(spark, folder, awkward_dir):
    lines = read_table(spark, awkward_dir, "log_lines")
    store = LoggedReadings(spark, folder)
    store.load(lines)
    store.load(lines)
    accepted_count = collect_rows(store.read(), "sum(n_lines)")[0][0]
    assert (
        accepted_count + store.quarantine.read().count()
        == lines.filter("log_name <> 'light'").count()
    )


def test_quarantine_routes_every_message_and_preserves_rejected_bytes(
    spark, folder, awkward_dir
):
    messages = read_table(spark, awkward_dir, "topic_messages").distinct()
    quarantine = Quarantine(spark, f"{folder}/out")
    quarantine.sort(messages)
    output_ids = collect_rows(
        quarantine.accepted(), *MESSAGE_ID_COLUMNS
    ) + collect_rows(quarantine.rejected(), *MESSAGE_ID_COLUMNS)
    assert_same_rows(output_ids, collect_rows(messages, *MESSAGE_ID_COLUMNS))
    assert set(
        collect_rows(quarantine.rejected(), *MESSAGE_ID_COLUMNS, "msg_value")
    ) < set(collect_rows(messages, *MESSAGE_ID_COLUMNS, "msg_value"))


def test_hour_folder_import_is_idempotent(spark, folder, awkward_dir):
    files = read_table(spark, awkward_dir, "hour_files")
    first_result = collect_rows(folders.import_hour_folders(files, folder))
    assert_same_rows(folders.import_hour_folders(files, folder), first_result)


def test_repeated_compaction_preserves_all_lines(spark, folder, awkward_dir):
    files = read_table(spark, awkward_dir, "hour_files")
    lines_by_dir = defaultdict(list)
    with connect_duckdb(awkward_dir) as connection:
        for _, _, path, line in connection.sql(
            load_result_sql(archive_jobs.replay_archive_to_topics)
        ).fetchall():
            lines_by_dir[path.rpartition("/")[0]].append(line.encode())
    file_counts = Counter(
        path.rpartition("/")[0] for (path,) in collect_rows(files, "file_path")
    )
    expected = [
        (
            hour_dir,
            file_counts[hour_dir],
            1,
            len(lines),
            sum(map(len, lines)),
            sum(map(zlib.crc32, lines)),
        )
        for hour_dir, lines in lines_by_dir.items()
    ]
    folders.compact_hour_folders(files.limit(30), folder)
    report = collect_rows(folders.compact_hour_folders(files, folder))
    assert_same_rows(
        [(f"{topic}/{day}--{hour:02d}", *stats) for topic, day, hour, *stats in report],
        expected,
    )


def test_writes_one_json_response_per_distinct_valid_request(spark, folder):
    request_params = [("gas", "mañana"), ("pressure", "manana"), ("../sound", "noche")]
    requests = [
        (n, BASE_TIME, sensor, "2025-07-24", shift)
        for n, (sensor, shift) in enumerate(request_params)
    ]
    alarm = payload(BASE_TIME, 1, topic="pressure")
    files = [
        (f"{topic}/2025-07-24--11/part", BASE_TIME, f"{alarm}\n17".encode())
        for topic in ("pressure", "sound")
    ]
    summary = folders.answer_requests(
        table(spark, "shift_requests", requests),
        table(spark, "hour_files", files),
        folder,
    )
    assert_same_rows(
        summary, [(0, "ok", 2, 1), (1, "ok", 2, 1), (2, "bad_sensor", None, None)]
    )
    (response_file,) = get_data_file_mtimes(folder)
    assert response_file.parent == Path(
        folder, "topic=pressure/dt=2025-07-24/shift=manana"
    )
    assert [json.loads(line) for line in response_file.read_text().splitlines()] == [
        json.loads(alarm),
        {},
    ]


def test_backfill_is_idempotent_and_append_only(spark, folder, awkward_dir):
    archive = RepairableArchive(spark, f"{folder}/archive")
    lines = read_table(spark, awkward_dir, "log_lines")
    archive.create(read_table(spark, awkward_dir, "hour_files"))
    initial_mtimes = get_data_file_mtimes(folder)
    archive.backfill(lines)
    backfilled_mtimes = get_data_file_mtimes(folder)
    archive.backfill(lines)
    assert (
        initial_mtimes.items()
        < backfilled_mtimes.items()
        == get_data_file_mtimes(folder).items()
    )


def test_registry_merge_is_idempotent(spark, folder, awkward_dir):
    registry = StoredRegistry(spark, folder)
    readings = read_table(spark, awkward_dir, "sensor_readings")
    registry.create(read_table(spark, awkward_dir, "device_sensors"))
    registry.merge(readings, "monday")
    merged = collect_rows(registry.read())
    registry.merge(readings, "tuesday")
    assert_same_rows(registry.read(), merged)


def test_consumer_groups_resume_from_committed_offsets(spark, folder):
    commits = table(
        spark,
        "consumer_commits",
        [(group, "temperature", 0, 1, BASE_TIME) for group in ("reader", "live")],
    )
    produced = [message(0, "a"), message(1, "b"), message(0, "c", partition=1)]
    groups = ConsumerGroups(spark, folder, start_at_end=["live"])

    def resume(messages):
        delivered = groups.resume(commits, table(spark, "topic_messages", messages))
        return sorted(collect_rows(delivered, "group_name", "msg_value"))

    assert resume(produced) == [("live", b"b"), ("reader", b"b"), ("reader", b"c")]
    assert resume(produced) == []
    assert resume([*produced, message(1, "d", partition=1)]) == [
        ("live", b"d"),
        ("reader", b"d"),
    ]
    assert groups.deliveries().count() == 5


def test_expiry_deletes_old_managed_partitions_and_preserves_aggregates(spark):
    store = TieredReadings.scratch(spark)
    store.add(make_readings_df(spark, time_at(days=-1), time_at(days=-1), BASE_TIME))
    old_file, new_file = (
        Path(uri.removeprefix("file://")) for uri in sorted(store.raw().inputFiles())
    )
    aggregates = collect_rows(store.hourly().drop("tier", "raw_rows_left"))
    for _ in range(2):
        store.expire(date(2025, 7, 24))
        assert_same_rows(store.hourly().drop("tier", "raw_rows_left"), aggregates)
        assert_same_rows(
            store.hourly().select("tier", "raw_rows_left"), [("summary", 0), ("raw", 1)]
        )
    assert new_file.exists() and not old_file.exists()


def test_expired_day_rejects_new_readings_and_preserves_summary(spark):
    store = TieredReadings.scratch(spark)
    store.add(make_readings_df(spark, *[time_at(days=-1)] * 5))
    store.expire(date(2025, 7, 24))
    with pytest.raises(ValueError, match="2025-07-23 has expired"):
        store.add(make_readings_df(spark, BASE_TIME, time_at(days=-1)))
    store.add(make_readings_df(spark, time_at(days=-2)))
    store.expire(date(2025, 7, 24))
    assert_same_rows(
        store.hourly().select("tier", "n_rows"), [("summary", 5), ("summary", 1)]
    )


def test_expiry_does_not_delete_files_in_external_location(spark, folder):
    store = TieredReadings(spark, "given_folder", folder)
    store.add(make_readings_df(spark, time_at(days=-1), BASE_TIME))
    initial_mtimes = get_data_file_mtimes(folder)
    store.expire(date(2025, 7, 24))
    assert store.raw().count() == 1
    assert initial_mtimes.items() < get_data_file_mtimes(folder).items()


def test_warehouse_reload_overwrites_and_preview_lists_all_tables(spark, folder):
    lines = [(n, "humidity", f"t{n} | humidity | a | b") for n in range(12)] + [
        (12, "pressure", "")
    ]
    restore_logs(table(spark, "log_lines", lines), f"{folder}/logs")
    spark.range(1).createOrReplaceTempView("not_a_table")
    for _ in range(2):
        warehouse.load_warehouse(spark, f"{folder}/logs", "previewed")
    assert_same_rows(
        warehouse.table_sizes(spark, "previewed"),
        [("humidity", 12), ("pressure", 1), ("temperature", 0)],
    )
    *humidity, pressure, temperature = sorted(
        collect_rows(warehouse.preview_tables(spark, "previewed"))
    )
    assert [(row[1], row[4]) for row in humidity] == [
        (row_no, "a | b") for row_no in range(1, 11)
    ]
    assert (pressure, temperature) == (
        ("pressure", 1, "", None, None),
        ("temperature", 0, None, None, None),
    )


def test_preview_returns_subset_of_loaded_rows(spark, data_dir):
    preview_counts = Counter(
        collect_rows(warehouse_jobs.preview_warehouse(spark, data_dir).drop("row_no"))
    )
    assert preview_counts.total() == 30
    assert preview_counts <= Counter(collect_rows(warehouse.scan_tables(spark)))


def test_json_export_round_trips_readings(spark, awkward_dir):
    expected = []
    readings = collect_rows(read_table(spark, awkward_dir, "sensor_readings"))
    for reading_id, topic, *envelope, time, measure, _ in readings:
        if topic in MEASURE_FIELDS:
            fields = {"timestamp": time and f"{time.isoformat()}Z"} | dict(
                zip(ENVELOPE_COLUMNS, envelope)
            )
            fields[MEASURE_FIELDS[topic]] = (
                measure if measure is not None and math.isfinite(measure) else None
            )
            non_null_fields = {
                name: value for name, value in fields.items() if value is not None
            }
            expected.append(
                (
                    reading_id,
                    topic,
                    ",".join(non_null_fields),
                    json.dumps(non_null_fields),
                )
            )
    exported = collect_rows(warehouse_jobs.export_readings_json(spark, awkward_dir))
    assert_same_rows(
        [(*row[:-1], json.dumps(json.loads(row[-1]))) for row in exported], expected
    )
