"""Tests that stateful jobs produce the same result regardless of batch boundaries or replays after a failure."""

import random
from pathlib import Path

import pytest

from sensorloom.plans import live
from sensorloom.plans.catalog import load_result_sql
from sensorloom.sources import hour_folders
from sensorloom.sources.tables import read_table, table_path
from sensorloom.streaming import live_tables, monitors
from sensorloom.streaming.state import (
    DoubleBufferedState,
    CompactedState,
    IdDeduplicator,
)
from tests.support import (
    BASE_TIME,
    assert_matches_sql,
    assert_same_rows,
    time_at,
    run_batches_with_replay,
    message,
    payload,
    make_device_sample,
    make_reading,
    collect_rows,
    run_selected_checks,
    table,
)


def in_any_order(frame):
    rows = collect_rows(frame)
    random.Random(0).shuffle(rows)
    return rows[::2], rows[1::2]


def in_order_of_arrival(frame):
    """Split rows into uneven batches in arrival order, with boundaries between rows that share a timestamp."""
    rows = collect_rows(frame.orderBy(*monitors.ARRIVAL_ORDER))
    midpoint = len(rows) // 2
    return rows[:midpoint], rows[midpoint : midpoint + 3], rows[midpoint + 3 :]


STREAMS = {
    "track_last_valid": (live_tables.LastValidSamples, "device_samples", in_any_order),
    "stream_device_sessions": (
        live_tables.DeviceSessions,
        "device_samples",
        in_any_order,
    ),
    "stream_latest_readings": (
        live_tables.LatestReadings,
        "topic_messages",
        in_any_order,
    ),
    "stream_hourly_stats": (live_tables.HourlyStats, "topic_messages", in_any_order),
    "stream_sliding_alarm_rate": (
        live_tables.SlidingAlarmRate,
        "sensor_readings",
        in_any_order,
        "device_sensors",
    ),
    "stream_alarm_noise_join": (
        monitors.AlarmNoise,
        "sensor_readings",
        in_order_of_arrival,
    ),
    "stream_heat_alerts": (monitors.HeatAlerts, "sensor_readings", in_order_of_arrival),
    "stream_silent_sensors": (
        monitors.SilentSensors,
        "sensor_readings",
        in_order_of_arrival,
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def assert_stream_matches_sql(name):
        job_class, source_table, split_batches, *lookup_tables = STREAMS[name]
        job = job_class(
            spark,
            f"{root}/{name}",
            *(table_path(awkward_dir, lookup) for lookup in lookup_tables),
        )
        result_df = run_batches_with_replay(
            job,
            source_table,
            *split_batches(read_table(spark, awkward_dir, source_table)),
        )
        assert_matches_sql(result_df, load_result_sql(getattr(live, name)), awkward_dir)

    return run_selected_checks(request, assert_stream_matches_sql)


def test_missing_state_raises_error(spark, folder):
    state = DoubleBufferedState(spark, folder, "id bigint")
    state.leave(spark.range(3), 0)
    assert state.before(1).count() == 3
    with pytest.raises(RuntimeError, match="batch 2"):
        state.before(3)


def test_small_batch_does_not_rewrite_large_table(spark, folder):
    def apply_batch_and_measure_bytes(batch_id, device_ids):
        existing_files = set(Path(folder).rglob("part-*"))
        job.apply(
            table(
                spark,
                "device_samples",
                [
                    make_device_sample(n, time_at(hours=batch_id), n, n / 7)
                    for n in device_ids
                ],
            ),
            batch_id,
        )
        assert all(path.exists() for path in existing_files)
        return sum(
            path.stat().st_size
            for path in set(Path(folder).rglob("part-*")) - existing_files
        )

    job = live_tables.LastValidSamples(spark, folder)
    assert apply_batch_and_measure_bytes(
        0, range(100_000)
    ) > 100 * apply_batch_and_measure_bytes(1, range(0, 100_000, 997))
    assert collect_rows(job.read(), "count(*)", "count_if(hour(sample_time) = 1)") == [
        (100_000, 101)
    ]


def test_state_is_compacted_and_batch_replay_is_idempotent(spark, folder, monkeypatch):
    monkeypatch.setattr("sensorloom.streaming.state._FOLD_EVERY", 3)
    state = CompactedState(
        spark, folder, "n bigint", lambda df: df.selectExpr("sum(n) AS n")
    )
    for batch_id in sorted([*range(11), 2, 8, 9]):
        state.add(spark.sql(f"SELECT {2**batch_id} AS n"), batch_id)
        assert state.n_batches() == batch_id + 1
    assert (collect_rows(state.read()), state.before(11).count()) == ([(2**11 - 1,)], 3)
    with pytest.raises(RuntimeError, match="batch 12"):
        state.add(state.read(), 13)


def test_deduplicator_retains_seen_ids_after_compaction(spark, folder, monkeypatch):
    monkeypatch.setattr("sensorloom.streaming.state._FOLD_EVERY", 2)
    deduplicator = IdDeduplicator(spark, folder, "id bigint", "id div 2")
    for batch_id in range(5):
        with deduplicator.first_deliveries(
            spark.range(batch_id + 1).union(spark.range(batch_id + 1)), batch_id
        ) as deduplicated_df:
            assert collect_rows(deduplicated_df) == [(batch_id,)]
    assert len(list(Path(folder).iterdir())) == 3


def test_monitor_rejects_out_of_order_batch_and_preserves_result(spark, folder):
    def prepare_batch(*minutes):
        return job.prepare(
            table(
                spark,
                "sensor_readings",
                [make_reading(n, time_at(minutes=n), 1.0) for n in minutes],
            )
        )

    job = monitors.SilentSensors(spark, folder)
    job.apply(prepare_batch(0, 50, 100), 0)
    job.apply(prepare_batch(), 1)
    with pytest.raises(monitors.OutOfOrderBatchError):
        job.apply(prepare_batch(10), 2)
    job.apply(prepare_batch(100, 120), 2)
    assert collect_rows(job.read()) == []


def test_drops_chained_duplicates_and_evicts_expired_payloads(spark, folder):
    job = monitors.DedupeMessages(spark, folder)
    first_batch = [
        message(0, "a"),
        message(1, None),
        message(2, ""),
        message(3, "a", arrival=time_at(hours=1)),
    ]
    second_batch = [
        first_batch[-1],
        message(4, "a", arrival=time_at(hours=2)),
        message(5, "a", arrival=time_at(hours=3, microseconds=1)),
    ]
    assert_same_rows(
        run_batches_with_replay(
            job, "topic_messages", first_batch, second_batch
        ).select("msg_offset"),
        [(0,), (1,), (2,), (5,)],
    )
    assert job.recent.current().count() == 1


def test_evicts_sound_readings_outside_join_window(spark, folder):
    def make_arrived_reading(reading_id, topic, measure, **arrival_offset):
        return make_reading(
            reading_id, None, measure, topic=topic, arrival=time_at(**arrival_offset)
        )

    job = monitors.AlarmNoise(spark, folder)
    first_batch = [
        make_arrived_reading(1, "sound", 50.0),
        make_arrived_reading(2, "pressure", 1.0, seconds=60),
        make_arrived_reading(3, "sound", 60.0, seconds=120),
    ]
    second_batch = [
        make_arrived_reading(4, "sound", 70.0, seconds=120),
        make_arrived_reading(5, "sound", 99.0, seconds=120.001),
    ]
    alarms_df = run_batches_with_replay(
        job,
        "sensor_readings",
        first_batch,
        [*second_batch, make_arrived_reading(6, "sound", 1.0, hours=1)],
    )
    assert collect_rows(alarms_df, "reading_id", "n_sounds", "peak_sound") == [
        (2, 3, 70.0)
    ]
    assert collect_rows(job.waiting.current(), "reading_id") == [(6,)]


def test_routes_each_reading_to_either_late_or_on_time_output(spark, folder):
    reading_times = [
        time_at(hours=1),
        time_at(days=900),
        time_at(minutes=50),
        time_at(minutes=49),
        None,
    ]
    rows = [
        make_reading(n, time, None, arrival=time_at(hours=6, seconds=n))
        for n, time in enumerate(reading_times)
    ]
    job = monitors.LateReadings(spark, folder)
    late_df = run_batches_with_replay(
        job,
        "sensor_readings",
        rows[:2],
        [
            *rows[2:],
            make_reading(5, BASE_TIME, 1.0, sensor=None, arrival=time_at(hours=7)),
        ],
    )
    assert collect_rows(late_df, "reading_id", "high_mark", "seconds_behind") == [
        (3, time_at(hours=1), 660.0)
    ]
    assert sorted(collect_rows(job.on_time(), "reading_id")) == [
        (0,),
        (1,),
        (2,),
        (4,),
        (5,),
    ]


def test_file_stream_processes_each_completed_file_once(spark, folder):
    job = live_tables.ShiftTotals(spark, f"{folder}/job")
    root = f"{folder}/hours é"
    for name, level in (("a", 10), (".unfinished", 99), ("_tmp=1", 99), ("b", 20)):
        file_row = (
            f"sound/2025-07-24--18/{name}",
            BASE_TIME,
            payload(BASE_TIME, level, topic="sound").encode(),
        )
        hour_folders.restore_files(table(spark, "hour_files", [file_row]), root)
        job.start(hour_folders.stream_payloads(spark, root)).awaitTermination()
    assert collect_rows(job.read()) == [
        ("sound", BASE_TIME.date(), "noche", 2, 2, 15.0)
    ]
