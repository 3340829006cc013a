"""Stateful streaming jobs run on historical data.

Most replay their input table in batches and restart from their checkpoint between batches, so the
results also demonstrate state recovery.
"""

from pyspark.sql import DataFrame, SparkSession

from sensorloom.functions.sql import named
from sensorloom.operators.messages import MESSAGE_ID_COLUMNS
from sensorloom.sources import hour_folders
from sensorloom.sources.broker import BODY_BYTES
from sensorloom.sources.replay import split_by_time, replay
from sensorloom.sources.tables import read_table, table_path
from sensorloom.storage import new_scratch_path
from sensorloom.streaming import live_tables, monitors
from sensorloom.streaming.runner import MicroBatchJob


def _replay_and_read_result(
    job: MicroBatchJob,
    data_dir: str,
    table: str,
    time: str = "arrival_time",
    parts: int = 2,
) -> DataFrame:
    replay(read_table(job.spark, data_dir, table), time, job.start, parts)
    return job.read()


def track_last_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming equivalent of ``last_valid_sample``.

    A sample replaces its device's row only if it is valid and newer, so late and duplicate samples are
    handled safely.
    """
    job = live_tables.LastValidSamples(spark, new_scratch_path(spark, "last-valid"))
    return _replay_and_read_result(
        job, data_dir, "device_samples", "sample_time", parts=3
    )


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each sensor's latest complete reading for a live dashboard.

    Returns one row per sensor. Readings with an event time more than one day after their arrival time are
    ignored.
    """
    return _replay_and_read_result(
        live_tables.LatestReadings(spark, new_scratch_path(spark, "latest")),
        data_dir,
        "topic_messages",
    )


def stream_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the hourly count, mean, min and max per sensor.

    Hours are based on event time. Redelivered messages are deduplicated and late messages are included.
    """
    return _replay_and_read_result(
        live_tables.HourlyStats(spark, new_scratch_path(spark, "hourly")),
        data_dir,
        "topic_messages",
    )


def stream_sliding_alarm_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alarm rate per location over 15-minute windows that slide every 5 minutes.

    Locations come from the registry. Returns one row per location and window with at least one alarm.
    """
    job = live_tables.SlidingAlarmRate(
        spark,
        new_scratch_path(spark, "alarm-rate"),
        table_path(data_dir, "device_sensors"),
    )
    return _replay_and_read_result(job, data_dir, "sensor_readings")


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's samples to determine when it was running.

    A gap of more than one hour ends a session. Returns one row per session, with counts of samples, failed
    reads and alarms.
    """
    job = live_tables.DeviceSessions(spark, new_scratch_path(spark, "sessions"))
    return _replay_and_read_result(job, data_dir, "device_samples", "sample_time")


def follow_hour_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count lines and measures per shift as archive files arrive.

    Each completed file is read once, regardless of its directory. Hidden files are treated as still being
    written.
    """
    root = new_scratch_path(spark, "hour-folders")
    job = live_tables.ShiftTotals(spark, new_scratch_path(spark, "shift-totals"))
    for files in split_by_time(
        read_table(spark, data_dir, "hour_files"), "modified_time", 2
    ):
        hour_folders.restore_files(files, root)
        with hour_folders.many_files(spark):
            job.start(hour_folders.stream_payloads(spark, root)).awaitTermination()
    return job.read()


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the message stream for downstream consumers.

    A message is dropped if a byte-identical payload appeared on the same topic within the previous hour.
    Returns one row per retained message.
    """
    deduplicated = _replay_and_read_result(
        monitors.DedupeMessages(spark, new_scratch_path(spark, "dedupe")),
        data_dir,
        "topic_messages",
    )
    return deduplicated.select(
        *MESSAGE_ID_COLUMNS, "arrival_time", *named(n_bytes=BODY_BYTES)
    )


def stream_alarm_noise_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join gas alarms to sound readings from the same location.

    Returns one row per alarm, with the count and peak of the sound readings that arrived within one minute
    of it.
    """
    return _replay_and_read_result(
        monitors.AlarmNoise(spark, new_scratch_path(spark, "alarm-noise")),
        data_dir,
        "sensor_readings",
    )


def stream_heat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit heat alerts with hysteresis: trigger at 30 degrees and clear at 28.

    Returns one row per sensor state transition, with the triggering reading and the alert number.
    """
    return _replay_and_read_result(
        monitors.HeatAlerts(spark, new_scratch_path(spark, "heat-alerts")),
        data_dir,
        "sensor_readings",
    )


def stream_silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors that stop reporting.

    Returns one row per gap of more than one hour in a sensor's arrivals. ``resumed_at`` is null for ongoing
    gaps.
    """
    return _replay_and_read_result(
        monitors.SilentSensors(spark, new_scratch_path(spark, "silences")),
        data_dir,
        "sensor_readings",
    )


def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route late readings to a side output to protect consumers that expect ordered input.

    A reading is late if it is more than ten minutes behind its sensor's latest reading. Returns the side
    output; all other readings pass downstream.
    """
    late_readings = _replay_and_read_result(
        monitors.LateReadings(spark, new_scratch_path(spark, "late")),
        data_dir,
        "sensor_readings",
    )
    return late_readings.select(
        "reading_id",
        "topic",
        "sensor_id",
        "reading_time",
        "high_mark",
        "seconds_behind",
    )
