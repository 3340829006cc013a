"""Queries for readings by sensor type, day and shift."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom.maintenance.folders import answer_requests
from sensorloom.model import ShiftRequest
from sensorloom.operators.report import with_header_row
from sensorloom.operators.shifts import query_shift_readings, format_shift_table
from sensorloom.services import ask_archive
from sensorloom.sources import archive, hour_folders
from sensorloom.sources.broker import FolderBroker, read_topics
from sensorloom.sources.tables import read_table
from sensorloom.storage import new_scratch_path
from sensorloom.streaming.consumers import archive_topics, publish_samples


def query_shift(
    spark: SparkSession,
    data_dir: str,
    sensor: str = "sound",
    day: str = "2025-07-24",
    shift: str = "noche",
    root: str | None = None,
) -> DataFrame:
    """Return the readings for a sensor type, day and shift.

    If ``root`` is given, it is read in place. Otherwise, the shift's hourly directories are first restored
    from the table. Hidden files are included. Each line produces one row, with nulls if it is malformed.
    """
    if root:
        return ask_archive(spark, root, sensor, day, shift)
    request = ShiftRequest.parse(sensor, day, shift)
    root = new_scratch_path(spark, "hour-folders")
    hour_folders.restore_files(
        hour_folders.under(read_table(spark, data_dir, "hour_files"), request.folders),
        root,
    )
    return hour_folders.query_shift(spark, root, sensor, day, shift)


def shift_report(
    spark: SparkSession,
    data_dir: str,
    sensor: str = "light",
    day: str = "2025-07-24",
    shift: str = "noche",
) -> DataFrame:
    """Format a shift's readings as a printable text table.

    Includes a header row. Numbers have two decimal places, and missing values are empty cells.
    """
    request = ShiftRequest.parse(sensor, day, shift)
    files = hour_folders.under(
        read_table(spark, data_dir, "hour_files"), request.folders
    )
    readings = query_shift_readings(
        hour_folders.extract_payloads(files, [request.topic]), request
    )
    return with_header_row(format_shift_table(readings)).toDF(
        "is_header", "time_text", *readings.columns[1:]
    )


def answer_shift_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a backlog of shift requests in a single scan of the archive.

    The result of each distinct valid request is written once as JSON. Returns one row per request with its
    status and, if valid, its result size.
    """
    requests = read_table(spark, data_dir, "shift_requests")
    files = read_table(spark, data_dir, "hour_files")
    return answer_requests(requests, files, new_scratch_path(spark, "answers"))


def samples_to_shift_answer(
    spark: SparkSession,
    data_dir: str,
    sensor: str = "sound",
    day: str = "2025-07-24",
    shift: str = "noche",
) -> DataFrame:
    """Run samples through the broker, archive and shift query to show that values are preserved end to end.

    All samples are published and archived; the query reads only the shift's hourly partitions.
    """
    folder = new_scratch_path(spark, "main-path")
    broker = FolderBroker(f"{folder}/topics")
    samples = read_table(spark, data_dir, "device_samples")
    devices = read_table(spark, data_dir, "device_sensors")
    publish_samples(samples, devices, broker)
    archive_topics(
        read_topics(spark, broker), f"{folder}/archive", f"{folder}/checkpoint"
    ).awaitTermination()
    return archive.query_shift(spark, f"{folder}/archive", sensor, day, shift)
