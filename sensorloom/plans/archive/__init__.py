"""Maintenance jobs for the hourly archive: import, compaction, replay, and backfill from text logs."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom.maintenance import folders, reconcile
from sensorloom.sources.broker import FolderBroker
from sensorloom.sources.hour_folders import read_files, restore_files
from sensorloom.sources.tables import read_table
from sensorloom.storage import new_scratch_path


def import_hour_folders(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Import the JSON Lines archive into a typed Parquet table for faster queries.

    Produces one row per line of each file directly under a valid hour folder, including hidden files.
    """
    folder = folder or new_scratch_path(spark, "import")
    restore_files(read_table(spark, data_dir, "hour_files"), f"{folder}/hours")
    return folders.import_hour_folders(
        read_files(spark, f"{folder}/hours"), f"{folder}/readings"
    )


def compact_hour_folders(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compact the small and hidden files in each hour partition into files visible to all readers.

    Returns one row per hour with the file counts before and after compaction, and the count and checksum
    of the lines written.
    """
    folder = folder or new_scratch_path(spark, "compacted")
    return folders.compact_hour_folders(
        read_table(spark, data_dir, "hour_files"), folder
    )


def replay_archive_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive to the broker topics to bootstrap a new consumer.

    Each topic's lines are published unchanged with offsets starting at 0, ordered by file path and line position.
    """
    broker = FolderBroker(new_scratch_path(spark, "replayed"))
    folders.replay_to_topics(read_table(spark, data_dir, "hour_files"), broker)
    messages = broker.snapshot(spark)
    return messages.selectExpr(
        "topic", "msg_offset", "origin AS file_path", "string(msg_value) AS payload"
    )


def union_reading_sources(
    spark: SparkSession, data_dir: str, sensor: str = "humidity"
) -> DataFrame:
    """Union the readings for one sensor type from the archive, the logs and the broker.

    Returns one typed row per payload, labelled with its source. Readings are not deduplicated across
    sources.
    """
    sources = (
        read_table(spark, data_dir, name)
        for name in ("hour_files", "log_lines", "topic_messages")
    )
    return reconcile.union_sources(sensor, *sources)


def reconcile_logs_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings that are missing or duplicated in the logs or the archive.

    Readings are matched on topic, sensor and raw timestamp string. Returns one row per reading whose counts differ.
    """
    return reconcile.reconcile(
        read_table(spark, data_dir, "hour_files"),
        read_table(spark, data_dir, "log_lines"),
    )


def backfill_archive_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the archive with readings that exist only in the logs.

    Each reading is inserted once, into the hour partition of its first log line. Returns one row per hour
    with the reading counts before and after the backfill.
    """
    archive = reconcile.RepairableArchive(spark, new_scratch_path(spark, "repaired"))
    archive.create(read_table(spark, data_dir, "hour_files"))
    archive.backfill(read_table(spark, data_dir, "log_lines"))
    return archive.report()
