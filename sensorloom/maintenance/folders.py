"""Batch jobs over the hourly folders: import, compaction, replay and bulk request processing.

Each takes a DataFrame of files, either from ``hour_folders.read_files`` or from a stored copy.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom import storage
from sensorloom.functions import clock
from sensorloom.functions.sql import ROW_IN_PARTITION, expr_columns, named
from sensorloom.operators.messages import READING_COLUMNS, parse_payloads
from sensorloom.operators.shifts import SHIFT_KEY, validate_requests
from sensorloom.operators.skew import lookup_join
from sensorloom.sources.archive import ARCHIVE_PARTITION_COLUMNS
from sensorloom.sources.broker import Broker, write_topics
from sensorloom.sources.hour_folders import (
    extract_payloads,
    parse_file_partitions,
    split_lines,
)
from sensorloom.sources.json_export import export_readings

_IMPORTED_SCHEMA = """file_path string, topic string, dt date, hr int, reading_time timestamp_ntz,
    sensor_id string, location string, device_type string, measure double"""


def import_hour_folders(files: DataFrame, table_path: str) -> DataFrame:
    """Write every line as a typed reading, partitioned by topic, day and hour, and return the table.

    Each imported hour overwrites its partition, so the import is idempotent.
    """
    readings = parse_payloads(extract_payloads(files)).select(
        "file_path", *ARCHIVE_PARTITION_COLUMNS, *READING_COLUMNS
    )
    with storage.partitioned_write_settings(files.sparkSession):
        storage.replace_partitions(
            storage.rebalance_for_write(readings, ARCHIVE_PARTITION_COLUMNS),
            table_path,
            ARCHIVE_PARTITION_COLUMNS,
        )
    return storage.read_folder(files.sparkSession, table_path, _IMPORTED_SCHEMA)


def compact_hour_folders(files: DataFrame, target_path: str) -> DataFrame:
    """Compact each hour's files into a few non-hidden files under ``target_path`` and return per-partition stats.

    The source is not modified and each hourly partition is overwritten in full, so an interrupted run can
    be retried. Line statistics are computed from the compacted files; ``crc_sum`` is order-independent.
    """
    source_files = parse_file_partitions(files)
    lines = split_lines(
        storage.rebalance_for_write(source_files, ARCHIVE_PARTITION_COLUMNS)
    ).select(*ARCHIVE_PARTITION_COLUMNS, "payload")
    with storage.partitioned_write_settings(files.sparkSession):
        storage.replace_partitions(
            lines, target_path, ARCHIVE_PARTITION_COLUMNS, "text", lineSep="\n"
        )
    schema = "topic string, dt date, hr int, payload string"
    file_stats = (
        storage.read_lines(files.sparkSession, target_path, schema)
        .withColumns(expr_columns(file="input_file_name()"))
        .groupBy(*ARCHIVE_PARTITION_COLUMNS, "file")
        .agg(
            *named(
                lines="count(*)",
                bytes="sum(octet_length(payload))",
                crc="sum(crc32(binary(payload)))",
            )
        )
    )
    target_stats = file_stats.groupBy(*ARCHIVE_PARTITION_COLUMNS).agg(
        *named(
            files_after="count(*)",
            n_lines="sum(lines)",
            n_bytes="sum(bytes)",
            crc_sum="try_sum(crc)",
        )
    )
    source_stats = source_files.groupBy(*ARCHIVE_PARTITION_COLUMNS).agg(
        *named(files_before="count_if(first_byte = 0)")
    )
    return source_stats.join(target_stats, list(ARCHIVE_PARTITION_COLUMNS))


def replay_to_topics(files: DataFrame, broker: Broker) -> None:
    """Republish every line, assigning per-topic offsets from 0 in order of file path and position.

    Files are range-partitioned and each task numbers its own lines. Offsets are derived from the line counts
    per task and topic, which avoids shuffling a whole topic into one task. A message's arrival time is the
    start of its folder's hour, so it is archived to the same folder again.
    """
    sort_columns = ["file_path", "first_byte"]
    sorted_files = (
        parse_file_partitions(files)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    lines = split_lines(sorted_files).select(
        "file_path", *ARCHIVE_PARTITION_COLUMNS, "payload"
    )
    lines = storage.materialize_to_parquet(
        lines.withColumns(
            expr_columns(task="spark_partition_id()", place=ROW_IN_PARTITION)
        )
    )
    counts = lines.groupBy("topic", "task").agg(
        *named(n_lines="count(*)", first_place="min(place)")
    )
    offset_delta = (
        "sum(n_lines) OVER (PARTITION BY topic ORDER BY task) - n_lines - first_place"
    )
    numbered = lines.join(
        F.broadcast(counts.select("topic", "task", *named(shift=offset_delta))),
        ["topic", "task"],
    )
    message_columns = named(
        msg_partition="0L",
        msg_offset="place + shift",
        arrival_time=clock.to_utc_time(
            "timestampadd(HOUR, hr, CAST(dt AS timestamp_ntz))"
        ),
        msg_key="binary(NULL)",
        msg_value="binary(payload)",
        origin="file_path",
    )
    write_topics(numbered.select("topic", *message_columns), broker)


def answer_requests(
    requests: DataFrame, files: DataFrame, output_root: str
) -> DataFrame:
    """Validate a log of shift requests and export the readings once per distinct valid request.

    Readings are written as JSON under ``output_root/topic=/dt=/shift=``. The result has each request's status
    and its row and measure counts. The counts are broadcast, as they have only 15 rows per archived day.
    """
    validated = validate_requests(requests)
    requested_shifts = validated.filter("status = 'ok'").select(*SHIFT_KEY).distinct()
    files_with_shift = parse_file_partitions(files).withColumns(
        expr_columns(shift=clock.shift_for_hour("hr"))
    )
    requested_files = lookup_join(
        files_with_shift, requested_shifts, SHIFT_KEY, "inner"
    )
    readings = parse_payloads(split_lines(requested_files)).select(
        *SHIFT_KEY, *READING_COLUMNS
    )
    with storage.cached(readings):
        export_readings(readings, output_root, SHIFT_KEY)
        counts = readings.groupBy(*SHIFT_KEY).agg(
            *named(n_rows="count(*)", n_measures="count(measure)")
        )
        with_counts = validated.join(
            F.broadcast(storage.checkpoint(counts)), list(SHIFT_KEY), "left"
        )
    count_exprs = {
        name: f"if(status = 'ok', coalesce({name}, 0), NULL)"
        for name in ("n_rows", "n_measures")
    }
    return with_counts.select("request_id", "status", *named(**count_exprs))
