"""Individual steps of the publish, archive, log and index pipelines, each run on a full table.

They show the effect of a single step on real data, which helps debug unexpected results in a longer job.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorloom import storage
from sensorloom.functions.sql import named
from sensorloom.model import LOGGED_TOPICS, TOPICS
from sensorloom.operators import messages, readings, report, samples, shifts
from sensorloom.operators.messages import MESSAGE_ID_COLUMNS
from sensorloom.sources import (
    archive,
    broker,
    hour_folders,
    json_export,
    logs,
    search_index,
    streams,
    warehouse,
)
from sensorloom.sources.replay import replay
from sensorloom.sources.tables import SCHEMAS, read_table, stream_table, table_path
from sensorloom.streaming import consumers


def _read_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_text(read_table(spark, data_dir, "topic_messages"))


def _start_copy_stream(stream: DataFrame, folder: str) -> StreamingQuery:
    writer = stream.writeStream.format("parquet").option("path", f"{folder}/copy")
    return streams.resume_ingest(writer, f"{folder}/checkpoint")


def _read_copied_messages(spark: SparkSession, folder: str) -> DataFrame:
    return storage.read_folder(spark, f"{folder}/copy", SCHEMAS["topic_messages"])


def read_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the five topics from the earliest offset and return the consumed messages."""
    folder = storage.new_scratch_path(spark, "subscription")
    stream = broker.read_topics(
        spark, broker.FolderBroker(table_path(data_dir, "topic_messages"))
    )
    _start_copy_stream(stream, folder).awaitTermination()
    return _read_copied_messages(spark, folder).select(
        *MESSAGE_ID_COLUMNS, "arrival_time", *named(body_md5="md5(msg_value)")
    )


def write_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every message, valid JSON or not, to a new broker and return that broker's contents."""
    mirror = broker.FolderBroker(storage.new_scratch_path(spark, "mirror"))
    broker.write_topics(read_table(spark, data_dir, "topic_messages"), mirror)
    return mirror.snapshot(spark).select(
        *MESSAGE_ID_COLUMNS, *named(body_md5="md5(msg_value)")
    )


def resume_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the topics across two consumer restarts without data loss or duplicates."""
    folder = storage.new_scratch_path(spark, "ingest")
    replay(
        read_table(spark, data_dir, "topic_messages"),
        "arrival_time",
        partial(_start_copy_stream, folder=folder),
        parts=3,
    )
    return _read_copied_messages(spark, folder).select(
        *MESSAGE_ID_COLUMNS, "arrival_time"
    )


def tail_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail all five topics at once as human-readable lines."""
    folder = storage.new_scratch_path(spark, "tail")
    stream = stream_table(spark, data_dir, "topic_messages")
    consumers.tail_topics(
        stream, TOPICS, f"{folder}/checkpoint", f"{folder}/lines"
    ).awaitTermination()
    return storage.read_folder(spark, f"{folder}/lines", consumers.TAIL_SCHEMA)


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign destinations to each message in the five topics and drop unknown topics."""
    routes = {
        topic: "archive,index,log" if topic in LOGGED_TOPICS else "archive,index"
        for topic in TOPICS
    }
    routed_df = messages.route_topics(
        read_table(spark, data_dir, "topic_messages"), routes
    )
    return routed_df.select(*MESSAGE_ID_COLUMNS, "destination")


def decode_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message body as text, dropping invalid UTF-8 bytes."""
    return _read_decoded_messages(spark, data_dir).select(
        *MESSAGE_ID_COLUMNS, "payload"
    )


def sanitize_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message body, replacing invalid JSON with an empty object."""
    return messages.sanitize_json(_read_decoded_messages(spark, data_dir)).select(
        *MESSAGE_ID_COLUMNS, "is_valid", "payload", "damaged_text"
    )


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's timestamp in its wire format, in site-local time and in UTC."""
    parsed_df = messages.parse_event_time(
        messages.parse_payloads(_read_decoded_messages(spark, data_dir))
    )
    return parsed_df.select(
        *MESSAGE_ID_COLUMNS,
        "wire_time",
        "epoch_seconds",
        "reading_time",
        "event_time_utc",
    )


def assign_hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site-local date and hour partition of each message."""
    return messages.assign_hour_bucket(
        read_table(spark, data_dir, "topic_messages")
    ).select(*MESSAGE_ID_COLUMNS, "dt", "hr")


def _build_text_archive(spark: SparkSession, data_dir: str) -> str:
    folder = storage.new_scratch_path(spark, "text-archive")
    stream = stream_table(spark, data_dir, "topic_messages")
    consumers.archive_topics(
        stream, f"{folder}/archive", f"{folder}/checkpoint", fmt="text"
    ).awaitTermination()
    return f"{folder}/archive"


def write_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topics as JSON lines rather than Parquet and return the lines with their hourly partitions."""
    return archive.scan_archive(spark, _build_text_archive(spark, data_dir), "text")


def scan_archive(
    spark: SparkSession,
    data_dir: str,
    topic: str = "temperature",
    day: str = "2025-07-24",
) -> DataFrame:
    """Archive the topics, then read one topic and day using partition pruning."""
    archived_df = messages.filter_topics(
        archive.scan_archive(spark, _build_text_archive(spark, data_dir), "text"),
        [topic],
    )
    return archived_df.filter(archived_df.dt == date.fromisoformat(day))


def filter_shift(
    spark: SparkSession, data_dir: str, day: str = "2025-07-24", shift: str = "noche"
) -> DataFrame:
    """Return the archived payloads in one shift's partitions, across all topics."""
    payloads = hour_folders.extract_payloads(read_table(spark, data_dir, "hour_files"))
    return shifts.filter_shift(payloads, date.fromisoformat(day), shift).select(
        *archive.ARCHIVE_PARTITION_COLUMNS, "payload"
    )


def union_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the dashboard readings and live topic readings under one schema, keeping duplicates."""
    live_df = messages.decode_readings(read_table(spark, data_dir, "topic_messages"))
    schema = (
        "topic string, sensor_id string, reading_time timestamp_ntz, measure double"
    )
    return readings.union_readings(
        spark, [read_table(spark, data_dir, "sensor_readings"), live_df], schema
    )


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all readings as strings with human-readable column headers."""
    return report.format_report(
        read_table(spark, data_dir, "sensor_readings").select(
            "topic", *messages.READING_COLUMNS
        )
    )


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the device registry as JSON lines without null fields, and return the lines."""
    return json_export.export_json(
        read_table(spark, data_dir, "device_sensors"),
        storage.new_scratch_path(spark, "export"),
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten log lines."""
    return report.preview(
        read_table(spark, data_dir, "log_lines"), order_by=["line_id"]
    )


def format_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each message as a log line."""
    return messages.format_log(_read_decoded_messages(spark, data_dir))


def write_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all five topics to one shared log, and return its lines."""
    folder = storage.new_scratch_path(spark, "shared-log")
    stream = stream_table(spark, data_dir, "topic_messages")
    consumers.log_topics(
        stream, f"{folder}/logs", f"{folder}/checkpoint", TOPICS, per_topic=False
    ).awaitTermination()
    return logs.scan_log(spark, f"{folder}/logs")


def scan_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logs from text files, one row per line."""
    root = storage.new_scratch_path(spark, "logs")
    logs.restore_logs(read_table(spark, data_dir, "log_lines"), root)
    return logs.scan_log(spark, root, LOGGED_TOPICS)


def parse_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log line into time, topic and payload."""
    return messages.parse_log(read_table(spark, data_dir, "log_lines")).drop(
        "line_text"
    )


def save_tables(
    spark: SparkSession, data_dir: str, database: str = "parsed_logs"
) -> DataFrame:
    """Overwrite one table per log with each line's time, topic and payload, and return the saved rows."""
    parsed_df = messages.parse_log(read_table(spark, data_dir, "log_lines"))
    output_df = parsed_df.selectExpr(
        "log_name AS table_name", "log_time", "topic", "payload"
    )
    warehouse.save_tables(
        output_df, database, location=storage.new_scratch_path(spark, "parsed-logs")
    )
    return warehouse.scan_tables(spark, database=database).select(output_df.columns)


def scan_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "temperature",
    database: str = "parsed_logs",
) -> DataFrame:
    """Save the tables, then read one of them by name."""
    save_tables(spark, data_dir, database)
    return warehouse.scan_table(spark, table, database)


def list_tables(
    spark: SparkSession, data_dir: str, database: str = "parsed_logs"
) -> DataFrame:
    """Save the tables, then list them from the catalog with their row counts."""
    save_tables(spark, data_dir, database)
    return warehouse.table_sizes(spark, database)


def tag_source_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, source tag and field count of the search document built from each JSON object message."""
    documents = messages.tag_source_topic(
        _read_decoded_messages(spark, data_dir)
    ).filter("doc IS NOT NULL")
    metadata_columns = named(
        source_topic="get_json_object(doc, '$.source_topic')",
        n_fields="size(json_object_keys(doc))",
    )
    return documents.select("doc_id", *metadata_columns)


def write_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the search index in one batch, and count its documents by source topic."""
    index = search_index.BulkFileIndex(storage.new_scratch_path(spark, "index"))
    deduplicated_df = messages.filter_topics(
        read_table(spark, data_dir, "topic_messages")
    ).distinct()
    search_index.write_index(
        messages.tag_source_topic(messages.decode_text(deduplicated_df)), index
    )
    group_columns = named(source_topic="get_json_object(doc, '$.source_topic')")
    return index.read(spark).groupBy(*group_columns).agg(*named(n_documents="count(*)"))


def gate_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's temperature and humidity, setting both to null if either is missing."""
    return samples.nullify_incomplete_pairs(
        read_table(spark, data_dir, "device_samples")
    ).select("sample_id", *samples.PAIRED_COLUMNS)


def flag_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sample's gas pin value to an alarm flag."""
    return samples.flag_gas(read_table(spark, data_dir, "device_samples")).select(
        "sample_id", "gas_pin", "gas_status"
    )


def samples_to_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each sample into one row per topic that it publishes to."""
    return samples.samples_to_readings(read_table(spark, data_dir, "device_samples"))


def attach_device_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the sample readings with sensor names from the device registry."""
    registry = read_table(spark, data_dir, "device_sensors")
    return samples.attach_device_metadata(
        samples_to_readings(spark, data_dir), registry
    )


def stamp_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's timestamp in its device's wire format."""
    return samples.stamp_local_time(
        read_table(spark, data_dir, "device_samples")
    ).select("sample_id", "wire_time")


def encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the sample readings as JSON message bodies."""
    encoded_df = samples.encode_readings(
        samples.stamp_local_time(attach_device_metadata(spark, data_dir))
    )
    return encoded_df.select("sample_id", "topic", *named(payload="string(msg_value)"))
