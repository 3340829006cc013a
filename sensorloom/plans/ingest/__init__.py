"""Ingestion jobs that publish device samples to topics and consume those topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sensorloom.functions import clock
from sensorloom.functions.payload import is_json_string_field
from sensorloom.functions.sql import expr_columns, named
from sensorloom.maintenance.cleaning import Quarantine
from sensorloom.maintenance.consumer_groups import ConsumerGroups
from sensorloom.operators import messages
from sensorloom.operators.messages import ENVELOPE_COLUMNS, MESSAGE_ID_COLUMNS
from sensorloom.sources.archive import ARCHIVE_PARTITION_COLUMNS, scan_archive
from sensorloom.sources.broker import BODY_BYTES, FolderBroker, read_topics
from sensorloom.sources.logs import scan_log
from sensorloom.sources.replay import ReplaySource, split_by_time, replay
from sensorloom.sources.search_index import BulkFileIndex
from sensorloom.sources.tables import read_table, stream_table, table_path
from sensorloom.storage import new_scratch_path, read_folder
from sensorloom.streaming import consumers
from sensorloom.streaming.document_table import DocumentTable


def _subscribe(
    spark: SparkSession, data_dir: str, folder: str, start: str = "earliest"
) -> DataFrame:
    broker = FolderBroker(table_path(data_dir, "topic_messages"))
    return read_topics(spark, broker, start=start, bookmark=f"{folder}/bookmark")


def publish_samples(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Simulate the devices by publishing each sample to the broker as one JSON message per measure.

    Each sample produces five messages, or three if its temperature and humidity read failed. The result is
    read back from the topics.
    """
    folder = folder or new_scratch_path(spark, "publish")
    broker = FolderBroker(f"{folder}/topics")
    samples = stream_table(spark, data_dir, "device_samples")
    devices = read_table(spark, data_dir, "device_sensors")
    consumers.publish_samples(
        samples, devices, broker, f"{folder}/checkpoint"
    ).awaitTermination()
    published = messages.parse_payloads(messages.decode_text(broker.snapshot(spark)))
    return published.selectExpr(
        "msg_offset AS sample_id",
        "topic",
        "wire_time",
        *ENVELOPE_COLUMNS,
        "measure",
        "payload",
    )


def _archive(stream: DataFrame, folder: str, time_basis: str) -> DataFrame:
    root = f"{folder}/archive"
    consumers.archive_topics(
        stream, root, f"{folder}/checkpoint", time_basis=time_basis
    ).awaitTermination()
    return scan_archive(stream.sparkSession, root)


def archive_topics(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    start: str = "earliest",
) -> DataFrame:
    """Archive every message of the five topics for shift queries, partitioned by site-local arrival hour.

    Returns one row per archived message, including duplicates. Non-JSON payloads are stored as an empty
    object and flagged as invalid.
    """
    folder = folder or new_scratch_path(spark, "archive")
    archive = _archive(_subscribe(spark, data_dir, folder, start), folder, "arrival")
    return archive.select(
        *ARCHIVE_PARTITION_COLUMNS,
        "msg_partition",
        "msg_offset",
        "arrival_time",
        "is_valid",
        "payload",
    )


def archive_by_event_time(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive messages partitioned by event time, so that late readings land in the correct shift.

    Falls back to arrival time if the event time cannot be parsed. Each row records the time basis used and
    whether its partition differs from its arrival hour.
    """
    folder = folder or new_scratch_path(spark, "archive")
    archive = _archive(_subscribe(spark, data_dir, folder), folder, "event")
    arrival = clock.to_site_time("arrival_time")
    derived_columns = named(
        shift=clock.shift_for_hour("hr"),
        time_basis="time_basis",
        moved=f"dt <> date({arrival}) OR hr <> hour({arrival})",
    )
    return archive.select(*MESSAGE_ID_COLUMNS, "dt", "hr", *derived_columns)


def log_topics(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the plain-text logs used to load the warehouse.

    Each humidity, pressure and temperature message is written as one line with site-local time, topic and
    payload, even if it is not valid JSON.
    """
    folder = folder or new_scratch_path(spark, "logs")
    stream = _subscribe(spark, data_dir, folder)
    consumers.log_topics(
        stream, f"{folder}/logs", f"{folder}/checkpoint"
    ).awaitTermination()
    return scan_log(spark, f"{folder}/logs")


def index_topics(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Index each JSON object payload as a search document tagged with its source topic.

    Documents are keyed by topic, partition and offset, so redeliveries create no duplicates. Other payloads
    go to a rejects output.
    """
    folder = folder or new_scratch_path(spark, "index")
    index = BulkFileIndex(f"{folder}/index")
    consumers.IndexTopics(spark, folder, index).start(
        _subscribe(spark, data_dir, folder)
    ).awaitTermination()
    documents = index.read(spark).withColumns(
        expr_columns(members="from_json(doc, 'map<string, string>')")
    )
    summary_columns = named(
        source_topic="members.source_topic",
        sensor_id=f"if({is_json_string_field('doc', 'sensor_id', 'members.sensor_id')}, members.sensor_id, NULL)",
        n_fields="size(members)",
    )
    return documents.select("doc_id", *summary_columns, "doc")


def tail_topic(
    spark: SparkSession,
    data_dir: str,
    topic: str = "humidity",
    folder: str | None = None,
) -> DataFrame:
    """Tail a topic for debugging.

    Each message is formatted as a line with the topic in brackets followed by the raw payload.
    """
    folder = folder or new_scratch_path(spark, "tail")
    stream = stream_table(spark, data_dir, "topic_messages")
    consumers.tail_topics(
        stream, [topic], f"{folder}/checkpoint", f"{folder}/lines"
    ).awaitTermination()
    return read_folder(spark, f"{folder}/lines", consumers.TAIL_SCHEMA)


def fan_out_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the archive, log and index sinks lose no messages when a consumer restarts.

    The three consumers run concurrently and the indexer is restarted halfway through. Returns one row per
    topic reconciling the source messages with each sink.
    """
    folder = new_scratch_path(spark, "fan-out")
    topic_messages = read_table(spark, data_dir, "topic_messages")
    source = ReplaySource(f"{folder}/topics", topic_messages)
    first_batch, *remaining_batches = split_by_time(topic_messages, "arrival_time", 2)
    source.deliver(first_batch)
    with consumers.FanOut(source.stream, folder, every="250 milliseconds") as fan_out:
        fan_out.catch_up("index")
        fan_out.stop("index")
        for batch in remaining_batches:
            source.deliver(batch)
        fan_out.start()
        fan_out.catch_up()
    return fan_out.audit(topic_messages)


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse payloads into typed columns, with both site-local and UTC timestamps.

    Returns one row per message of the five topics. A missing or mistyped field becomes null without
    affecting the other fields.
    """
    return messages.decode_readings(read_table(spark, data_dir, "topic_messages"))


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate messages and quarantine invalid ones for their producers to review.

    Returns one row per rejected message, with the first validation rule it failed.
    """
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    quarantine.sort(read_table(spark, data_dir, "topic_messages"))
    return quarantine.rejected().select(
        *MESSAGE_ID_COLUMNS, "reason", *named(n_bytes=BODY_BYTES)
    )


def evolve_document_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payloads into a table with automatic schema inference and evolution.

    Returns one row per distinct JSON object message, with a column for each field path and observed type,
    at any nesting depth.
    """
    table = DocumentTable(spark, new_scratch_path(spark, "documents"))
    replay(read_table(spark, data_dir, "topic_messages"), "arrival_time", table.start)
    return table.read()


def resume_consumer_groups(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    start_at_end: Sequence[str] = ("archive-writer",),
) -> DataFrame:
    """Resume each consumer group from its last committed offsets.

    Where a group has no committed offset, it starts from the earliest offset unless it is listed in
    ``start_at_end``. Returns one row per group and delivered message.
    """
    groups = ConsumerGroups(
        spark, folder or new_scratch_path(spark, "consumer-groups"), start_at_end
    )
    commits = read_table(spark, data_dir, "consumer_commits")
    topic_messages = read_table(spark, data_dir, "topic_messages")
    return groups.resume(commits, topic_messages).select(
        "group_name", *MESSAGE_ID_COLUMNS, "arrival_time", *named(n_bytes=BODY_BYTES)
    )
