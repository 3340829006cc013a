"""Message brokers: Kafka, or a folder of Parquet files that emulates it.

Both read and write rows with ``MESSAGE_COLUMNS``. A published row may also include an ``origin``, which
is sent as a message header.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorloom import storage
from sensorloom.functions import clock
from sensorloom.functions.sql import ROW_IN_PARTITION, expr_columns, named
from sensorloom.model import TOPICS
from sensorloom.operators.messages import MESSAGE_ID_COLUMNS, filter_topics
from sensorloom.operators.skew import lookup_join
from sensorloom.sources.streams import resume_ingest, stream_parquet

MESSAGE_COLUMNS = (*MESSAGE_ID_COLUMNS, "arrival_time", "msg_key", "msg_value")
PARTITION = ("topic", "msg_partition")
BODY_BYTES = "bigint(coalesce(length(msg_value), 0))"

# The partition column is last to match Spark's column order once a topic partition exists.
_FOLDER_SCHEMA = """msg_partition bigint, msg_offset bigint, arrival_time timestamp_ntz, msg_key binary,
    msg_value binary, origin string, topic string"""
_COMMIT_LOG_FOLDER = "_spark_metadata"
_OFFSETS_PER_BLOCK = 10_000

# A publishing task buffers one row group for each topic that it has open.
_MAX_OPEN_TOPICS = 8
_ROW_GROUP_BYTES = 16 * 2**20


def get_end_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's ``end_offset``, the offset of the next message to be written."""
    return messages.groupBy(*PARTITION).agg(*named(end_offset="max(msg_offset) + 1"))


@dataclass(frozen=True)
class FolderBroker:
    """A broker backed by Parquet files under ``root``. ``options`` are passed to the file stream source."""

    root: str
    options: Mapping[str, str] = field(default_factory=dict)

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Return every message published so far, with its ``origin``."""
        return storage.read_folder(spark, self.root, _FOLDER_SCHEMA).select(
            *MESSAGE_COLUMNS, "origin"
        )

    def subscribe(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        start: str,
        bookmark: str | None,
    ) -> DataFrame:
        """Stream the topics; see ``read_topics``."""
        messages = filter_topics(
            stream_parquet(spark, self.root, _FOLDER_SCHEMA, **self.options), topics
        )
        if start == "latest":
            if bookmark is None:
                raise ValueError(
                    "starting a folder at 'latest' needs a bookmark folder"
                )
            if not storage.exists(spark, f"{bookmark}/_SUCCESS"):
                get_end_offsets(self.snapshot(spark)).write.mode("append").parquet(
                    bookmark
                )
            starting_offsets = (
                spark.read.parquet(bookmark)
                .groupBy(*PARTITION)
                .agg(*named(first_new="min(end_offset)"))
            )
            messages = lookup_join(messages, starting_offsets, PARTITION).filter(
                "coalesce(msg_offset >= first_new, true)"
            )
        return messages.select(*MESSAGE_COLUMNS)

    def publish(
        self, messages: DataFrame, checkpoint: str | None, every: str | None
    ) -> StreamingQuery | None:
        """Append the messages; see ``write_topics``.

        Readers of a streaming file sink see only the files in its commit log, so a folder must be written
        either by a single stream or by batch jobs.
        """
        existing_entries = storage.list_folder(messages.sparkSession, self.root)
        if (
            existing_entries
            and (_COMMIT_LOG_FOLDER in existing_entries) != messages.isStreaming
        ):
            raise ValueError(
                f"{self.root} cannot take messages from both a stream and batches"
            )
        if not messages.isStreaming:
            writer = messages.write.option("parquet.block.size", _ROW_GROUP_BYTES)
            with storage.open_folders(messages.sparkSession, _MAX_OPEN_TOPICS):
                return writer.parquet(self.root, "append", "topic")
        writer = (
            messages.writeStream.format("parquet")
            .partitionBy("topic")
            .option("path", self.root)
        )
        return resume_ingest(writer, checkpoint, every)


def assign_new_offsets(messages: DataFrame, broker: "Broker") -> DataFrame:
    """Assign each row a unique (partition, offset) past a folder broker's last offset. Kafka assigns its own."""
    if isinstance(broker, KafkaBroker):
        return messages
    end_offset = (
        broker.snapshot(messages.sparkSession)
        .selectExpr("coalesce(max(msg_offset) + 1, 0)")
        .first()[0]
    )
    position_columns = expr_columns(
        msg_partition="bigint(spark_partition_id())",
        msg_offset=f"{end_offset} + {ROW_IN_PARTITION}",
    )
    return messages.withColumns(position_columns)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    return records.select(
        "topic",
        *named(
            msg_partition="bigint(`partition`)",
            msg_offset="`offset`",
            arrival_time=clock.from_epoch_micros("unix_micros(`timestamp`)"),
            msg_key="key",
            msg_value="value",
        ),
    )


def to_kafka_records(
    messages: DataFrame, ordered_partitions: int | None = None
) -> DataFrame:
    """Convert messages to rows for Spark's Kafka sink. The broker assigns offsets and timestamps.

    With ``ordered_partitions``, offset blocks are distributed round-robin across that many partitions per topic,
    and one task sends each partition's messages in offset order. Otherwise, tasks send in parallel in any order.
    """
    columns = {"key": "msg_key", "value": "msg_value"}
    if "origin" in messages.columns:
        columns["headers"] = "array(struct('origin' AS key, binary(origin) AS value))"
    if ordered_partitions:
        partition_expr = f"int(pmod(msg_partition + msg_offset div {_OFFSETS_PER_BLOCK}, {ordered_partitions}))"
        partitioned_df = messages.withColumns(
            expr_columns(lane=partition_expr)
        ).repartition("topic", "lane")
        messages, columns["partition"] = (
            partitioned_df.sortWithinPartitions("topic", "lane", "msg_offset"),
            "lane",
        )
    return messages.select("topic", *named(**columns))


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka cluster. The session needs Spark's ``spark-sql-kafka-0-10`` package.

    Set ``partitions`` to the topics' partition count to publish batch data, such as a replayed archive, in order.
    """

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int | None = None

    def _connect(self, reader_or_writer):
        return reader_or_writer.format("kafka").options(
            **{"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}
        )

    def subscribe(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        start: str,
        bookmark: str | None,
    ) -> DataFrame:
        """Stream the topics. Starting offsets are stored in the consumer's checkpoint, so ``bookmark`` is unused."""
        reader = self._connect(spark.readStream).options(
            subscribe=",".join(topics), startingOffsets=start
        )
        return from_kafka_records(reader.load())

    def publish(
        self, messages: DataFrame, checkpoint: str | None, every: str | None
    ) -> StreamingQuery | None:
        """Publish the messages with at-least-once delivery."""
        if not messages.isStreaming:
            return self._connect(
                to_kafka_records(messages, self.partitions).write
            ).save()
        return resume_ingest(
            self._connect(to_kafka_records(messages).writeStream), checkpoint, every
        )


Broker = FolderBroker | KafkaBroker


def open_broker(spark: SparkSession, address: str) -> Broker:
    """Return a Kafka broker for ``kafka://host:port,...``, otherwise a folder broker, creating the folder if missing."""
    if address.startswith("kafka://"):
        return KafkaBroker(address.removeprefix("kafka://"))
    if not storage.exists(spark, address):
        storage.make_folder(spark, address)
    return FolderBroker(address)


def read_topics(
    spark: SparkSession,
    broker: Broker,
    topics: Sequence[str] = TOPICS,
    start: str = "earliest",
    bookmark: str | None = None,
) -> DataFrame:
    """Subscribe to topics from the ``"earliest"`` or ``"latest"`` offset.

    For a folder broker, ``bookmark`` is where the consumer saves the latest offsets on its first start, so
    that messages published while it is down are not skipped.
    """
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
    return broker.subscribe(spark, topics, start, bookmark)


def write_topics(
    messages: DataFrame,
    broker: Broker,
    checkpoint: str | None = None,
    every: str | None = None,
) -> StreamingQuery | None:
    """Publish each row to its topic. Streaming writes require a checkpoint and return the running query."""
    if messages.isStreaming and checkpoint is None:
        raise ValueError("publishing a stream needs a checkpoint folder")
    return broker.publish(messages, checkpoint, every)
