"""Publisher and consumers for the sensor topics: archive, text logs, search index and tail."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorloom.functions.sql import named
from sensorloom.model import LOGGED_TOPICS, SITE_ZONE
from sensorloom.operators import messages as steps
from sensorloom.operators.samples import samples_to_messages
from sensorloom.sources.archive import scan_archive, write_archive
from sensorloom.sources.batch_output import BatchOutput
from sensorloom.sources.broker import Broker, write_topics
from sensorloom.sources.logs import scan_log, write_log
from sensorloom.sources.search_index import BulkFileIndex, SearchIndex, write_index
from sensorloom.sources.streams import resume_ingest
from sensorloom.streaming.runner import MicroBatchJob
from sensorloom.streaming.state import IdDeduplicator, hour_bucket_expr

TAIL_SCHEMA = "msg_partition bigint, msg_offset bigint, line_text string"


def publish_samples(
    samples: DataFrame,
    devices: DataFrame,
    broker: Broker,
    checkpoint: str | None = None,
    zone: str = SITE_ZONE,
    every: str | None = None,
) -> StreamingQuery | None:
    """Publish a batch or streaming DataFrame of device samples as JSON messages to the five sensor topics."""
    return write_topics(
        samples_to_messages(samples, devices, zone), broker, checkpoint, every
    )


def archive_topics(
    messages: DataFrame,
    root: str,
    checkpoint: str,
    zone: str = SITE_ZONE,
    time_basis: str = "arrival",
    **options,
) -> StreamingQuery:
    """Archive all messages from the five sensor topics by hour, including late and malformed ones.

    ``options`` are passed to ``write_archive``.
    """
    sanitized = steps.sanitize_json(steps.decode_text(steps.filter_topics(messages)))
    return write_archive(
        steps.assign_hour_bucket(sanitized, zone, time_basis),
        root,
        checkpoint,
        **options,
    )


def log_topics(
    messages: DataFrame,
    root: str,
    checkpoint: str,
    topics: Sequence[str] = LOGGED_TOPICS,
    zone: str = SITE_ZONE,
    **options,
) -> StreamingQuery:
    """Append each message from ``topics`` to its topic's text log. ``options`` are passed to ``write_log``."""
    lines = steps.format_log(
        steps.decode_text(steps.filter_topics(messages, topics)), zone
    )
    return write_log(lines, root, checkpoint, **options)


def tail_topics(
    messages: DataFrame,
    topics: Sequence[str],
    checkpoint: str,
    path: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Stream messages as ``[topic] payload`` lines to Parquet at ``path``, or to the console if it is omitted."""
    lines = steps.decode_text(steps.filter_topics(messages, topics)).select(
        "msg_partition",
        "msg_offset",
        *named(line_text="concat('[', topic, '] ', payload)"),
    )
    if path is None:
        return resume_ingest(
            lines.writeStream.format("console").option("truncate", False),
            checkpoint,
            every,
        )
    return resume_ingest(
        lines.writeStream.format("parquet").option("path", path), checkpoint, every
    )


class IndexTopics(MicroBatchJob):
    """Index each message from the five sensor topics once, and quarantine those that are not JSON objects."""

    def __init__(self, spark: SparkSession, folder: str, index: SearchIndex):
        super().__init__(spark, folder)
        self._index = index
        self._seen = IdDeduplicator(
            spark,
            f"{folder}/seen",
            steps.MESSAGE_ID_SCHEMA,
            hour_bucket_expr("arrival_time"),
        )
        self._rejects = BatchOutput(
            spark, f"{folder}/rejects", f"{steps.MESSAGE_ID_SCHEMA}, msg_value binary"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return steps.filter_topics(stream).select(
            *steps.MESSAGE_ID_COLUMNS, "arrival_time", "msg_value"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._index.replaces_by_id:
            self._send(batch, batch_id)
            return
        with self._seen.first_deliveries(batch, batch_id) as deduplicated:
            self._send(deduplicated, batch_id)

    def _send(self, messages: DataFrame, batch_id: int) -> None:
        """Write documents to the index without caching them. The batch is rescanned only if it has rejects."""
        tagged = steps.tag_source_topic(steps.decode_text(messages))
        observation = Observation()
        documents = tagged.select("doc_id", "doc").observe(
            observation, *named(n_rejected="count_if(doc IS NULL)")
        )
        write_index(documents, self._index, batch_id)
        self._rejects.append(
            tagged.filter("doc IS NULL" if observation.get["n_rejected"] else "false"),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the rejected messages with their raw bytes. Valid documents are stored in the index."""
        rejects = self._rejects.read()
        return rejects.distinct() if self._index.replaces_by_id else rejects


class FanOut:
    """Run the archive, log and index consumers on one stream. Each checkpoints and can be stopped independently."""

    def __init__(self, messages: DataFrame, folder: str, every: str = "1 minute"):
        self._spark = messages.sparkSession
        self._archive = f"{folder}/archive"
        self._logs = f"{folder}/logs"
        self._index = BulkFileIndex(f"{folder}/index")
        self._indexer = IndexTopics(self._spark, f"{folder}/indexer", self._index)
        self._starters = {
            "archive": lambda: archive_topics(
                messages, self._archive, f"{folder}/archiver", every=every
            ),
            "log": lambda: log_topics(
                messages, self._logs, f"{folder}/logger", every=every
            ),
            "index": lambda: self._indexer.start(messages, every),
        }
        self.running: dict[str, StreamingQuery] = {}

    def __enter__(self) -> "FanOut":
        self.start()
        return self

    def __exit__(self, *error) -> None:
        self.stop(*self.running)

    def start(self) -> None:
        """Start all inactive consumers, resuming each from its checkpoint."""
        for name, start_query in self._starters.items():
            if name not in self.running or not self.running[name].isActive:
                self.running[name] = start_query()

    def stop(self, *names: str) -> None:
        """Stop the named consumers. Valid names are ``"archive"``, ``"log"`` and ``"index"``."""
        for name in names:
            self.running.pop(name).stop()

    def catch_up(self, *names: str) -> None:
        """Block until the named consumers (default: all running) have processed all available messages."""
        for name in names or self.running:
            self.running[name].processAllAvailable()

    def audit(self, messages: DataFrame) -> DataFrame:
        """Return per-topic reconciliation counts: input rows, distinct input messages and rows in each sink."""
        topics_by_metric = {
            "n_rows": messages.select("topic"),
            "n_messages": messages.select(*steps.MESSAGE_ID_COLUMNS)
            .distinct()
            .select("topic"),
            "n_archived": scan_archive(self._spark, self._archive).select("topic"),
            "n_logged": scan_log(self._spark, self._logs).select("log_name"),
            "n_indexed": self._index.read(self._spark).selectExpr(
                "get_json_object(doc, '$.source_topic')"
            ),
            "n_rejected": self._indexer.read().select("topic"),
        }
        labelled = (
            df.selectExpr("*", f"'{metric}' AS figure")
            for metric, df in topics_by_metric.items()
        )
        counts = named(
            **{metric: f"count_if(figure = '{metric}')" for metric in topics_by_metric}
        )
        return reduce(DataFrame.union, labelled).groupBy("topic").agg(*counts)
